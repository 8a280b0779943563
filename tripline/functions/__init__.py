"""Column expressions for JSON payloads, timestamps, program paths and network addresses."""
