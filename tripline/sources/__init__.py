"""Data sources and sinks: topics, archive tables, alert outputs and persisted tables."""
