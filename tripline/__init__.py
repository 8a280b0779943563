"""Tripline: security-log detection, threat hunting and reporting on Apache Spark."""

__version__ = "0.1.0"
