"""Factory telemetry on Spark: ingestion, archiving, alerting and analysis of machine data."""

__version__ = "0.1.0"
