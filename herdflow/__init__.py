"""Multi-tenant ingestion and analytics of animal telemetry and call traces on Spark."""

__version__ = "0.1.0"
