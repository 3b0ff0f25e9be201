"""A consumer-credit lakehouse on PySpark: ingestion, profiling, quality, risk analytics and models."""

__version__ = "0.1.0"
