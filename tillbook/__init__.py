"""Tillbook: ingestion, validation and analysis of marketplace purchases on Apache Spark."""

__version__ = "0.1.0"
