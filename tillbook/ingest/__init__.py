"""Validation and ingestion of landed JSON responses, and maintenance of the purchases table."""
