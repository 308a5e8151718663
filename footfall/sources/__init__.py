"""Data I/O: schema definitions, CSV ingestion and atomically published tables."""
