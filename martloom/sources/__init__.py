"""Read raw tables, ingest deliveries and store published tables."""
