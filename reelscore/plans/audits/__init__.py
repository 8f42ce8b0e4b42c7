"""Data quality audits for missing, incorrect and stale ingested data."""
