"""Data quality checks and audits for downloads, raw records and stored silver rows."""
