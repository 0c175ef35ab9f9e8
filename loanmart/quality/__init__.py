"""Data quality audits for the raw feeds and each processing step of the mart."""
