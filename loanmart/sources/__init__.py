"""Readers for feeds and CSV deliveries, and storage for tables partitioned by month."""
