"""Validation and ingestion of CSV files delivered by data providers."""
