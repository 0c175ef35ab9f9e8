"""Structured Streaming implementations of the mart's jobs.

Rows can arrive any number of months late, so no job uses a watermark or drops late data. Every job
can be stopped at any time and resumes from its checkpoint with exactly-once semantics.
Without watermarks, state grows with the number of loans or customers, so use the RocksDB state store.
"""
