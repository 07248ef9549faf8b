"""Structured Streaming forms of the Silver upserts and the daily sales table."""
