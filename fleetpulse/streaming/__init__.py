"""Structured Streaming ingest of arriving records and incremental marts."""
