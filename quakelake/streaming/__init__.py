"""Structured Streaming ingest of catalog files as they land."""
