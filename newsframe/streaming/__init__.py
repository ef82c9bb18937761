"""Structured Streaming jobs over the raw feed: ingest, rolling counts, dedup, keyed-table upkeep."""
