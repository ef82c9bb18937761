"""Readers and line parsers: the JSON feed, the legacy TSV export, result files and the keyed store."""
