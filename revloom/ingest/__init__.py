"""Incremental loads from the platform API and the help desk, with watermarks and per-record error isolation."""
