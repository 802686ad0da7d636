"""Data tests, column profiles and audits of the incremental loads."""
