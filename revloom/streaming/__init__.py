"""Restartable streaming jobs that update tables from Parquet files in a landing zone."""
