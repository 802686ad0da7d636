"""Storage for output tables and intermediate data."""
