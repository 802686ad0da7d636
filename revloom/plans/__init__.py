"""Recurring multi-table jobs: warehouse runs and the dashboard refresh."""
