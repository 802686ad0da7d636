"""Dimensional models: staging views, the account dimension and three incrementally loaded fact tables."""
