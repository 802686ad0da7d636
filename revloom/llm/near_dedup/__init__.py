"""Near-duplicate document grouping by word shingle similarity."""
