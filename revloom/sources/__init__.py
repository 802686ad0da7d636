"""Raw table definitions and readers."""
