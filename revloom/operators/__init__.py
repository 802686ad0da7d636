"""General-purpose DataFrame operators that keep tasks small under key skew."""
