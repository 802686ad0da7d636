"""Mixing sources to target weights, with built-in functions only."""
