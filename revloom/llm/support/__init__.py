"""Tokenisation, hashing, sampling and shuffle helpers shared by the training-data operators."""
