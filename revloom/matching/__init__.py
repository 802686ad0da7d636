"""Match user questions to semantic model columns by TF-IDF similarity to the column descriptions."""
