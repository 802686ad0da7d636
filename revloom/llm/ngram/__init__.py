"""A trigram language model over the whole corpus, stored as Elias-Fano tries."""
