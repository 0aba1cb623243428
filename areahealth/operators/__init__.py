"""DataFrame-to-DataFrame operators of the index."""
