"""Streaming jobs that update tables incrementally from out-of-order and arbitrarily late data."""
