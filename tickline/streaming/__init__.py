"""Structured Streaming jobs: keyed state, carried remainders and windowed counts."""
