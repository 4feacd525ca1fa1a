"""Structured Streaming jobs that update the outputs incrementally as records arrive."""
