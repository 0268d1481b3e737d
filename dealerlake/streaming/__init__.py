"""Structured Streaming jobs over the raw files and the change feed."""
