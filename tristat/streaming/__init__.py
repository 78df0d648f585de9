"""Structured Streaming jobs over landing tables."""
