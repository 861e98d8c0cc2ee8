"""Structured Streaming jobs over the upload landing table."""
