"""Structured Streaming jobs over newly landed export lines."""
