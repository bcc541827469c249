"""Structured Streaming jobs over the raw capture tables."""
