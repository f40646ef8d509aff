"""Structured Streaming jobs over arriving update records."""
