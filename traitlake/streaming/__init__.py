"""Structured Streaming jobs over arriving raw export files."""
