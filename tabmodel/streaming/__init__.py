"""Structured Streaming jobs over tract files."""
