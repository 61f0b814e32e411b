"""Structured Streaming jobs over arriving event files."""
