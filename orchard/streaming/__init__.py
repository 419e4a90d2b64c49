"""Structured Streaming jobs over posts landing as files."""
