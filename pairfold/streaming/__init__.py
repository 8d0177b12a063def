"""Structured Streaming jobs over raw interaction rows arriving as files."""
