"""Structured Streaming jobs over arriving log files and tables."""
