"""Structured Streaming jobs over message topics and arriving log files."""
