"""Structured Streaming versions of the jobs over arriving log and call files."""
