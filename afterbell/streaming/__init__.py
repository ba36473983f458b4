"""Structured Streaming versions of the jobs. None of them drops late-arriving data."""
