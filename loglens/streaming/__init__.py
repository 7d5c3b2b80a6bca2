"""Structured Streaming jobs and the exactly-once batch log they write to."""
