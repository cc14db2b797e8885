"""Structured Streaming jobs over the raw broker log."""
