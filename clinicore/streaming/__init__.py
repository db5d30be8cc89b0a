"""Structured Streaming jobs over landing extracts."""
