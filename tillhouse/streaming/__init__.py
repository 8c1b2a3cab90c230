"""Structured Streaming jobs over deliveries of staged lines."""
