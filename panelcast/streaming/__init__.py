"""Structured Streaming jobs over price deliveries."""
