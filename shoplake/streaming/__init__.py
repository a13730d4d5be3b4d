"""Structured Streaming jobs over the raw store and collection requests."""
