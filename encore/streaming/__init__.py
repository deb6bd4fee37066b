"""Structured Streaming jobs over landed play extracts."""
