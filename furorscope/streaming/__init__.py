"""Structured Streaming jobs over landing posts and the fact table."""
