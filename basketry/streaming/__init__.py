"""Restartable Structured Streaming jobs over arriving till logs and purchase lines."""
