"""Reusable operators: bounded top-k and ranking, and bounded-memory summaries."""
