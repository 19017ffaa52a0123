"""Structured Streaming jobs over order lines and reviews."""
