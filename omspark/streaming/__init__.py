"""Structured Streaming jobs over the order and event feeds."""
