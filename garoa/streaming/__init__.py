"""Structured Streaming jobs. Each produces the same table as its batch counterpart."""
