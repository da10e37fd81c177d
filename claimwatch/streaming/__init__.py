"""Structured Streaming jobs over the order topic and the claims table."""
