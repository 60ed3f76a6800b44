"""Structured Streaming jobs over the keyed user topic."""
