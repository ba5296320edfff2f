"""Structured Streaming jobs that keep tables up to date despite late, duplicate or out-of-order data."""
