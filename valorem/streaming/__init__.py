"""Structured Streaming jobs that keep price and wage results current as rows arrive."""
