"""Structured Streaming jobs that consume broker messages."""
