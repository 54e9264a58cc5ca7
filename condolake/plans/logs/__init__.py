"""Queries that derive new logs from the feeds."""
