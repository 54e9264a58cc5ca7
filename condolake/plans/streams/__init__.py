"""Queries that consume broker messages as a stream."""
