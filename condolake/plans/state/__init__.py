"""Queries that reconstruct the current and historical state of the source tables."""
