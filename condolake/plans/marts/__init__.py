"""Queries that build the refined layer."""
