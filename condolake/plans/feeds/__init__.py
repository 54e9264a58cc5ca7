"""Queries that decode and audit broker messages."""
