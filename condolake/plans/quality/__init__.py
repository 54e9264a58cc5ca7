"""Queries that validate the lake against the source database and its constraints."""
