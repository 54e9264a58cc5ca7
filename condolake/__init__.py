"""Change-data-capture lake for a condominium database, built on PySpark.

Change events are ingested from a message broker into an append-only *raw* layer,
transformed into typed daily *snapshots*, and aggregated into *refined* marts.
"""

__version__ = "0.1.0"
