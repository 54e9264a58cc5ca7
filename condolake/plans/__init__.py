"""Predefined queries over a :class:`~condolake.sources.dataset.Dataset` directory.

Each area's ``queries`` module defines functions that take ``(spark, data_dir)`` and return a
DataFrame. Queries that write also accept ``lake_root``, which defaults to a new directory
under ``spark.checkpoint.dir``. In both cases they read back and return the written data.
"""

from datetime import date

# Default date of a dataset's database export, taken at 00:00 UTC.
EXPORT_DATE = date(2024, 10, 1)
