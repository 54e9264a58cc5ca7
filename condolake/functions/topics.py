"""Folder and table names derived from topics of the form ``<server>.<schema>.<table>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import substring_index, translate


def folder_name(topic: Column | str) -> Column:
    """Return the topic's raw-layer folder name, replacing dots with underscores."""
    return translate(topic, ".", "_")


def table_name(topic: Column | str) -> Column:
    """Return the topic's last segment, or the whole topic if it has no dot."""
    return substring_index(topic, ".", -1)
