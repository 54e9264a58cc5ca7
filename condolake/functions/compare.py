"""Null-safe row comparisons: null equals null and differs from every non-null value."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, expr, lit, nullif, when


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, returning false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def columns_equal(left: str, right: str, columns: Sequence[str]) -> Column:
    """Check two structs or aliased tables for null-safe equality on all of ``columns``."""
    return expr(
        " AND ".join(f"{left}.`{name}` <=> {right}.`{name}`" for name in columns)
    )


def differing_columns(left: str, right: str, columns: Sequence[str]) -> Column:
    """Return the comma-separated columns that differ between two structs, or null if none do."""
    names = [when(~columns_equal(left, right, [name]), name) for name in columns]
    return nullif(concat_ws(",", *names), lit(""))
