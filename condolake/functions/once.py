"""Optimizer barriers that keep expensive expressions to one evaluation per row.

Predicate pushdown moves a filter on a derived column below its projection, inlining the
expression at every reference. A body is then parsed several times, and the generated method
can grow too large for the JVM to compile. Filters on a generator's output are not pushed down,
so these helpers wrap the expressions in a generator that yields exactly one row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode_outer, inline_outer, struct


def evaluate_once(column: Column) -> Column:
    """Wrap one column in a single-row generator, for use in ``withColumn``."""
    return explode_outer(array(column))


def evaluate_columns_once(*columns: Column) -> Column:
    """Wrap several named columns in a single-row generator, for use in ``select``."""
    return inline_outer(array(struct(*columns)))
