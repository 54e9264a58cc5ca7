"""Detect periods in which the CDC connector lagged behind the database."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    try_multiply,
    unix_micros,
)

from condolake.functions.utc import MINUTE_MS, epoch_ms_to_timestamp, period_number
from condolake.operators.changes import CHANGE_KEY
from condolake.operators.flat import POSITION_COLUMNS
from condolake.operators.ordered import running_sum, scan_in_order
from condolake.operators.versions import least_per_key


def detect_capture_outages(
    events: DataFrame, slot_ms: int = 10 * MINUTE_MS, max_lag_ms: int = 10 * MINUTE_MS
) -> DataFrame:
    """Find runs of *stalled* commit-time slots, with their total and delayed change counts.

    An insert, update or delete is delayed if its first delivery reached the broker more than
    ``max_lag_ms`` after the commit. A slot is stalled if more than half of its changes are
    delayed. Slots without changes neither start nor break a run.
    """
    metadata = events.select(
        *CHANGE_KEY, "op", "commit_ms", "msg_ts", *POSITION_COLUMNS
    )
    changes = least_per_key(
        metadata, CHANGE_KEY, POSITION_COLUMNS, F.min("msg_ts").alias("arrived_at")
    )
    arrival_ceil_ms = -period_number(-unix_micros("arrived_at"), 1000)
    slots = (
        changes.filter("op != 'r'")
        .groupBy(
            lit(0).alias("feed"), period_number(col("commit_ms"), slot_ms).alias("slot")
        )
        .agg(
            count("*").alias("changes"),
            count_if(arrival_ceil_ms - max_lag_ms > col("commit_ms")).alias(
                "delayed_changes"
            ),
        )
    )

    def get_slot_start(slot: Column) -> Column:
        return epoch_ms_to_timestamp(try_multiply(slot, lit(slot_ms)))

    is_healthy = expr("2 * delayed_changes <= changes")
    return (
        scan_in_order(
            slots, ["feed"], ["slot"], run=running_sum(is_healthy.cast("int"))
        )
        .filter(~is_healthy)
        .groupBy("run")
        .agg(
            get_slot_start(F.min("slot")).alias("outage_start"),
            get_slot_start(F.max("slot") + 1).alias("outage_end"),
            F.sum("changes").alias("changes"),
            F.sum("delayed_changes").alias("delayed_changes"),
        )
        .drop("run")
    )
