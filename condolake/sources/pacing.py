"""Per-partition rate limiting for message streams.

Spark can only limit the total batch size, which it divides among topic partitions in proportion
to their backlog. This module routes each topic partition through a single task that sleeps as
needed. The limit therefore applies per partition regardless of the partition count, and also
holds for bounded (``availableNow``) runs.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def throttle(messages: DataFrame, records_per_second: float) -> DataFrame:
    """Delay messages so that no topic partition exceeds ``records_per_second``."""
    partition_cols = ["topic", "msg_partition"]

    # Nested so that it is pickled by value and executors don't need to import this package.
    def rate_limit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start_time = time.monotonic()
        total_counts = Counter()
        for batch in batches:
            batch_counts = (
                pa.table(batch).group_by(partition_cols).aggregate([([], "count_all")])
            )
            for row in batch_counts.to_pylist():
                total_counts[row["topic"], row["msg_partition"]] += row["count_all"]
            emit_time = (
                start_time + max(total_counts.values(), default=0) / records_per_second
            )
            time.sleep(max(0.0, emit_time - time.monotonic()))
            yield batch

    num_tasks = messages.sparkSession.sparkContext.defaultParallelism
    return messages.repartition(num_tasks, *partition_cols).mapInArrow(
        rate_limit, messages.schema
    )
