"""Streaming jobs that monitor the throughput and ordering of the change feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    greatest,
    lit,
    try_add,
    try_multiply,
    try_subtract,
)
from pyspark.sql.streaming import DataStreamWriter

from condolake.functions.utc import (
    HOUR_MS,
    MINUTE_MS,
    epoch_ms_to_timestamp,
    period_number,
)
from condolake.model import ENVELOPE_FEED, TABLES, Feed, Table
from condolake.operators.changes import CHANGE_KEY, ROW_KEY, change_messages, first_sent
from condolake.operators.flat import POSITION_COLUMNS
from condolake.operators.frames import union_all
from condolake.operators.ordered import max_before, scan_in_order
from condolake.operators.skew import skew_aware_join
from condolake.runtime import materialize
from condolake.sources.append_log import AppendLog
from condolake.sources.keyed_table import LatestTable, TotalsTable
from condolake.sources.messages import MessageSource
from condolake.streaming.live_tables import CHANGE_MESSAGE_SCHEMA
from condolake.streaming.runner import StatefulJob, Stream, run_streams

_OPERATION_NAMES = {
    "r": "initial_reads",
    "c": "inserts",
    "u": "updates",
    "d": "deletes",
}
_IS_EDIT = "op != 'r'"


def hourly_rates(events: DataFrame) -> DataFrame:
    """Count change events by table, operation and UTC commit hour, for batch or streaming input."""
    hour_ms = try_multiply(period_number(col("commit_ms"), HOUR_MS), lit(HOUR_MS))
    return events.groupBy(
        "table_name", epoch_ms_to_timestamp(hour_ms).alias("hour_start")
    ).agg(
        *[
            count_if(col("op") == op).alias(name)
            for op, name in _OPERATION_NAMES.items()
        ],
        F.max("lsn").alias("max_lsn"),
    )


class HourlyRates:
    """Runs :func:`hourly_rates` as a streaming aggregation, upserting the updated hours.

    State is only one row per table and hour, so no watermark is needed and late data is never
    dropped.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tables: Sequence[Table] = TABLES,
        feed: Feed = ENVELOPE_FEED,
    ):
        self.spark = spark
        self.folder = folder
        self.tables = tables
        self.feed = feed
        counts_ddl = ", ".join(f"{name} bigint" for name in _OPERATION_NAMES.values())
        self.rates = LatestTable(
            spark,
            f"{folder}/rates",
            f"table_name string, hour_start timestamp, {counts_ddl}, max_lsn bigint, revision bigint",
            keys=["table_name", "hour_start"],
            order=["revision"],
        )

    def run(self, source: MessageSource) -> None:
        topics = self.feed.topics(self.tables)
        checkpoint = f"{self.folder}/checkpoint"
        stream = Stream(
            topics, self._sink, checkpoint, tied_output=self.rates.log.folder.path
        )
        run_streams(self.spark, source, [stream])

    def read(self) -> DataFrame:
        return self.rates.read().drop("revision")

    def _sink(self, messages: DataFrame) -> DataStreamWriter:
        rates = hourly_rates(change_messages(messages, self.tables, self.feed))
        return rates.writeStream.outputMode("update").foreachBatch(self._store)

    def _store(self, updated_rates: DataFrame, batch_id: int) -> None:
        # Don't skip replayed batches: Spark only commits a batch's state as its rows are consumed.
        self.rates.merge(updated_rates.withColumn("revision", lit(batch_id)))


class LateChangeRouter(StatefulJob):
    """Routes change events to the ``late`` or ``timely`` directory.

    An event is late if it was committed more than ``allowed_ms`` before an event at a lower
    offset in the same partition. Batches must arrive in offset order per partition, which Kafka
    guarantees and which is enforced for archives. An out-of-order batch fails the job to avoid
    misclassifying events.
    """

    arrival_order = ("topic", *POSITION_COLUMNS)
    _LOG = ["table_name", "msg_partition"]

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        allowed_ms: int = HOUR_MS,
        tables: Sequence[Table] = TABLES,
        feed: Feed = ENVELOPE_FEED,
    ):
        super().__init__(spark, folder, feed.topics(tables))
        self.allowed_ms = allowed_ms
        self.tables = tables
        self.feed = feed
        self.late = AppendLog(
            spark, f"{folder}/late", f"{CHANGE_MESSAGE_SCHEMA}, behind_ms bigint"
        )
        self.timely = AppendLog(spark, f"{folder}/timely", CHANGE_MESSAGE_SCHEMA)
        self.progress = LatestTable(
            spark,
            f"{folder}/progress",
            "table_name string, msg_partition int, reached_offset bigint, reached_ms bigint",
            keys=self._LOG,
            order=["reached_offset"],
        )

    def apply(self, messages: DataFrame, batch_id: str) -> None:
        if self.progress.has(batch_id):
            return
        events = materialize(change_messages(messages, self.tables, self.feed))
        # Safe to broadcast: one row per topic partition, regardless of message volume.
        prev_progress = broadcast(self.progress.read())
        new_progress = materialize(self._advance(events, prev_progress))

        prev_max_ms = max_before(col("commit_ms"))
        lateness_ms = try_subtract(greatest("ahead_ms", "reached_ms"), "commit_ms")
        # Sort only offsets and commit times. Payloads are joined against just the late offsets.
        join_keys = [*self._LOG, "msg_offset"]
        commit_times = events.select(*join_keys, "commit_ms")
        late_offsets = materialize(
            scan_in_order(
                commit_times,
                self._LOG,
                ["msg_offset"],
                stored=True,
                ahead_ms=prev_max_ms,
            )
            .join(prev_progress, self._LOG, "left")
            .select(*join_keys, lateness_ms.alias("behind_ms"))
            .filter(col("behind_ms") > self.allowed_ms)
        )
        self.late.append(events.join(late_offsets, join_keys), batch_id)
        self.timely.append(events.join(late_offsets, join_keys, "left_anti"), batch_id)
        self.progress.merge(new_progress, batch_id)

    def read(self) -> DataFrame:
        """Return the late events."""
        return self.late.read()

    def _advance(self, events: DataFrame, prev_progress: DataFrame) -> DataFrame:
        partition_stats = events.groupBy(*self._LOG).agg(
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.max("commit_ms").alias("newest_ms"),
        )
        return partition_stats.join(prev_progress, self._LOG, "left").selectExpr(
            *self._LOG,
            """IF(first_offset <= reached_offset,
                  raise_error('a batch went back in the offsets of ' || table_name),
                  last_offset) AS reached_offset""",
            "greatest(newest_ms, reached_ms) AS reached_ms",
        )


def merge_spans(spans: DataFrame, gap_ms: int) -> DataFrame:
    """Merge each row key's time spans into sessions when they are at most ``gap_ms`` apart.

    A span has ``first_ms``, ``last_ms`` and ``changes`` columns. Spans that start in the same
    ``gap_ms`` bucket always merge, so they are pre-aggregated. The window function then
    processes one span per bucket, even for hot keys.
    """
    agg_exprs = [
        F.min("first_ms").alias("first_ms"),
        F.max("last_ms").alias("last_ms"),
        F.sum("changes").alias("changes"),
    ]
    window = Window.partitionBy(*ROW_KEY).orderBy("first_ms")
    prev_end_ms = F.max("last_ms").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.groupBy(*ROW_KEY, period_number(col("first_ms"), gap_ms).alias("period"))
        .agg(*agg_exprs)
        .withColumn("after_pause", col("first_ms") > try_add(prev_end_ms, lit(gap_ms)))
        .withColumn("session", count_if("after_pause").over(window))
        .groupBy(*ROW_KEY, "session")
        .agg(*agg_exprs)
        .drop("session")
    )


class EditSessions(StatefulJob):
    """Sessionizes each row's inserts, updates and deletes, splitting on gaps over ``gap_ms``.

    Each batch's new changes are merged with the stored sessions of the affected rows, so a
    late change can extend one session or merge two.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap_ms: int = 30 * MINUTE_MS,
        tables: Sequence[Table] = TABLES,
        feed: Feed = ENVELOPE_FEED,
    ):
        super().__init__(spark, folder, feed.topics(tables))
        self.gap_ms = gap_ms
        self.tables = tables
        self.feed = feed
        self.changes = LatestTable(
            spark,
            f"{folder}/changes",
            "table_name string, row_id bigint, lsn bigint, op string, commit_ms bigint, "
            "msg_partition int, msg_offset bigint",
            keys=["row_id", "table_name", "lsn"],
            order=first_sent(),
        )
        self.sessions = TotalsTable(
            spark,
            f"{folder}/sessions",
            "table_name string, row_id bigint, first_ms bigint, last_ms bigint, changes bigint",
            keys=["row_id", "table_name", "first_ms", "last_ms"],
            drop_zeros=True,
        )

    def apply(self, messages: DataFrame, batch_id: str) -> None:
        events = change_messages(messages, self.tables, self.feed)
        changes = materialize(
            events.select(*CHANGE_KEY, "op", "commit_ms", *POSITION_COLUMNS)
        )
        if not self.sessions.has(batch_id):
            deltas = self.changes.effect_of(
                changes, [*ROW_KEY, "op", "commit_ms"], span="row_id"
            )
            edits = materialize(deltas.filter(_IS_EDIT))
            self.sessions.merge(self._session_changes(edits, changes), batch_id)
        self.changes.merge(changes, batch_id)

    def read(self) -> DataFrame:
        return self.sessions.read().select(
            *ROW_KEY,
            epoch_ms_to_timestamp(col("first_ms")).alias("first_commit"),
            epoch_ms_to_timestamp(col("last_ms")).alias("last_commit"),
            "changes",
        )

    def _session_changes(self, deltas: DataFrame, changes: DataFrame) -> DataFrame:
        """Return updated sessions for the affected rows, plus retractions of their stored ones."""
        stored_sessions = self.sessions.matching(deltas, ROW_KEY, span="row_id")
        spans = stored_sessions.unionByName(_as_spans(deltas))
        # A redelivered message can replace a duplicate that has a different commit time. Spans
        # can't be split, so in this rare case the row's sessions are rebuilt from its changes.
        retracted_keys = deltas.filter("weight < 0").select(*ROW_KEY)
        if not retracted_keys.isEmpty():
            rebuild_keys = retracted_keys.distinct()
            incoming = skew_aware_join(
                changes, rebuild_keys, ROW_KEY, "left_semi", spread_by=POSITION_COLUMNS
            )
            existing = self.changes.matching(rebuild_keys, ROW_KEY, span="row_id")
            all_changes = self.changes.combine(existing.unionByName(incoming))
            valid_spans = skew_aware_join(
                spans, rebuild_keys, ROW_KEY, "left_anti", spread_by=["first_ms"]
            )
            spans = valid_spans.unionByName(_as_spans(all_changes.filter(_IS_EDIT)))
        retractions = stored_sessions.withColumn("changes", -col("changes"))
        return union_all([merge_spans(spans, self.gap_ms), retractions])


def _as_spans(changes: DataFrame) -> DataFrame:
    return changes.selectExpr(
        *ROW_KEY, "commit_ms AS first_ms", "commit_ms AS last_ms", "1L AS changes"
    )
