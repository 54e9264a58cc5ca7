"""Tables and aggregates maintained incrementally by streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct, when

from condolake.functions.utc import midnight_ms
from condolake.jobs.replicas import TableReplica
from condolake.model import ENVELOPE_FEED, FLAT_FEED, TABLES, TRANSACTIONS, Feed, Table
from condolake.operators.changes import CHANGE_KEY, change_messages, deduplicate_changes
from condolake.operators.flat import POSITION_COLUMNS, flat_records
from condolake.operators.incremental import filter_new_rows, to_signed_deltas
from condolake.operators.marts import DAILY_BY_TYPE, MART_SCHEMAS, daily_by_type
from condolake.operators.normalize import normalize
from condolake.runtime import materialize
from condolake.sources.append_log import AppendLog
from condolake.sources.keyed_table import TotalsTable
from condolake.sources.messages import MESSAGE_SCHEMA
from condolake.streaming.change_store import ChangeStore
from condolake.streaming.runner import StatefulJob

CHANGE_MESSAGE_SCHEMA = f"{MESSAGE_SCHEMA}, table_name string, row_id bigint, lsn bigint, op string, commit_ms bigint"


class LiveDailyMart(StatefulJob):
    """Aggregates each batch of flat transactions into the daily mart by property type."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        properties: DataFrame,
        feed: Feed = FLAT_FEED,
    ):
        super().__init__(spark, folder, [feed.topic(TRANSACTIONS)])
        self.properties, self.feed = properties, feed
        self.mart = TotalsTable(
            spark,
            f"{folder}/mart",
            MART_SCHEMAS[DAILY_BY_TYPE],
            ["data_transacao", "tipo"],
        )
        self.tied_output = self.mart.log.folder.path

    def apply(self, messages: DataFrame, batch_id: str) -> None:
        transactions = normalize(flat_records(messages, TRANSACTIONS, self.feed))
        self.mart.merge(daily_by_type(transactions, self.properties), batch_id)

    def read(self) -> DataFrame:
        return self.mart.read()


class LiveReplica(StatefulJob):
    """Maintains a replica of a source table by applying its inserts, updates and deletes."""

    def __init__(
        self, spark: SparkSession, folder: str, table: Table, feed: Feed = ENVELOPE_FEED
    ):
        super().__init__(spark, folder, [feed.topic(table)])
        self.feed = feed
        self.replica = TableReplica(spark, f"{folder}/{table.name}", table)

    def apply(self, messages: DataFrame, batch_id: str) -> None:
        events = change_messages(
            messages, [self.replica.table], self.feed, images=["after"]
        )
        self.replica.merge(events, batch_id)

    def read(self) -> DataFrame:
        return self.replica.read()


class LiveResidentTotals(StatefulJob):
    """Maintains the count and total amount of non-deleted transactions per resident.

    An envelope's before image may be missing or stale, so the amount to retract is looked up
    in a ledger of transaction versions instead.

    Args:
        since: Date of the snapshot passed to :meth:`seed`, taken at the start of that day.
            Changes committed earlier are already in the snapshot and are ignored.
    """

    def __init__(
        self, spark: SparkSession, folder: str, since: date, feed: Feed = ENVELOPE_FEED
    ):
        super().__init__(spark, folder, [feed.topic(TRANSACTIONS)])
        self.since, self.feed = since, feed
        self.ledger = ChangeStore(spark, f"{folder}/ledger", TRANSACTIONS, by_row=True)
        self.totals = TotalsTable(
            spark,
            f"{folder}/totals",
            "morador_id bigint, transactions bigint, amounts bigint, total decimal(25,2)",
            ["morador_id"],
            drop_zeros=True,
        )

    def seed(self, transactions: DataFrame) -> None:
        """Initialize state from a snapshot of the transactions. No-op if already seeded."""
        null_cols = dict.fromkeys(["lsn", "msg_ts", *POSITION_COLUMNS], lit(None))
        snapshot_cols = {"op": lit("r"), "commit_ms": lit(midnight_ms(self.since))}
        self.ledger.load(transactions.withColumns(null_cols | snapshot_cols))
        contributions = self._contributions(
            transactions.selectExpr("*", "1L AS weight")
        )
        self.totals.load(self.totals.combine(contributions))

    def apply(self, messages: DataFrame, batch_id: str) -> None:
        events = change_messages(messages, [TRANSACTIONS], self.feed, images=["after"])
        changes = materialize(self.ledger.rows_of(events))
        # Merge the totals first: their deltas must be computed before the ledger is updated.
        self.totals.merge(self._contributions(self._effect_of(changes)), batch_id)
        self.ledger.merge(changes, batch_id)

    def read(self) -> DataFrame:
        return self.totals.read().selectExpr(
            "morador_id",
            "transactions",
            "IF(amounts > 0, total, NULL) AS valor_total_transacoes",
        )

    def _effect_of(self, changes: DataFrame) -> DataFrame:
        """Return signed deltas for the transaction versions that ``changes`` add or retract."""
        columns = ["morador_id", "valor_transacao", "op", "commit_ms"]
        versions = self.ledger.before_and_after(
            changes, columns, ["transacao_id"], "transacao_id"
        )

        def get_latest(side: str) -> Column:
            is_since_seed = col(f"{side}.commit_ms") >= midnight_ms(self.since)
            return max_by(side, when(is_since_seed, struct("lsn"))).alias(side)

        latest_versions = versions.groupBy("transacao_id").agg(
            get_latest("old"), get_latest("new")
        )
        return to_signed_deltas(latest_versions).filter("op != 'd'")

    @staticmethod
    def _contributions(deltas: DataFrame) -> DataFrame:
        return deltas.selectExpr(
            "morador_id",
            "weight AS transactions",
            "IF(valor_transacao IS NULL, 0, weight) AS amounts",
            "IF(weight > 0, valor_transacao, -valor_transacao) AS total",
        )


class DedupedChangeLog(StatefulJob):
    """Appends one message per change, deduplicating each batch against the existing log."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tables: Sequence[Table] = TABLES,
        feed: Feed = ENVELOPE_FEED,
    ):
        super().__init__(spark, folder, feed.topics(tables))
        self.tables, self.feed = tables, feed
        self.log = AppendLog(spark, f"{folder}/log", CHANGE_MESSAGE_SCHEMA)

    def apply(self, messages: DataFrame, batch_id: str) -> None:
        changes = deduplicate_changes(change_messages(messages, self.tables, self.feed))
        if self.log.contents():
            changes = filter_new_rows(
                materialize(changes), self.log.read(), CHANGE_KEY, span="lsn"
            )
        self.log.append(changes.sortWithinPartitions("lsn"), batch_id)

    def read(self) -> DataFrame:
        return self.log.read()
