"""Streaming joins between transactions and changes on other topics, in any arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    greatest,
    isnotnull,
    lit,
    unix_micros,
    when,
)

from condolake.functions.utc import DAY_MS, period_number
from condolake.model import ENVELOPE_FEED, PROPERTIES, RESIDENTS, TRANSACTIONS, Feed
from condolake.operators.changes import (
    ROW_KEY,
    change_messages,
    filter_by_table,
    decode_after_image,
)
from condolake.operators.frames import union_with_label, union_all
from condolake.operators.incremental import filter_new_rows, filter_to_batch_ranges
from condolake.operators.skew import grid_join, skew_aware_join
from condolake.operators.versions import ARRIVAL_ORDER, least_per_key
from condolake.runtime import run_concurrently, materialize
from condolake.sources.append_log import AppendLog
from condolake.sources.keyed_table import LatestTable, TotalsTable
from condolake.streaming.change_store import ChangeStore
from condolake.streaming.runner import StatefulJob


def join_subsequent_updates(
    transactions: DataFrame, updates: DataFrame, within_ms: int
) -> DataFrame:
    """Join transactions to their property's updates committed up to ``within_ms`` later.

    Commit times are bucketed by ``within_ms``, so a transaction is compared only with updates
    in its own bucket and the next. The output ``weight`` is the product of the input weights.
    """
    bucket = period_number(col("commit_ms"), within_ms)
    left = transactions.withColumn(
        "period", explode(array(bucket, bucket + 1))
    ).selectExpr(
        "imovel_id",
        "period",
        "transacao_id",
        "valor_transacao",
        "lsn AS transaction_lsn",
        "commit_ms AS transaction_ms",
        "weight AS transaction_weight",
    )
    right = updates.withColumn("period", bucket).selectExpr(
        "imovel_id", "period", "valor", "lsn AS property_lsn", "commit_ms", "weight"
    )
    return (
        grid_join(
            left, right, ["imovel_id", "period"], ["transacao_id"], ["property_lsn"]
        )
        .withColumn("delay_ms", expr("commit_ms - transaction_ms"))
        .filter(col("delay_ms").between(0, within_ms))
        .selectExpr(
            "transacao_id",
            "transaction_lsn",
            "property_lsn",
            "imovel_id",
            "delay_ms",
            "valor_transacao",
            "valor",
            "transaction_weight * weight AS weight",
        )
    )


class UpdatesAfterTransactions(StatefulJob):
    """Joins each new transaction to its property's updates up to ``within_ms`` later.

    Both sides are stored in state tables and joined incrementally: new transactions with all
    updates, and new updates with previously stored transactions. The resulting pairs are
    appended as is. In the rare case that a redelivered message corrects a change, pairs from
    the superseded version are retracted by rows with a negative ``weight``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        within_ms: int = 7 * DAY_MS,
        feed: Feed = ENVELOPE_FEED,
    ):
        super().__init__(spark, folder, feed.topics([PROPERTIES, TRANSACTIONS]))
        self.within_ms, self.feed = within_ms, feed
        self.transactions = ChangeStore(spark, f"{folder}/transactions", TRANSACTIONS)
        self.updates = ChangeStore(spark, f"{folder}/updates", PROPERTIES)
        self._wanted = {self.transactions: "op = 'c'", self.updates: "op = 'u'"}
        self.pairs = AppendLog(
            spark,
            f"{folder}/pairs",
            "transacao_id bigint, transaction_lsn bigint, property_lsn bigint, imovel_id bigint, "
            "delay_ms bigint, valor_transacao decimal(15,2), valor decimal(15,2), weight bigint",
        )

    def apply(self, messages: DataFrame, batch_id: str) -> None:
        events = change_messages(
            messages, [PROPERTIES, TRANSACTIONS], self.feed, images=["after"]
        )
        events = materialize(events.drop("msg_key", "msg_value"))
        stores = list(self._wanted)

        def get_deltas(store: ChangeStore) -> DataFrame:
            deltas = store.effect_of(store.rows_of(events), store.content, span="lsn")
            return materialize(deltas.filter(self._wanted[store]))

        # Write the pairs first: they must be computed before either store is updated.
        if not self.pairs.has(batch_id):
            self.pairs.append(
                self._new_pairs(*run_concurrently(self.spark, get_deltas, stores)),
                batch_id,
            )
        run_concurrently(
            self.spark,
            lambda store: store.merge(store.rows_of(events), batch_id),
            stores,
        )

    def read(self) -> DataFrame:
        """Return the current pairs, summing weights only for transactions with retractions."""
        pairs = self.pairs.read()
        join_keys = ["transacao_id", "transaction_lsn"]
        corrected_keys = materialize(
            pairs.filter("weight < 0").select(*join_keys).distinct()
        )
        unchanged, corrected = (
            skew_aware_join(
                pairs, corrected_keys, join_keys, how, spread_by=["property_lsn"]
            )
            for how in ("left_anti", "left_semi")
        )
        net_pairs = corrected.groupBy(*pairs.columns[:-1]).agg(
            F.sum("weight").alias("weight")
        )
        return unchanged.unionByName(net_pairs.filter("weight > 0")).drop("weight")

    def _new_pairs(
        self, new_transactions: DataFrame, new_updates: DataFrame
    ) -> DataFrame:
        old_transactions = self._stored_near(self.transactions, new_updates)
        all_updates = self._stored_near(self.updates, new_transactions).unionByName(
            new_updates, allowMissingColumns=True
        )
        return join_subsequent_updates(
            new_transactions, all_updates, self.within_ms
        ).unionByName(
            join_subsequent_updates(old_transactions, new_updates, self.within_ms)
        )

    def _stored_near(self, store: ChangeStore, deltas: DataFrame) -> DataFrame:
        """Return the stored changes whose commit times are within join range of ``deltas``."""
        in_range = filter_to_batch_ranges(
            store.log.read(), deltas, "commit_ms", margin=self.within_ms
        )
        changes = store.matching(in_range, store.keys, span="lsn")
        return materialize(
            changes.filter(self._wanted[store]).withColumn("weight", lit(1))
        )


class PendingTransactionBuffer(StatefulJob):
    """Buffers each new transaction until the property and resident it references have arrived.

    ``released`` is a deduplicated log of typed transactions for consumers that need valid
    foreign keys. ``pending`` holds the rest until their parent rows arrive. Deduplication keeps
    the first message to arrive for each change; later duplicates never replace it.
    """

    arrival_order = ARRIVAL_ORDER
    _PARENTS = (PROPERTIES, RESIDENTS)
    _KEY = ("lsn", "transacao_id")

    def __init__(self, spark: SparkSession, folder: str, feed: Feed = ENVELOPE_FEED):
        super().__init__(spark, folder, feed.topics([*self._PARENTS, TRANSACTIONS]))
        self.feed = feed
        self._columns = [*TRANSACTIONS.columns, "lsn", "arrived_at"]
        schema = (
            f"{TRANSACTIONS.typed_schema.toDDL()}, lsn bigint, arrived_at timestamp"
        )
        self.arrivals = LatestTable(
            spark,
            f"{folder}/arrivals",
            "table_name string, row_id bigint, msg_ts timestamp",
            keys=["row_id", "table_name"],
            order=[-unix_micros("msg_ts")],
        )
        self.seen = LatestTable(
            spark,
            f"{folder}/seen",
            "lsn bigint, transacao_id bigint, arrived_at timestamp",
            keys=self._KEY,
            order=[-unix_micros("arrived_at")],
        )
        self.pending = TotalsTable(
            spark,
            f"{folder}/pending",
            f"{schema}, weight bigint",
            self._columns,
            drop_zeros=True,
        )
        self.released = AppendLog(
            spark, f"{folder}/released", f"{schema}, released_at timestamp"
        )

    def apply(self, messages: DataFrame, batch_id: str) -> None:
        tables = [*self._PARENTS, TRANSACTIONS]
        events = change_messages(messages, tables, self.feed, images=["after"])
        events = materialize(events.drop("msg_key", "msg_value"))
        parents = events.filter(col("table_name") != TRANSACTIONS.name).filter(
            "op != 'd'"
        )
        transactions = decode_after_image(
            events, TRANSACTIONS, "lsn", "op", *ARRIVAL_ORDER
        )
        deduped = least_per_key(transactions, self._KEY, ARRIVAL_ORDER)
        deduped = materialize(deduped.withColumnRenamed("msg_ts", "arrived_at"))

        # Write order keeps replays idempotent: each write is derived from tables written after it.
        self.arrivals.merge(parents, batch_id)
        if not self.pending.has(batch_id):
            new_changes = filter_new_rows(
                deduped, self.seen.log.read(), self._KEY, span="lsn"
            )
            inserts = new_changes.filter("op = 'c'").select(
                *self._columns, lit(0).alias("weight")
            )
            candidates = self._with_release(
                materialize(inserts.union(self._waiting_for(parents)))
            )
            is_ready = isnotnull("released_at")
            self.released.append(candidates.filter(is_ready).drop("weight"), batch_id)
            deltas = candidates.withColumn(
                "weight", (~is_ready).cast("int") - col("weight")
            )
            self.pending.merge(deltas.filter("weight != 0"), batch_id)
        self.seen.merge(deduped, batch_id)

    def read(self) -> DataFrame:
        """Return each stored transaction's ``arrived_at``, ``released_at`` and ``status``."""
        return union_all([self.released.read(), self.pending.read()]).selectExpr(
            "transacao_id",
            "lsn",
            "arrived_at",
            "released_at",
            """CASE WHEN released_at IS NULL THEN 'pending'
                    WHEN released_at > arrived_at THEN 'held'
                    ELSE 'immediate'
               END AS status""",
        )

    def _waiting_for(self, parents: DataFrame) -> DataFrame:
        """Return the pending transactions that reference any row in ``parents``."""
        matches = [
            self.pending.matching(
                filter_by_table(parents, parent).withColumnRenamed(
                    "row_id", parent.key
                ),
                [parent.key],
            )
            for parent in self._PARENTS
        ]
        return union_all(matches).distinct()

    def _with_release(self, candidates: DataFrame) -> DataFrame:
        """Add ``released_at``, which is null until both parent rows have arrived."""
        parent_ids = {
            t.name: candidates.select(col(t.key).alias("row_id")) for t in self._PARENTS
        }
        parent_arrivals = materialize(
            self.arrivals.matching(
                union_with_label(parent_ids, "table_name"), ROW_KEY, span="row_id"
            )
        )
        df = candidates
        for parent in self._PARENTS:
            arrival_times = filter_by_table(parent_arrivals, parent).selectExpr(
                f"row_id AS {parent.key}", f"msg_ts AS {parent.name}_at"
            )
            df = skew_aware_join(
                df,
                arrival_times,
                [parent.key],
                "left",
                spread_by=["lsn"],
                sample_from=candidates,
            )
        has_parents = expr("imoveis_at IS NOT NULL AND moradores_at IS NOT NULL")
        released_at = when(
            has_parents, greatest("arrived_at", "imoveis_at", "moradores_at")
        )
        return materialize(
            df.select(*candidates.columns, released_at.alias("released_at"))
        )
