"""Merge-on-read tables with one row per key, updated incrementally.

Rewriting a large table for every batch is too expensive, so a merge writes only the batch's
rows, and reads combine them with the existing rows by key. Once these deltas are large enough
the table is compacted, which keeps the rewrite cost proportional to the amount of data merged.
Each compaction also cleans up the files superseded by the previous one, so obsolete files do
not accumulate over the lifetime of the stream.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when
from pyspark.sql.types import StructType

from condolake.functions.compare import columns_equal
from condolake.operators.incremental import to_signed_deltas, filter_to_batch_ranges
from condolake.operators.versions import greatest_per_key
from condolake.sources.append_log import AppendLog
from condolake.sources.filesystem import Location

# Number of batches between compaction checks, and the backlog size that forces compaction.
FOLD_CHECK_INTERVAL = 16
MAX_UNCOMPACTED_BATCHES = 512


class KeyedTable(ABC):
    """A keyed table stored in ``folder``. Subclasses define how rows with the same key combine.

    Files are sorted by ``keys``, which enables data skipping for lookups on the leading key.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        keys: Sequence[str],
    ):
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self.log = AppendLog(spark, folder, self.schema)

    @abstractmethod
    def combine(self, rows: DataFrame) -> DataFrame:
        """Reduce ``rows`` to one row per key. Must be commutative and associative."""

    def read(self) -> DataFrame:
        snapshot = self.log.contents()
        rows = self.log.read(snapshot)
        already_combined = len(snapshot.live) + bool(snapshot.generations) <= 1
        return rows if already_combined else self.combine(rows)

    def matching(
        self, probe: DataFrame, on: Sequence[str], span: str | None = None
    ) -> DataFrame:
        """Return the rows matching ``probe`` in a null-safe semi join on the key columns ``on``.

        Args:
            span: A non-null join key whose value ranges are used for file skipping.
        """
        return self.combine(self._uncombined_matching(probe, on, span))

    def has(self, batch_name: str) -> bool:
        return self.log.has(batch_name)

    def load(self, rows: DataFrame) -> None:
        """Write the initial load, which must have one row per key. Later calls are no-ops."""
        self.log.append(self.conform(rows), "initial")

    def merge(self, rows: DataFrame, batch_name: str | None = None) -> None:
        """Merge ``rows`` into the table, unless ``batch_name`` is already committed."""
        self.log.append(
            self.combine(self.conform(rows)).sortWithinPartitions(*self.keys),
            batch_name,
        )
        if (
            self.log.count_batches() % FOLD_CHECK_INTERVAL == 0
            and self._worth_folding()
        ):
            self.fold()

    def fold(self) -> None:
        """Compact the table to one row per key, so reads do not need a shuffle."""
        snapshot = self.log.contents()
        if snapshot.live:
            self.log.discard_superseded()
            rows = self.combine(self.log.read(snapshot)).sort(*self.keys)
            self.log.rewrite(snapshot, rows.write.parquet)

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select, reorder and cast the columns of ``rows`` to match the table schema."""
        return rows.selectExpr(
            *[
                f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
                for f in self.schema
            ]
        )

    def _uncombined_matching(
        self, probe: DataFrame, on: Sequence[str], span: str | None
    ) -> DataFrame:
        snapshot = self.log.contents()
        stored_df = self.log.read(snapshot)
        stored_df = (
            filter_to_batch_ranges(stored_df, probe, span)
            if span and snapshot
            else stored_df
        )
        keys_df = probe.select(*on).distinct().alias("wanted")
        return stored_df.alias("stored").join(
            keys_df, columns_equal("stored", "wanted", on), "left_semi"
        )

    def _worth_folding(self) -> bool:
        snapshot = self.log.contents()
        if not snapshot.generations or len(snapshot.live) >= MAX_UNCOMPACTED_BATCHES:
            return True
        delta_bytes = sum(
            (self.log.folder / name).size_in_bytes() for name in snapshot.live
        )
        return (
            2 * delta_bytes
            >= Location(self.log.spark, snapshot.generations[-1]).size_in_bytes()
        )


class LatestTable(KeyedTable):
    """Keeps the row with the greatest ``order`` for each key, regardless of arrival order."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        keys: Sequence[str],
        order: Sequence[Column | str],
    ):
        super().__init__(spark, folder, schema, keys)
        self.order = order

    def combine(self, rows: DataFrame) -> DataFrame:
        return greatest_per_key(rows, self.keys, self.order)

    def before_and_after(
        self, rows: DataFrame, columns: Sequence[str], on: Sequence[str], span: str
    ) -> DataFrame:
        """Return the before- and after-image of each matching key if ``rows`` were upserted.

        Keys are matched as in :meth:`matching`. ``old`` and ``new`` are structs of ``columns``;
        ``old`` is null for new keys.
        """
        incoming_df = self.conform(rows).withColumn("held", lit(False))
        stored_df = self._uncombined_matching(rows, on, span).withColumn(
            "held", lit(True)
        )
        row_struct = struct(*columns)
        sort_key = struct(*self.order)
        return (
            incoming_df.unionByName(stored_df)
            .groupBy(*self.keys)
            .agg(
                max_by(row_struct, when(col("held"), sort_key)).alias("old"),
                max_by(row_struct, sort_key).alias("new"),
            )
        )

    def effect_of(
        self, rows: DataFrame, columns: Sequence[str], span: str
    ) -> DataFrame:
        """Return the changes to ``columns`` that upserting ``rows`` would produce.

        See :func:`to_signed_deltas` for the output format.
        """
        return to_signed_deltas(self.before_and_after(rows, columns, self.keys, span))


class TotalsTable(KeyedTable):
    """Sums all non-key columns per key. Negative values retract earlier contributions.

    Name each merged batch so that replays are not double-counted. With ``drop_zeros``, keys
    whose totals are all zero are dropped.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        keys: Sequence[str],
        drop_zeros: bool = False,
    ):
        super().__init__(spark, folder, schema, keys)
        self.drop_zeros = drop_zeros

    def combine(self, rows: DataFrame) -> DataFrame:
        sum_columns = [name for name in self.schema.names if name not in self.keys]
        totals_df = rows.groupBy(*self.keys).agg(
            *[F.sum(name).alias(name) for name in sum_columns]
        )
        if self.drop_zeros:
            totals_df = totals_df.filter(
                " OR ".join(f"`{name}` != 0" for name in sum_columns)
            )
        return self.conform(totals_df)
