"""Incremental refresh of the daily mart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, substring_index

from condolake.model import MONEY_TOTAL
from condolake.operators.marts import DAILY_BY_TYPE, MART_SCHEMAS, daily_by_type
from condolake.runtime import materialize, scratch_scope
from condolake.sources.filesystem import Location
from condolake.sources.folders import replace_partitions


class RefreshableDailyMart:
    """The daily mart by property type, stored as plain Parquet partitioned by ``month``.

    Transactions arrive in numbered batches, and each row's ``delivery`` records the last batch
    that updated its day. A batch overwrites only the affected month partitions, however old
    they are, and never rereads earlier transactions.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def add(
        self, transactions: DataFrame, properties: DataFrame, delivery: int
    ) -> None:
        """Merge a batch of typed transactions into the mart. The first batch creates it.

        Batches must be added in ``delivery`` order. Retries are idempotent, even after a
        failure: only days the batch has not yet been applied to are updated.
        """
        Location(self.spark, self.folder).make_folder()
        with scratch_scope(self.spark):
            metadata_columns = {
                "delivery": lit(delivery),
                "month": _month_partition_key(col("data_transacao")),
            }
            incoming_df = materialize(
                daily_by_type(transactions, properties).withColumns(metadata_columns)
            )
            months = [
                row.month for row in incoming_df.select("month").distinct().collect()
            ]
            if months:
                merged_df = _merge_aggregates(
                    self.read().filter(col("month").isin(months)), incoming_df
                )
                num_partitions = min(
                    len(months), self.spark.sparkContext.defaultParallelism
                )
                replace_partitions(
                    merged_df.repartition(num_partitions, "month"), self.folder, "month"
                )

    def read(self) -> DataFrame:
        schema = f"{MART_SCHEMAS[DAILY_BY_TYPE]}, delivery int, month string"
        return self.spark.read.schema(schema).parquet(self.folder)


def _month_partition_key(day: Column) -> Column:
    return coalesce(substring_index(day, "-", 2), lit("unknown"))


def _merge_aggregates(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Add incoming aggregates to existing ones, skipping days that already include the batch.

    Both inputs are mart rows, so a day's window holds at most two rows per property type.
    """
    day_window = Window.partitionBy("data_transacao")
    return (
        existing_df.withColumn("is_stored", lit(True))
        .unionByName(incoming_df.withColumn("is_stored", lit(False)))
        .withColumn(
            "reached", F.max(expr("IF(is_stored, delivery, NULL)")).over(day_window)
        )
        .filter("is_stored OR reached IS NULL OR reached < delivery")
        .withColumn("delivery", F.max("delivery").over(day_window))
        .groupBy("data_transacao", "tipo", "delivery", "month")
        .agg(
            F.sum("valor_total_diario").cast(MONEY_TOTAL).alias("valor_total_diario"),
            F.sum("total_transacoes_diarias").alias("total_transacoes_diarias"),
        )
        .select(*existing_df.columns)
    )
