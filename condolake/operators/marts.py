"""The three data marts of the refined layer.

Logically, the marts join each transaction to *every* row of its property, and a snapshot of the
raw log has many rows per property. To avoid join fan-out, transactions are pre-aggregated before
the join and the results are multiplied by the property's row count. A property that is a hot key
on both sides therefore costs little more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from condolake.functions.utc import day_key
from condolake.model import MONEY, MONEY_TOTAL

# Published mart names and schemas.
PER_CONDOMINIUM = "transacoes_por_condominio"
PER_RESIDENT = "valor_total_por_morador"
DAILY_BY_TYPE = "transacoes_diarias_por_tipo"
MART_SCHEMAS = {
    PER_CONDOMINIUM: "condominio_id bigint, total_transacoes_por_condominio bigint",
    PER_RESIDENT: "morador_id bigint, valor_total_transacoes decimal(25,2)",
    DAILY_BY_TYPE: (
        "data_transacao string, tipo string, "
        "valor_total_diario decimal(25,2), total_transacoes_diarias bigint"
    ),
}


def as_money(amount: Column) -> Column:
    """Cast an amount to a two-place decimal so that sums are exact regardless of order."""
    return amount.cast(MONEY)


def count_per_property(transactions: DataFrame) -> DataFrame:
    """Count non-null transaction ids per property id, including ids with no matching property."""
    return transactions.groupBy("imovel_id").agg(
        count("transacao_id").alias("total_transacoes")
    )


def count_per_condominium(transactions: DataFrame, properties: DataFrame) -> DataFrame:
    """Count transactions by their property's condominium."""
    joined_row_count = col("total_transacoes") * col("property_rows")
    return (
        count_per_property(transactions)
        .join(_count_property_rows(properties, "condominio_id"), "imovel_id")
        .groupBy("condominio_id")
        .agg(F.sum(joined_row_count).alias("total_transacoes_por_condominio"))
    )


def total_per_resident(transactions: DataFrame) -> DataFrame:
    """Sum transaction amounts per resident, including transactions with no matching property."""
    total = F.sum(as_money(col("valor_transacao")))
    return transactions.groupBy("morador_id").agg(total.alias("valor_total_transacoes"))


def daily_by_type(transactions: DataFrame, properties: DataFrame) -> DataFrame:
    """Compute the total amount and transaction count per day and property type."""
    daily_totals = transactions.groupBy("imovel_id", "data_transacao").agg(
        F.sum(as_money(col("valor_transacao"))).alias("amount"),
        count("transacao_id").alias("transactions"),
    )
    return (
        daily_totals.join(_count_property_rows(properties, "tipo"), "imovel_id")
        .groupBy("data_transacao", "tipo")
        .agg(
            expr("sum(amount * property_rows)")
            .cast(MONEY_TOTAL)
            .alias("valor_total_diario"),
            expr("sum(transactions * property_rows)").alias("total_transacoes_diarias"),
        )
        .withColumn("data_transacao", day_key(col("data_transacao")))
    )


def build_marts(transactions: DataFrame, properties: DataFrame) -> dict[str, DataFrame]:
    """Build all three marts from typed transactions and properties, keyed by mart name."""
    return {
        PER_CONDOMINIUM: count_per_condominium(transactions, properties),
        PER_RESIDENT: total_per_resident(transactions),
        DAILY_BY_TYPE: daily_by_type(transactions, properties),
    }


def _count_property_rows(properties: DataFrame, group_col: str) -> DataFrame:
    return properties.groupBy("imovel_id", group_col).agg(
        count("*").alias("property_rows")
    )
