"""Graph analytics on the transaction networks of residents and condominiums."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from condolake.model import CONDOMINIUMS, PROPERTIES, RESIDENTS, TRANSACTIONS, Table
from condolake.operators.graph import connected_components, page_rank
from condolake.operators.reports import condominium_flows
from condolake.operators.skew import skew_aware_join
from condolake.runtime import materialize


def trading_groups(transactions: DataFrame) -> DataFrame:
    """Group residents into connected components linked by transactions on the same property.

    Each resident who transacted on a property is linked to that property's lowest resident id,
    its *anchor*. This requires one edge per resident instead of one per pair.
    """
    anchors = materialize(
        transactions.groupBy("imovel_id").agg(F.min("morador_id").alias("node"))
    )
    edges = skew_aware_join(
        transactions, anchors, ["imovel_id"], spread_by=["transacao_id"]
    )
    components = connected_components(
        edges.selectExpr("morador_id AS a", "node AS b").distinct()
    )
    property_counts = anchors.groupBy("node").agg(count("*").alias("properties"))
    group_stats = (
        components.join(property_counts, "node", "left")
        .groupBy("component")
        .agg(
            F.min("node").alias("group_id"),
            count("*").alias("group_residents"),
            F.sum("properties").alias("group_properties"),
        )
    )
    return skew_aware_join(
        components, group_stats, ["component"], spread_by=["node"]
    ).selectExpr(
        "node AS morador_id", "group_id", "group_residents", "group_properties"
    )


def flow_rank(tables: Mapping[Table, DataFrame], iterations: int = 20) -> DataFrame:
    """Compute PageRank over condominiums.

    Each purchase is an edge from the buyer's home condominium to the property's condominium.
    """
    condominium_ids = tables[CONDOMINIUMS].select("condominio_id")

    def drop_orphan_rows(table: Table) -> DataFrame:
        return skew_aware_join(
            tables[table],
            condominium_ids,
            ["condominio_id"],
            "left_semi",
            spread_by=[table.key],
        )

    properties = drop_orphan_rows(PROPERTIES)
    residents = drop_orphan_rows(RESIDENTS)
    edges = condominium_flows(tables[TRANSACTIONS], properties, residents).selectExpr(
        "home_condominio_id AS source",
        "property_condominio_id AS target",
        "transactions AS weight",
    )
    ranked = page_rank(
        condominium_ids.toDF("node"), edges.filter("source != target"), iterations
    )
    return ranked.withColumnRenamed("node", "condominio_id")
