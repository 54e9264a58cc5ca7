"""Business reports over typed tables that have one row per id."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    lit,
    row_number,
    unix_date,
    year,
)

from condolake.functions.utc import month_number, month_start
from condolake.model import (
    CONDOMINIUMS,
    MONEY_TOTAL,
    PROPERTIES,
    RESIDENTS,
    TRANSACTIONS,
    Table,
)
from condolake.operators.frames import union_all
from condolake.operators.ordered import previous_row, running_sum, scan_in_order
from condolake.operators.skew import skew_aware_join
from condolake.runtime import materialize


def join_properties(
    transactions: DataFrame, properties: DataFrame, *columns: str
) -> DataFrame:
    """Inner join transactions to their properties, adding the given property columns."""
    dimension = properties.select("imovel_id", *columns)
    return skew_aware_join(
        transactions, dimension, ["imovel_id"], spread_by=["transacao_id"]
    )


def build_wide_facts(
    tables: Mapping[Table, DataFrame],
    raw_tables: Mapping[Table, DataFrame] | None = None,
) -> DataFrame:
    """Enrich every transaction with its property, that property's condominium, and its resident.

    Args:
        raw_tables: The raw tables that ``tables`` are derived from, if any. Hot keys are then
            sampled from those, which avoids deriving the tables twice.
    """
    raw_tables = raw_tables or tables

    def join_dimension(
        df: DataFrame, table: Table, dimension: DataFrame, key: str
    ) -> DataFrame:
        return skew_aware_join(
            df,
            dimension,
            [key],
            "left",
            spread_by=[table.key],
            sample_from=raw_tables[table],
        )

    condominiums = tables[CONDOMINIUMS].withColumnRenamed("nome", "condominio_nome")
    residents = tables[RESIDENTS].selectExpr(
        "morador_id", "nome AS morador_nome", "condominio_id AS morador_condominio_id"
    )
    properties = join_dimension(
        tables[PROPERTIES], PROPERTIES, condominiums, "condominio_id"
    )
    # Addresses are long, so join them to the transactions last to avoid shuffling them again.
    facts = join_dimension(tables[TRANSACTIONS], TRANSACTIONS, residents, "morador_id")
    return join_dimension(facts, TRANSACTIONS, properties, "imovel_id").select(
        *TRANSACTIONS.columns,
        "tipo",
        "valor",
        "condominio_id",
        "condominio_nome",
        "endereco",
        "morador_nome",
        "morador_condominio_id",
    )


def build_condominium_overview(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Summarize residents, properties and transactions per condominium, defaulting to zero."""
    activity = (
        tables[TRANSACTIONS]
        .groupBy("imovel_id")
        .agg(*_turnover_aggregates(), F.max("data_transacao").alias("last_transaction"))
    )
    properties = tables[PROPERTIES].join(activity, "imovel_id", "left")
    residents = tables[RESIDENTS].select("condominio_id", "morador_id")
    metrics = (
        union_all([properties, residents])
        .groupBy("condominio_id")
        .agg(
            count("morador_id").alias("residents"),
            count("imovel_id").alias("properties"),
            (count("imovel_id") - count("transactions")).alias("idle_properties"),
            _sum_money("valor").alias("total_valuation"),
            F.sum("transactions").alias("transactions"),
            _sum_money("total_amount").alias("total_amount"),
            F.max("last_transaction").alias("last_transaction"),
        )
    )
    condominiums = tables[CONDOMINIUMS].select("condominio_id", "nome")
    return condominiums.join(metrics, "condominio_id", "left").fillna(0)


def monthly_growth(transactions: DataFrame, properties: DataFrame) -> DataFrame:
    """Compute monthly turnover, month-over-month growth and year-to-date totals per condominium.

    The windows run over monthly totals, so their size is bounded by the number of months.
    """
    monthly = (
        join_properties(transactions, properties, "condominio_id")
        .groupBy("condominio_id", month_number("data_transacao").alias("month"))
        .agg(*_turnover_aggregates())
        .withColumn("month_start", month_start("month"))
    )
    prev_month_window = (
        Window.partitionBy("condominio_id").orderBy("month").rangeBetween(-1, -1)
    )
    ytd_window = Window.partitionBy("condominio_id", year("month_start")).orderBy(
        "month"
    )
    growth = "try_divide(double(total_amount - previous_amount), double(abs(previous_amount)))"
    return monthly.withColumn(
        "previous_amount", F.max("total_amount").over(prev_month_window)
    ).select(
        "condominio_id",
        "month_start",
        "transactions",
        "total_amount",
        "previous_amount",
        expr(growth).alias("growth"),
        F.sum("total_amount").over(ytd_window).cast(MONEY_TOTAL).alias("year_to_date"),
    )


def turnover_cube(transactions: DataFrame, properties: DataFrame) -> DataFrame:
    """Cube turnover and exact distinct buyers by condominium, type and year; null means "all".

    Sums roll up from the finest grain. Only the buyer count needs a row per resident in each of
    the eight grouping sets, and computing it separately from the sums takes half the time.
    """
    dimensions = ["condominio_id", "tipo", "transaction_year"]
    sales = join_properties(
        transactions, properties, "condominio_id", "tipo"
    ).withColumn("transaction_year", year("data_transacao"))
    rollup_aggs = [
        F.sum("transactions").alias("transactions"),
        _sum_money("total_amount").alias("total_amount"),
    ]
    sums = (
        sales.groupBy(*dimensions)
        .agg(*_turnover_aggregates())
        .cube(*dimensions)
        .agg(*rollup_aggs)
    )
    buyer_counts = (
        sales.select(*dimensions, "morador_id")
        .distinct()
        .cube(*dimensions)
        .agg(count_distinct("morador_id").alias("buyers"))
    )
    grouped = union_all([sums, buyer_counts]).groupBy(*dimensions)
    return grouped.agg(*rollup_aggs, F.sum("buyers").alias("buyers"))


def top_spenders(
    transactions: DataFrame,
    properties: DataFrame,
    residents: DataFrame,
    places: int = 3,
) -> DataFrame:
    """Return the residents who spent the most on each condominium's properties.

    Spark applies the rank limit before the window's shuffle, so each task emits at most
    ``places`` rows per condominium.
    """
    rank_window = Window.partitionBy("condominio_id").orderBy(
        desc("total_amount"), "morador_id"
    )
    top_ranked = (
        join_properties(transactions, properties, "condominio_id")
        .groupBy("condominio_id", "morador_id")
        .agg(*_turnover_aggregates())
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= places)
    )
    with_names = skew_aware_join(
        top_ranked,
        residents.select("morador_id", "nome"),
        ["morador_id"],
        "left",
        spread_by=["condominio_id"],
        sample_from=transactions,
    )
    return with_names.select(
        "condominio_id", "place", "morador_id", "nome", "total_amount", "transactions"
    )


def moving_totals(
    transactions: DataFrame, properties: DataFrame, window_days: Sequence[int] = (7, 30)
) -> DataFrame:
    """Compute daily amounts per property type, with rolling sums and counts over calendar days."""
    daily = (
        join_properties(transactions, properties, "tipo")
        .groupBy("tipo", "data_transacao")
        .agg(*_turnover_aggregates())
        .withColumn("day", unix_date("data_transacao"))
    )
    rolling_columns = []
    for days in window_days:
        window = Window.partitionBy("tipo").orderBy("day").rangeBetween(1 - days, 0)
        rolling_columns += [
            F.sum("total_amount")
            .over(window)
            .cast(MONEY_TOTAL)
            .alias(f"amount_{days}d"),
            F.sum("transactions").over(window).alias(f"transactions_{days}d"),
        ]
    day_amount = col("total_amount").alias("day_amount")
    return daily.select("tipo", "data_transacao", day_amount, *rolling_columns)


def statements(transactions: DataFrame) -> DataFrame:
    """Add chronological line numbers and a running total to each resident's transactions."""
    lines = scan_in_order(
        transactions.select(
            "transacao_id", "morador_id", "data_transacao", "valor_transacao"
        ),
        ["morador_id"],
        ["data_transacao", "transacao_id"],
        stored=True,
        line_number=running_sum(lit(1)),
        running_total=running_sum(col("valor_transacao")),
    )
    return lines.withColumn("running_total", col("running_total").cast(MONEY_TOTAL))


def consecutive_sales(transactions: DataFrame) -> DataFrame:
    """Return each sale after a property's first, with the preceding sale in ``previous``.

    A sale is a transaction with a positive amount.
    """
    return scan_in_order(
        transactions.filter("valor_transacao > 0"),
        ["imovel_id"],
        ["data_transacao", "transacao_id"],
        stored=True,
        previous=previous_row(
            "transacao_id", "morador_id", "data_transacao", "valor_transacao"
        ),
    ).filter("previous IS NOT NULL")


def resales(transactions: DataFrame) -> DataFrame:
    """Return the buyer, seller, holding period and price change of each resale."""
    return consecutive_sales(transactions).selectExpr(
        "transacao_id",
        "imovel_id",
        "previous.transacao_id AS previous_transacao_id",
        "morador_id AS buyer_id",
        "previous.morador_id AS seller_id",
        "datediff(data_transacao, previous.data_transacao) AS days_held",
        "valor_transacao - previous.valor_transacao AS price_change",
    )


def condominium_flows(
    transactions: DataFrame, properties: DataFrame, residents: DataFrame
) -> DataFrame:
    """Aggregate transactions, buyers and amounts by home condominium and property condominium."""
    # A resident has one home, so after this step buyers can be counted without a distinct.
    buyer_totals = (
        join_properties(transactions, properties, "condominio_id")
        .groupBy("morador_id", col("condominio_id").alias("property_condominio_id"))
        .agg(*_turnover_aggregates())
    )
    with_home = skew_aware_join(
        buyer_totals,
        residents.selectExpr("morador_id", "condominio_id AS home_condominio_id"),
        ["morador_id"],
        spread_by=["property_condominio_id"],
        sample_from=transactions,
    )
    return with_home.groupBy("home_condominio_id", "property_condominio_id").agg(
        F.sum("transactions").alias("transactions"),
        count("*").alias("buyers"),
        _sum_money("total_amount").alias("total_amount"),
    )


def with_flow_shares(flow_totals: DataFrame) -> DataFrame:
    """Add each flow's ``share`` of its home condominium's transactions.

    Args:
        flow_totals: The output of :func:`condominium_flows`.
    """
    flows = materialize(flow_totals)
    home_totals = flows.groupBy("home_condominio_id").agg(
        F.sum("transactions").alias("from_home")
    )
    joined = skew_aware_join(
        flows, home_totals, ["home_condominio_id"], spread_by=["property_condominio_id"]
    )
    return joined.selectExpr(*flows.columns, "transactions / from_home AS share")


def cohorts(residents: DataFrame, transactions: DataFrame) -> DataFrame:
    """Count active residents by registration-month cohort and months since registration."""
    members = residents.select(
        "morador_id", month_number("data_registro").alias("cohort")
    )
    cohort_sizes = members.groupBy("cohort").agg(count("*").alias("cohort_size"))
    activity = (
        transactions.groupBy(
            "morador_id", month_number("data_transacao").alias("month")
        )
        .agg(F.sum("valor_transacao").alias("amount"))
        .join(members, "morador_id")
        .filter("month >= cohort")
        .groupBy("cohort", expr("month - cohort").alias("months_since"))
        .agg(
            count("*").alias("active_residents"),
            _sum_money("amount").alias("total_amount"),
        )
    )
    return activity.join(cohort_sizes, "cohort").select(
        month_start("cohort").alias("cohort_month"),
        "months_since",
        "cohort_size",
        "active_residents",
        "total_amount",
    )


def _sum_money(amount_col: str) -> Column:
    return F.sum(amount_col).cast(MONEY_TOTAL)


def _turnover_aggregates() -> list[Column]:
    return [
        count("*").alias("transactions"),
        _sum_money("valor_transacao").alias("total_amount"),
    ]
