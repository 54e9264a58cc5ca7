"""Reports on turnover, residents, anomalies and trading networks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from condolake.model import PROPERTIES, RESIDENTS, TRANSACTIONS, Table
from condolake.operators import anomalies, networks, reports, sketches
from condolake.sources.dataset import Dataset
from condolake.sources.folders import replace_table
from condolake.sources.lake import Lake


def condominium_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize residents, properties and transactions per condominium, including empty ones.

    Transactions are attributed to their property's condominium. Idle properties are those with
    no transactions.
    """
    return reports.build_condominium_overview(Dataset(spark, data_dir).exports())


def condominium_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly turnover, month-over-month growth and year-to-date totals per condominium.

    ``growth`` is a fraction of the previous calendar month's total, or null if that total is
    missing or zero.
    """
    return reports.monthly_growth(
        *_read_exports(spark, data_dir, TRANSACTIONS, PROPERTIES)
    )


def turnover_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of turnover and buyer counts by condominium, property type and year.

    A null dimension marks a subtotal over all its values. Distinct buyer counts are not additive.
    """
    return reports.turnover_cube(
        *_read_exports(spark, data_dir, TRANSACTIONS, PROPERTIES)
    )


def top_residents_per_condominium(
    spark: SparkSession, data_dir: str, top_n: int = 3
) -> DataFrame:
    """Return the top residents by total spend on each condominium's properties.

    Residents are ranked regardless of where they live. Ties are broken by lowest id.
    """
    exports = _read_exports(spark, data_dir, TRANSACTIONS, PROPERTIES, RESIDENTS)
    return reports.top_spenders(*exports, places=top_n)


def daily_moving_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 7-day and 30-day totals per property type.

    Returns one row per type and day with transactions. Windows span calendar days, including
    days with no transactions.
    """
    return reports.moving_totals(
        *_read_exports(spark, data_dir, TRANSACTIONS, PROPERTIES)
    )


def resident_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each resident's transactions with a running total.

    Returns one row per transaction, ordered by date and then by id.
    """
    return reports.statements(Dataset(spark, data_dir).export(TRANSACTIONS))


def cross_condominium_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchases by the buyer's home condominium and the property's condominium.

    Returns one row per origin-destination pair, with its ``share`` of the origin's
    transactions.
    """
    exports = _read_exports(spark, data_dir, TRANSACTIONS, PROPERTIES, RESIDENTS)
    return reports.with_flow_shares(reports.condominium_flows(*exports))


def property_resales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each sale to the property's previous sale, with the holding period and price change.

    Only positive amounts count as sales. The previous buyer is assumed to be the seller.
    """
    return reports.resales(Dataset(spark, data_dir).export(TRANSACTIONS))


def resident_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group residents into cohorts by registration month and count those active each later month.

    Cohort size includes residents who never transact, so retention is a simple ratio.
    """
    return reports.cohorts(*_read_exports(spark, data_dir, RESIDENTS, TRANSACTIONS))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sale price outliers within each condominium and property type.

    Outliers are more than six median absolute deviations from the median, a threshold that is
    robust to data entry errors.
    """
    return anomalies.find_price_outliers(
        *_read_exports(spark, data_dir, TRANSACTIONS, PROPERTIES)
    )


def double_entered_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transactions entered under different ids.

    Key constraints do not catch these. ``original_id`` is the lowest id in each duplicate group.
    """
    return anomalies.find_duplicate_transactions(
        Dataset(spark, data_dir).export(TRANSACTIONS)
    )


def duplicate_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find residents registered more than once in a condominium under variants of the same name.

    Returns every member of each duplicate group, with the group's lowest id and its size.
    """
    return anomalies.find_duplicate_registrations(
        Dataset(spark, data_dir).export(RESIDENTS)
    )


def approx_active_residents(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Store buyer sketches per condominium and month, and estimate distinct buyers from them.

    Distinct counts are not additive, but sketches can be merged. A null grouping key marks a
    subtotal over all its values.
    """
    buyer_sketches = sketches.buyer_sketches(
        *_read_exports(spark, data_dir, TRANSACTIONS, PROPERTIES)
    )
    output_path = f"{Lake.at(spark, lake_root).refined}/buyer_sketches"
    return sketches.estimate_distinct_buyers(replace_table(buyer_sketches, output_path))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of transaction amounts per property type and year.

    Each estimate is an amount observed in its group. Counts are exact.
    """
    return sketches.amount_quantiles(
        *_read_exports(spark, data_dir, TRANSACTIONS, PROPERTIES)
    )


def trading_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of residents linked by transactions on the same properties.

    Returns one row per resident with a transaction. Each component is identified by its lowest
    resident id.
    """
    return networks.trading_groups(Dataset(spark, data_dir).export(TRANSACTIONS))


def condominium_flow_rank(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Rank condominiums by PageRank over the graph of purchases between them.

    Attracting buyers from other highly ranked condominiums raises ``score``. Scores sum to 1.
    """
    return networks.flow_rank(Dataset(spark, data_dir).exports(), iterations)


def _read_exports(
    spark: SparkSession, data_dir: str, *tables: Table
) -> list[DataFrame]:
    return [Dataset(spark, data_dir).export(table) for table in tables]
