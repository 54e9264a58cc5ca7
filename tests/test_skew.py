"""Salting hot keys must balance load across tasks without changing results."""

import statistics
from collections import defaultdict
from random import Random

import pytest
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id

from condolake.operators import ordered
from condolake.operators.anomalies import compute_doubled_medians
from condolake.operators.skew import find_hot_keys, grid_join, skew_aware_join
from tests.builders import row_multiset
from tests.fixtures import session_settings

pytestmark = pytest.mark.usefixtures("large_data_plans")

SCHEMA = "key bigint, place bigint, value bigint"


def skewed_rows(num_rows=900, seed=0):
    """Generate rows with about a third on key 1, a sixth on the null key, and the rest uniform."""
    rng = Random(seed)
    positions = [-(2**63), 2**63 - 1, *rng.sample(range(-(10**6), 10**6), num_rows - 2)]
    keys = [rng.choice([1, 1, None, *rng.sample(range(2, 200), 3)]) for _ in positions]
    amounts = [rng.choice([None, None, rng.randrange(-50, 50)]) for _ in positions]
    return list(zip([1, 1, *keys[2:]], positions, amounts, strict=True))


def largest_task_share(df):
    """Return the largest fraction of key 1's rows handled by one task after the last shuffle."""
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        partition_counts = row_multiset(df.select("key", spark_partition_id()))
    hot_key_counts = [count for (key, _), count in partition_counts.items() if key == 1]
    return max(hot_key_counts) / sum(hot_key_counts)


def test_ordered_scans_match_sequential_reference(spark):
    rows = skewed_rows()
    value_or_zero = coalesce("value", lit(0))
    scanned_df = ordered.scan_in_order(
        spark.createDataFrame(rows, SCHEMA),
        ["key"],
        ["place"],
        so_far=ordered.running_sum(value_or_zero),
        total=ordered.key_total(value_or_zero),
        peak=ordered.max_before(col("value")),
        known=ordered.last_non_null(col("value")),
        before=ordered.previous_row("value"),
        after=ordered.next_row("value"),
    )

    expected = []
    for key in {row[0] for row in rows}:
        sorted_rows = sorted(row[1:] for row in rows if row[0] == key)
        amounts = [value for _, value in sorted_rows]
        for index, (position, value) in enumerate(sorted_rows):
            prior_amounts = [amount for amount in amounts[:index] if amount is not None]
            seen_amounts = prior_amounts + [value] * (value is not None)
            scan_values = (
                sum(seen_amounts),
                sum(filter(None, amounts)),
                max(prior_amounts, default=None),
                seen_amounts[-1] if seen_amounts else None,
                (amounts[index - 1],) if index else None,
                (amounts[index + 1],) if index + 1 < len(sorted_rows) else None,
            )
            expected.append((key, position, value, *scan_values))
    assert row_multiset(scanned_df) == row_multiset(expected)
    assert largest_task_share(scanned_df.filter("so_far IS NOT NULL")) < 0.5


def test_ordered_scans_reject_unsupported_order_column_type(spark):
    df = spark.createDataFrame([(1, "a")], "key int, name string")
    with pytest.raises(TypeError, match="name"):
        ordered.scan_in_order(
            df, ["key"], ["name"], before=ordered.previous_row("name")
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_join_matches_plain_join(spark, how):
    fact_df = spark.createDataFrame(skewed_rows(), SCHEMA)
    dim_df = spark.range(1, 300, 2).selectExpr("id AS key", "-id AS label")
    salted_df = skew_aware_join(fact_df, dim_df, ["key"], how, spread_by=["place"])
    expected_df = fact_df.join(dim_df, "key", how)
    assert salted_df.columns == expected_df.columns
    assert row_multiset(salted_df) == row_multiset(expected_df)


def test_skew_aware_join_distributes_hot_key_across_tasks(spark):
    fact_df = spark.createDataFrame(skewed_rows(), SCHEMA)
    dim_df = spark.range(300).toDF("key")
    assert largest_task_share(fact_df.join(dim_df, "key")) == 1
    assert (
        largest_task_share(
            skew_aware_join(fact_df, dim_df, ["key"], spread_by=["place"])
        )
        < 0.5
    )


def test_skew_aware_join_rejects_full_join_and_mismatched_key_types(spark):
    fact_df = spark.createDataFrame(skewed_rows(), SCHEMA)
    dim_df = spark.range(3).toDF("key")
    with pytest.raises(ValueError, match="full"):
        skew_aware_join(fact_df, dim_df, ["key"], "full", spread_by=["place"])
    with pytest.raises(TypeError, match="types"):
        skew_aware_join(
            fact_df, dim_df.selectExpr("int(key) AS key"), ["key"], spread_by=["place"]
        )


def test_grid_join_matches_plain_join_when_both_sides_are_skewed(spark):
    left_df = spark.createDataFrame(skewed_rows(150, seed=1), SCHEMA)
    right_df = spark.createDataFrame(skewed_rows(150, seed=2), SCHEMA).toDF(
        "key", "spot", "other"
    )
    joined_df = grid_join(left_df, right_df, ["key"], ["place"], ["spot"])
    assert row_multiset(joined_df) == row_multiset(left_df.join(right_df, "key"))
    assert largest_task_share(joined_df) < 0.3


def test_hot_key_and_salt_bucket_counts_are_bounded_by_partition_count(spark):
    all_hot_df = spark.range(20_000).selectExpr("id % 100 AS key")
    hot_keys = find_hot_keys(all_hot_df, ["key"])
    assert len(hot_keys) == 8
    assert sum(key.pieces for key in hot_keys) <= 3 * 8
    assert find_hot_keys(spark.range(1000), ["id"]) == []


def test_medians_are_exact_for_odd_and_even_groups(spark):
    rows = [row for row in skewed_rows(1500) if row[2] is not None]
    groups = defaultdict(list)
    for key, _, value in rows:
        groups[key].append(value)
    expected = [
        (key, len(group), 2 * statistics.median(group)) for key, group in groups.items()
    ]
    medians_df = compute_doubled_medians(
        spark.createDataFrame(rows, SCHEMA), ["key"], "value"
    )
    assert row_multiset(medians_df) == row_multiset(expected)
