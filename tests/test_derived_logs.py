"""Tests for the invariants of the republished change log and the transaction ledger."""

from itertools import groupby
from operator import attrgetter

import pytest

from condolake.operators.changes import change_messages
from condolake.plans.logs.queries import post_transaction_ledger, republish_change_log
from condolake.sources.messages import MESSAGE_SCHEMA
from tests.builders import row_multiset
from tests.comparison import sql_rows


@pytest.mark.parametrize("dataset", ["sample_dir", "awkward_dir"])
def test_republished_log_is_complete_and_ordered(
    spark, request, lake, large_data_plans, dataset
):
    data_dir = request.getfixturevalue(dataset)
    rows = republish_change_log(spark, data_dir, lake.root, partitions=3).collect()
    expected_sql = """
        WITH envelope_messages AS (FROM standby_messages)
        SELECT topic, row_id, lsn, is_tombstone, encode('{"' || key_name || '":' || row_id || '}'),
               IF(is_tombstone, NULL, msg_value)
        FROM {{changes}}, (VALUES (false), (true)) AS kinds(is_tombstone)
        WHERE op = 'd' OR NOT is_tombstone"""
    assert row_multiset(row[:4] + row[6:] for row in rows) == row_multiset(
        sql_rows(expected_sql, data_dir)
    )
    partition_assignments = {(row.topic, row.row_id, row.msg_partition) for row in rows}
    assert len(partition_assignments) == len(
        {assignment[:2] for assignment in partition_assignments}
    )
    assert {row.msg_partition for row in rows} == {0, 1, 2}

    rows.sort(key=attrgetter("topic", "msg_partition", "lsn", "row_id", "is_tombstone"))
    for _, partition in groupby(rows, attrgetter("topic", "msg_partition")):
        offsets = [row.msg_offset for row in partition]
        assert offsets == list(range(len(offsets)))

    archive_df = spark.read.schema(MESSAGE_SCHEMA).parquet(
        lake.folder("archive/republished")
    )
    assert change_messages(archive_df).count() == sum(
        not row.is_tombstone for row in rows
    )
    assert spark.read.parquet(f"{lake.quarantine}/not_republished").count() > 0


def test_ledger_totals_match_current_transactions(spark, awkward_dir):
    totals_df = (
        post_transaction_ledger(spark, awkward_dir)
        .groupBy("morador_id")
        .sum("valor_transacao")
    )
    expected_sql = """
        SELECT morador_id, sum(valor_transacao) AS total FROM {{merged_rows}}
        WHERE table_name = 'transacoes' GROUP BY ALL HAVING total != 0"""
    assert row_multiset(row for row in totals_df.collect() if row[1]) == row_multiset(
        sql_rows(expected_sql, awkward_dir)
    )
