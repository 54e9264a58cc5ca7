"""Tests for append logs, keyed tables and scratch space."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import rand

from condolake.operators.incremental import filter_to_batch_ranges
from condolake.runtime import run_concurrently, materialize, scratch_scope, shared_root
from condolake.sources import keyed_table
from condolake.sources.append_log import AppendLog
from condolake.sources.batch_names import BatchNames, format_batch_name
from condolake.sources.filesystem import ScratchFolder
from condolake.sources.folders import replace_table
from condolake.sources.keyed_table import LatestTable, TotalsTable
from tests.builders import row_multiset, values
from tests.fixtures import session_settings


def test_append_is_idempotent_per_batch(spark, tmp_path):
    log = AppendLog(spark, str(tmp_path))
    for batch_name in ("a", "b", "a"):
        log.append(spark.range(2), batch_name)
    assert values(log.read(), "id") == [0, 0, 1, 1]
    assert values(spark.read.parquet(str(tmp_path)), "id") == [0, 0, 1, 1]


def test_failed_append_commits_nothing_and_can_be_retried(spark, tmp_path):
    log = AppendLog(spark, str(tmp_path), "id bigint")
    failing_df = spark.range(0, 8, 1, 8).filter(
        "assert_true(id < 7, 'made-up failure') IS NULL"
    )
    with pytest.raises(Exception, match="made-up failure"):
        log.append(failing_df, "a")
    assert log.read().count() == 0
    assert not log.has("a")
    log.append(spark.range(8), "a")
    assert log.read().count() == 8


def test_reading_missing_log_without_schema_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        AppendLog(spark, str(tmp_path / "absent")).read()


def test_existing_files_remain_readable_after_schema_evolution(spark, tmp_path):
    table_dir = str(tmp_path / "table")
    spark.range(1).write.parquet(table_dir)
    log = AppendLog(spark, table_dir)
    log.append(spark.sql("SELECT 1L AS id, 'pix' AS added"))
    assert row_multiset(log.read(), "id", "added") == row_multiset(
        [(0, None), (1, "pix")]
    )


def test_append_log_adopts_spark_file_sink_directory(spark, tmp_path):
    source_dir = str(tmp_path / "source")
    table_dir = str(tmp_path / "table")
    spark.sql("SELECT 1 AS id").write.parquet(source_dir)
    writer = (
        spark.readStream.schema("id int")
        .parquet(source_dir)
        .writeStream.trigger(availableNow=True)
    )
    writer.start(
        table_dir, checkpointLocation=str(tmp_path / "checkpoint")
    ).awaitTermination()
    committed_file = next(Path(table_dir).glob("*.parquet"))
    committed_file.with_name("never-committed.parquet").write_bytes(
        committed_file.read_bytes()
    )

    log = AppendLog(spark, table_dir)
    log.append(spark.range(2**40, 2**40 + 1))
    assert values(log.read(), "id") == [1, 2**40]


def test_rewrite_is_atomic_and_preserves_concurrent_appends(spark, tmp_path):
    log = AppendLog(spark, str(tmp_path))
    log.append(spark.range(2), "early")
    snapshot = log.contents()

    def write(path):
        log.read(snapshot).selectExpr("id + 10 AS id").write.parquet(path)
        log.append(spark.range(5, 6), "meanwhile")
        assert values(log.read(), "id") == [0, 1, 5]

    log.rewrite(snapshot, write)
    log.append(spark.range(2), "early")
    assert values(log.read(), "id") == [5, 10, 11]
    assert log.superseded() == [f"{tmp_path}/batch=early"]


def test_replace_table_rejects_non_table_paths(spark, tmp_path):
    for num_rows in (3, 2):
        assert (
            replace_table(spark.range(num_rows), str(tmp_path / "mart")).count()
            == num_rows
        )
    (tmp_path / "notes.txt").write_text("keep")
    for non_table_path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError, match="refusing"):
            replace_table(spark.range(1), str(non_table_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_failed_replace_preserves_existing_rows(spark, tmp_path):
    table_dir = str(tmp_path / "mart")
    replace_table(spark.range(3), table_dir)
    failing_df = spark.range(0, 8, 1, 8).filter(
        "assert_true(id < 7, 'made-up failure') IS NULL"
    )
    with pytest.raises(Exception, match="made-up failure"):
        replace_table(failing_df, table_dir)
    assert values(spark.read.parquet(table_dir), "id") == [0, 1, 2]


def test_replaced_table_is_deleted_only_if_written_by_current_run(spark, tmp_path):
    table_dir = str(tmp_path / "mart")
    spark.range(1).write.parquet(table_dir)
    for num_rows in (2, 3):
        replace_table(spark.range(num_rows), table_dir)
    (retained_path,) = AppendLog(spark, str(tmp_path)).discard_superseded()
    assert values(spark.read.parquet(retained_path), "id") == [0]


def test_consecutive_stream_batches_are_stored_as_one_range():
    names = BatchNames().adding(
        [
            *(format_batch_name("a", n) for n in range(9000)),
            format_batch_name("b", 1),
            "c",
        ]
    )
    assert names.to_json() == '[["a", 0, 8999], ["b", 1, 1], "c"]'
    assert BatchNames.from_json(names.to_json()) == names
    assert (
        format_batch_name("a", 77) in names
        and "c" in names
        and format_batch_name("a", 9000) not in names
    )
    assert names.first_gap() == format_batch_name("b", 0)


def test_append_rejects_path_traversal_in_batch_name(spark, tmp_path):
    with pytest.raises(ValueError, match="folder name"):
        AppendLog(spark, str(tmp_path)).append(spark.range(1), "a/../../b")


def test_latest_table_computes_deltas_and_upserts_by_version(spark, tmp_path):
    schema = "id int, version int, value string"
    table = LatestTable(spark, str(tmp_path), schema, ["id"], ["version"])
    table.load(spark.createDataFrame([(1, 5, "a"), (2, 5, "b"), (3, 5, "c")], schema))
    updates = [(1, 4, "stale"), (2, 6, "lost"), (2, 7, None), (3, 6, "c"), (4, 1, "d")]
    updates_df = spark.createDataFrame(updates, schema)
    delta_df = table.effect_of(updates_df, ["id", "value"], span="id")
    assert row_multiset(delta_df) == row_multiset(
        [(2, "b", -1), (2, None, 1), (4, "d", 1)]
    )
    table.merge(updates_df)
    assert row_multiset(table.read(), "id", "value") == row_multiset(
        [(1, "a"), (2, None), (3, "c"), (4, "d")]
    )


def test_totals_table_auto_compacts_and_ignores_replayed_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "FOLD_CHECK_INTERVAL", 3)
    table = TotalsTable(
        spark, str(tmp_path), "key string, n bigint", ["key"], drop_zeros=True
    )
    batches = {"1": ("'a'", 2), "2": ("NULL", 3), "3": ("'a'", -2), "4": ("NULL", 1)}
    for batch_name in [*batches, "2"]:
        key, count = batches[batch_name]
        table.merge(spark.sql(f"SELECT {key} AS key, {count} AS n"), batch_name)
    assert table.log.contents().live == ["batch=4"]
    assert row_multiset(table.read()) == row_multiset([(None, 4)])


def test_compacted_batches_are_cleaned_up_and_ignored_on_replay(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "FOLD_CHECK_INTERVAL", 2)
    table = TotalsTable(spark, str(tmp_path), "key int, n bigint", ["key"])
    for batch_id in [*range(8), 0]:
        table.merge(
            spark.sql("SELECT 1 AS key, 1 AS n"), format_batch_name("stream", batch_id)
        )
    assert table.log.count_batches() == len(table.log.contents().generations) == 2
    assert row_multiset(table.read()) == row_multiset([(1, 8)])


def test_late_arriving_key_scans_only_matching_state_ranges(spark, tmp_path):
    table = TotalsTable(spark, str(tmp_path), "id bigint, n bigint", ["id"])
    table.load(spark.range(600_000).selectExpr("id * 7919 % 600000 AS id", "1 AS n"))
    table.fold()
    batch_df = spark.range(599_900, 600_000).union(spark.range(5, 6))
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        pruned_df = filter_to_batch_ranges(table.log.read(), batch_df, "id")
        assert len(pruned_df.collect()) == 101
    scan = pruned_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 60_000


def test_scratch_data_is_under_shared_root_and_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        (materialized_df,) = run_concurrently(
            spark, materialize, [spark.range(3).withColumn("x", rand())]
        )
        assert row_multiset(materialized_df) == row_multiset(materialized_df)
        path = Path(urlparse(materialized_df.inputFiles()[0]).path)
        assert path.is_relative_to(urlparse(shared_root(spark)).path)
    assert not path.exists()


def test_scratch_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ScratchFolder(spark, str(tmp_path))


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(conf={}, sparkContext=context))
