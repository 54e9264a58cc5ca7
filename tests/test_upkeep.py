"""Tests for transform, compaction, retention and erasure in any order and on legacy ingest data."""

import shutil
from functools import partial
from itertools import permutations
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from condolake.jobs.compaction import compact_raw_table
from condolake.jobs.erasure import erase_rows
from condolake.jobs.transform import transform_new_files
from condolake.jobs.upkeep import LakeMaintenance
from condolake.model import RESIDENTS
from condolake.operators.normalize import normalize
from condolake.sources.append_log import AppendLog, MissingRowsError
from condolake.sources.batch_names import format_batch_name
from tests.builders import (
    row_multiset,
    parquet_file_mtimes,
    make_dataframe,
    origin,
    values,
)


def ingest_residents(spark, lake, batch_id, offset_id_pairs):
    rows = [
        {"morador_id": row_id, "data_registro": "1"} | origin(offset)
        for offset, row_id in offset_id_pairs
    ]
    raw_log = AppendLog(spark, lake.raw_table(RESIDENTS))
    raw_log.append(
        make_dataframe(spark, "raw_moradores", rows).coalesce(1),
        format_batch_name("stream", batch_id),
    )
    return raw_log


def erase(spark, lake, row_id):
    erase_rows(lake, RESIDENTS, spark.range(row_id, row_id + 1).toDF("morador_id"))


def ids_on_disk(lake):
    readable_paths = [
        path
        for path in parquet_file_mtimes(lake.root)
        if path.name != "cut-short.parquet"
    ]
    tables = [pq.ParquetFile(path).read() for path in readable_paths]
    return {row_id for table in tables for row_id in table["morador_id"].to_pylist()}


@pytest.mark.parametrize(
    ("order", "retention"),
    [
        *zip(
            permutations(["transform", "compact", "erase"]),
            [True, False] * 3,
            strict=True,
        )
    ],
    ids=str,
)
def test_typed_rows_match_raw_rows_for_any_job_order(spark, lake, order, retention):
    maintenance = LakeMaintenance(spark, lake)
    raw_dir = lake.raw_table(RESIDENTS)
    raw_log = ingest_residents(spark, lake, 0, [(0, 1), (0, 1), (1, 2), (2, None)])
    maintenance.transform({"run": 1})
    ingest_residents(spark, lake, 1, [(0, 1), (3, 2), (4, 3)])
    steps = {
        "transform": lambda: maintenance.transform({"run": 2}),
        "compact": (
            maintenance.compact
            if retention
            else partial(compact_raw_table, spark, raw_dir)
        ),
        "erase": lambda: erase(spark, lake, 2),
    }
    for name in order:
        steps[name]()
    ingest_residents(spark, lake, 2, [(5, 4)])
    maintenance.transform({"run": 2})

    typed_df = AppendLog(spark, lake.typed_table(RESIDENTS)).read()
    assert row_multiset(typed_df, "morador_id", "run") == row_multiset(
        [(1, 1), (None, 1), (3, 2), (4, 2)]
    )
    assert row_multiset(typed_df, *raw_log.read().columns) == row_multiset(
        normalize(raw_log.read())
    )
    assert 2 not in ids_on_disk(lake)
    assert bool(raw_log.superseded()) != retention


def test_first_transform_after_retention_reads_all_rows_and_erasure_adds_no_duplicates(
    spark, lake
):
    raw_log = ingest_residents(spark, lake, 0, [(0, 1), (1, 2)])
    assert LakeMaintenance(spark, lake).compact() == []
    ingest_residents(spark, lake, 1, [(2, 2), (3, 3), (3, 3)])
    table_dirs = raw_log.folder.path, lake.typed_table(RESIDENTS)
    transform_new_files(spark, *table_dirs)
    erase(spark, lake, 2)
    transform_new_files(spark, *table_dirs)
    assert values(spark.read.parquet(table_dirs[1]), "morador_id") == [1, 3, 3]


@pytest.mark.parametrize("lost", ["batch=stream-0000000001", "ingest_month=*"])
def test_transform_raises_when_unprocessed_rows_are_missing(
    spark, lake, tmp_path, lost
):
    compact_raw_table(spark, ingest_residents(spark, lake, 0, [(0, 1)]).folder.path)
    for batch_id in (1, 2):
        raw_log = ingest_residents(spark, lake, batch_id, [(batch_id, 1)])
    incomplete_dir = tmp_path / "damaged"
    shutil.copytree(
        raw_log.folder.path, incomplete_dir, ignore=shutil.ignore_patterns(lost)
    )
    with pytest.raises(MissingRowsError):
        transform_new_files(spark, str(incomplete_dir), lake.folder("typed"))


@pytest.mark.parametrize("with_log", [True, False], ids=["file_sink", "plain"])
def test_legacy_ingest_directory_supports_erasure_and_compaction(
    spark, lake, tmp_path, with_log
):
    raw_dir = lake.raw_table(RESIDENTS)
    source_dir = str(tmp_path / "source")
    legacy_df = spark.sql("SELECT explode(array(1, 1, 2, NULL)) AS morador_id")
    legacy_df.write.parquet(source_dir if with_log else raw_dir)
    if with_log:
        writer = (
            spark.readStream.schema(legacy_df.schema).parquet(source_dir).writeStream
        )
        writer = writer.trigger(availableNow=True).option(
            "checkpointLocation", f"{source_dir}-checkpoint"
        )
        writer.start(raw_dir).awaitTermination()
        spark.sql("SELECT explode(array(2, 9)) AS morador_id").write.parquet(
            raw_dir, "append"
        )
        # Simulate a Parquet file truncated by a crash.
        Path(raw_dir, "cut-short.parquet").write_bytes(b"PAR1")

    maintenance = LakeMaintenance(spark, lake)
    maintenance.transform()
    raw_log = ingest_residents(spark, lake, 0, [(0, 2), (1, 2**40)])
    erase(spark, lake, 2)
    assert 2 not in ids_on_disk(lake)
    assert values(raw_log.read(), "morador_id") == [1, 1, 2**40, None]
    paths_pending_cleanup = maintenance.compact()
    assert set(paths_pending_cleanup) == set(map(str, Path(raw_dir).glob("*.parquet")))
    maintenance.transform()
    for table in (raw_log, AppendLog(spark, lake.typed_table(RESIDENTS))):
        assert values(table.read(), "morador_id") == [1, 1, 2**40, None]
