"""Tests for the batch jobs and CLI, using small data lakes with hand-computed expected results."""

from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from condolake.cli import main
from condolake.jobs import compaction
from condolake.jobs.erasure import erase_rows
from condolake.jobs.publish import backfill_raw
from condolake.jobs.refine import read_mart, refine
from condolake.jobs.refresh import RefreshableDailyMart
from condolake.jobs.runs import run_daily_pipeline, run_full_pipeline
from condolake.jobs.transform import transform, transform_new_files
from condolake.model import FLAT_FEED, RESIDENTS, TABLES, TRANSACTIONS
from condolake.operators import marts
from condolake.operators.normalize import normalize
from condolake.plans.catalog import all_queries
from condolake.plans.feeds.queries import quarantine_bad_messages
from condolake.plans.state import queries as state
from condolake.sources.append_log import AppendLog
from condolake.sources.dataset import Dataset
from condolake.sources.filesystem import Location
from condolake.sources.messages import ArchiveSource
from condolake.sources.snapshots import SnapshotStore
from tests.builders import (
    MESSAGE_ARROW_SCHEMA,
    add_to_archive,
    row_multiset,
    envelope,
    parquet_file_mtimes,
    make_dataframe,
    make_message,
    origin,
    transaction,
    values,
)

MONDAY = date(2024, 6, 3)
TUESDAY = date(2024, 6, 4)
SALES = "source_public_transacoes"
HOMES = "source_public_imoveis"
TRANSACTIONS_TOPIC = "dbserver1.public.transacoes"


def append_raw_batch(spark, lake, table, rows, batch_id=None):
    raw_rows = [origin(offset) | row for offset, row in enumerate(rows)]
    log = AppendLog(spark, f"{lake.raw}/source_public_{table}")
    log.append(make_dataframe(spark, f"raw_{table}", raw_rows).coalesce(1), batch_id)
    return log


def test_transform_skips_missing_table_and_overwrites_only_target_date(spark, lake):
    append_raw_batch(spark, lake, "transacoes", [transaction(1, cents=-12345)])
    assert transform(spark, [SALES, "absent"], lake.raw, lake.snapshots, MONDAY) == [
        SALES
    ]
    monday_mtimes = parquet_file_mtimes(lake.snapshots)
    transform(spark, SALES, lake.raw, lake.snapshots, TUESDAY)

    AppendLog(spark, lake.folder(f"emptied/{SALES}")).append(
        make_dataframe(spark, "raw_transacoes", [])
    )
    transform(spark, SALES, lake.folder("emptied"), lake.snapshots, TUESDAY)
    snapshots_df = SnapshotStore(spark, lake.snapshots).read_all(SALES)
    expected = (MONDAY, date(2022, 1, 8), Decimal("-123.45"))
    assert row_multiset(
        snapshots_df, "snapshot_date", "data_transacao", "valor_transacao"
    ) == row_multiset([expected])
    assert snapshots_df.columns[:5] == TRANSACTIONS.columns
    assert monday_mtimes.items() <= parquet_file_mtimes(lake.snapshots).items()


def test_marts_use_only_latest_snapshot(spark, lake):
    property_row = {"imovel_id": 1, "tipo": "Casa", "condominio_id": 7}
    append_raw_batch(
        spark,
        lake,
        "imoveis",
        [property_row, property_row, {"imovel_id": 2, "condominio_id": 8}],
    )
    append_raw_batch(
        spark, lake, "transacoes", [transaction(1, 100), transaction(None, 20)]
    )
    transform(spark, [SALES, HOMES], lake.raw, lake.snapshots, MONDAY)
    refine(spark, lake.snapshots, lake.refined)
    append_raw_batch(spark, lake, "transacoes", [transaction(2, 3, imovel_id=404)])
    transform(spark, [SALES, HOMES], lake.raw, lake.snapshots, TUESDAY)

    assert refine(spark, lake.snapshots, lake.refined) == TUESDAY
    published = {
        name: row_multiset(read_mart(spark, lake.refined, name))
        for name in marts.MART_SCHEMAS
    }
    assert published == {
        marts.PER_CONDOMINIUM: row_multiset([(7, 2)]),
        marts.PER_RESIDENT: row_multiset([(1, Decimal("1.23"))]),
        marts.DAILY_BY_TYPE: row_multiset([("2022-01-08", "Casa", Decimal("2.40"), 2)]),
    }


def test_missing_or_mismatched_inputs_fail_before_writing_marts(spark, lake):
    with pytest.raises(FileNotFoundError, match="no snapshot"):
        refine(spark, lake.snapshots, lake.refined)
    store = SnapshotStore(spark, lake.snapshots)
    store.write(make_dataframe(spark, "imoveis", []), HOMES, MONDAY)
    store.write(make_dataframe(spark, "transacoes", []), SALES, TUESDAY)
    with pytest.raises(FileNotFoundError, match=HOMES):
        refine(spark, lake.snapshots, lake.refined)
    with pytest.raises(FileNotFoundError, match="did not produce"):
        run_daily_pipeline(spark, lake, TUESDAY)
    with pytest.raises(ValueError, match="follows"):
        run_full_pipeline(
            spark, ArchiveSource(lake.folder("broker"), follow=True), lake
        )
    assert not Path(lake.refined).exists()


def test_incomplete_snapshot_is_ignored(spark, lake):
    store = SnapshotStore(spark, lake.snapshots)
    store.write(spark.range(1), "table", MONDAY)
    store.folder("table", TUESDAY).make_folder()
    assert store.newest_date("table") == MONDAY


def test_exports_round_trip_through_backfill(spark, lake, awkward_dir):
    exports = Dataset(spark, awkward_dir).exports()
    for _ in range(2):
        backfill_raw(exports, lake.raw, MONDAY)
    transform(spark, map(FLAT_FEED.folder, TABLES), lake.raw, lake.snapshots, MONDAY)
    for table, export_df in exports.items():
        snapshot_df = SnapshotStore(spark, lake.snapshots).read(
            FLAT_FEED.folder(table), MONDAY
        )
        assert row_multiset(snapshot_df, *table.columns) == row_multiset(export_df)


def test_backfills_for_different_dates_have_distinct_partition_offset_pairs(
    spark, lake
):
    for export_date, name in ((MONDAY, "old"), (TUESDAY, "new")):
        export_df = make_dataframe(
            spark, "moradores", [{"morador_id": 1, "nome": name}]
        )
        backfill_raw({RESIDENTS: export_df}, lake.raw, export_date)
    raw_df = AppendLog(spark, lake.raw_table(RESIDENTS)).read()
    assert len(row_multiset(raw_df, "msg_partition", "msg_offset")) == 2


def test_compaction_deduplicates_messages_with_different_tags(spark, lake):
    log = AppendLog(spark, lake.root)
    message_df = make_dataframe(spark, "raw_transacoes", [origin(0)])
    for run in (2, 1):
        log.append(message_df.selectExpr("*", f"{run} AS run"))
    assert values(compaction.compact_raw_table(spark, lake.root), "run") == [1]


def test_new_files_are_transformed_exactly_once_across_compaction(spark, lake):
    paths = lake.raw_table(TRANSACTIONS), lake.folder("typed")
    append_raw_batch(spark, lake, "transacoes", [transaction(1)])
    transform_new_files(spark, *paths, tags={"run": 1})
    initial_mtimes = parquet_file_mtimes(lake.folder("typed"))
    append_raw_batch(spark, lake, "transacoes", [transaction(2) | origin(1)])
    compaction.compact_raw_table(spark, lake.raw_table(TRANSACTIONS))
    transform_new_files(spark, *paths, tags={"run": 2})
    typed_df = spark.read.parquet(lake.folder("typed"))
    assert row_multiset(
        typed_df, "transacao_id", "valor_transacao", "run"
    ) == row_multiset([(1, 1, 1), (2, 1, 2)])
    assert initial_mtimes.items() <= parquet_file_mtimes(lake.folder("typed")).items()


def test_refresh_is_idempotent_and_replaces_only_affected_days(spark, lake):
    properties_df = make_dataframe(
        spark, "imoveis", [{"imovel_id": 1, "tipo": "A"}, {"imovel_id": 2, "tipo": "B"}]
    )

    def make_sales(*rows):
        raw_rows = [
            transaction(1, imovel_id=property_id, data_transacao=day)
            for property_id, day in rows
        ]
        return normalize(make_dataframe(spark, "raw_transacoes", raw_rows))

    mart = RefreshableDailyMart(spark, lake.root)
    mart.add(
        make_sales((1, "0"), (2, "0"), (1, "1"), (1, "31"), (2, None)),
        properties_df,
        delivery=1,
    )
    february_mtimes = parquet_file_mtimes(f"{lake.root}/month=1970-02")
    for _ in range(2):
        mart.add(
            make_sales((1, "0"), (1, None), (404, "1"), (404, "31")),
            properties_df,
            delivery=2,
        )
    assert row_multiset(
        mart.read().drop("valor_total_diario", "month")
    ) == row_multiset(
        [
            ("1970-01-01", "A", 2, 2),
            ("1970-01-01", "B", 1, 2),
            ("1970-01-02", "A", 1, 1),
            ("1970-02-01", "A", 1, 1),
            (None, "A", 1, 2),
            (None, "B", 1, 2),
        ]
    )
    assert february_mtimes
    assert february_mtimes.items() <= parquet_file_mtimes(lake.root).items()


def test_compaction_drops_only_duplicates_and_partitions_by_utc_month(spark, lake):
    january = transaction(1) | origin(1, sent=datetime(2024, 1, 31, 23, 59, tzinfo=UTC))
    resent = transaction(1) | origin(2, sent=datetime(2024, 2, 1, tzinfo=UTC))
    null_metadata = transaction(5) | dict.fromkeys(origin(0))
    for rows in (
        [january, null_metadata],
        [january, resent, null_metadata],
        [origin(3)],
    ):
        log = append_raw_batch(spark, lake, "transacoes", rows)
    expected = [
        (1, "2024-01"),
        (2, "2024-02"),
        (3, "2024-10"),
        (None, None),
        (None, None),
    ]
    for _ in range(2):
        compacted_df = compaction.compact_raw_table(spark, log.folder.path)
        assert row_multiset(compacted_df, "msg_offset", "ingest_month") == row_multiset(
            expected
        )
        assert row_multiset(log.read()) == row_multiset(
            compacted_df.drop("ingest_month")
        )
        assert len(log.read().inputFiles()) == 4


def test_compaction_preserves_columns_of_empty_table(spark, lake):
    log = append_raw_batch(spark, lake, "transacoes", [])
    assert compaction.compact_raw_table(spark, log.folder.path).count() == 0
    assert log.read().columns[:5] == TRANSACTIONS.columns


def test_compaction_approximates_target_file_size(spark, lake):
    raw_df = spark.range(0, 100_000, 1, 20).selectExpr(
        "xxhash64(id) AS noise",
        "0 AS msg_partition",
        "id AS msg_offset",
        "timestamp(0) AS msg_ts",
    )
    log = AppendLog(spark, lake.root)
    log.append(raw_df)
    compaction.compact_raw_table(spark, lake.root, file_bytes=300_000)
    sizes = [
        path.stat().st_size
        for path in parquet_file_mtimes(log.contents().generations[-1])
    ]
    assert len(sizes) > 1
    assert all(150_000 < size < 450_000 for size in sizes)


def test_compaction_is_not_committed_if_messages_are_lost(spark, lake, monkeypatch):
    log = append_raw_batch(spark, lake, "transacoes", [transaction(1), transaction(2)])
    monkeypatch.setattr(
        compaction, "one_row_per_message", lambda df: df.filter("msg_offset = 0")
    )
    with pytest.raises(compaction.LostMessagesError, match="offset 1"):
        compaction.compact_raw_table(spark, log.folder.path)
    assert values(log.read(), "transacao_id") == [1, 2]


def test_erasure_removes_all_row_versions_from_disk(spark, lake, large_data_plans):
    table_name = FLAT_FEED.folder(RESIDENTS)
    batches = {"001": [1, 1], "mixed": [1, 2, 2, None], "clean": [3]}
    for batch_index, (batch_id, ids) in enumerate(batches.items()):
        rows = [
            {"morador_id": n} | origin(10 * batch_index + i) for i, n in enumerate(ids)
        ]
        rows[0]["msg_ts"] = None
        log = append_raw_batch(spark, lake, "moradores", rows, batch_id)
        if batch_id == "001":
            transform(spark, table_name, lake.raw, lake.snapshots, MONDAY)
    compaction.compact_raw_table(spark, log.folder.path)
    transform(spark, table_name, lake.raw, lake.snapshots, TUESDAY)
    unaffected_mtimes = parquet_file_mtimes(f"{log.folder.path}/batch=clean")

    ids = spark.createDataFrame([(1,), (1,), (404,)], "morador_id bigint")
    erase_rows(lake, RESIDENTS, ids)
    mtimes_after = parquet_file_mtimes(lake.root)
    on_disk = [
        row for path in mtimes_after for row in pq.ParquetFile(path).read().to_pylist()
    ]
    assert {row["morador_id"] for row in on_disk} == {2, 3, None}
    assert unaffected_mtimes.items() <= mtimes_after.items()
    store = SnapshotStore(spark, lake.snapshots)
    assert values(log.read(), "morador_id") == [2, 2, 3, None]
    assert values(store.read(table_name, TUESDAY), "morador_id") == [2, 2, 3, None]
    assert store.read(table_name, MONDAY).count() == 0
    assert all(map(log.has, batches))

    erase_rows(lake, RESIDENTS, ids)
    assert parquet_file_mtimes(lake.root) == mtimes_after


def test_failed_erasure_leaves_snapshot_readable_and_can_be_retried(spark, lake):
    table_name = FLAT_FEED.folder(RESIDENTS)
    store = SnapshotStore(spark, lake.snapshots)
    store.write(spark.range(0, 4, 1, 2).toDF("morador_id"), table_name, MONDAY)
    ids_df = spark.range(0, 4, 3).toDF("morador_id")
    original_update = Location.update_from

    def update_then_crash(*args):
        original_update(*args)
        raise OSError("made-up crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(Location, "update_from", update_then_crash)
        erase_rows(lake, RESIDENTS, ids_df)
    assert values(store.read(table_name, MONDAY), "morador_id") == [1, 2, 3]
    erase_rows(lake, RESIDENTS, ids_df)
    assert values(store.read(table_name, MONDAY), "morador_id") == [1, 2]


@pytest.mark.parametrize(
    "merge", [state.merge_changes_into_export, state.upsert_flat_records]
)
def test_merge_is_idempotent(spark, lake, awkward_dir, merge):
    assert row_multiset(merge(spark, awkward_dir, lake.root)) == row_multiset(
        merge(spark, awkward_dir, lake.root)
    )


@pytest.mark.parametrize(
    ("job", "folder"),
    [
        (quarantine_bad_messages, "quarantine/messages"),
        (state.compact_change_log, "archive/compacted"),
    ],
)
def test_messages_are_preserved_byte_for_byte(spark, lake, awkward_dir, job, folder):
    job(spark, awkward_dir, lake.root)
    stored = row_multiset(
        spark.read.parquet(lake.folder(folder)), *MESSAGE_ARROW_SCHEMA.names
    )
    assert stored
    assert stored <= row_multiset(
        spark.read.parquet(f"{awkward_dir}/*_messages.parquet")
    )


def test_cli_runs_pipeline_end_to_end(spark, lake, tmp_path):
    def run_cli(*args):
        main([*args, "--lake", lake.root])

    messages = [
        make_message("source.public.transacoes", n, transaction(n, 250)) for n in (1, 2)
    ]
    messages.append(
        make_message("source.public.imoveis", 1, {"imovel_id": 1, "condominio_id": 7})
    )
    run_cli(
        "run",
        "--archive",
        add_to_archive(tmp_path / "flat", messages),
        "--date",
        str(MONDAY),
    )
    assert row_multiset(
        read_mart(spark, lake.refined, marts.PER_CONDOMINIUM)
    ) == row_multiset([(7, 2)])

    delete_message = make_message(
        TRANSACTIONS_TOPIC, 1, envelope("d", 1, {"transacao_id": 2})
    )
    run_cli("compact", "--tables", "transacoes")
    run_cli(
        "erase",
        "--table",
        "transacoes",
        "--envelopes",
        add_to_archive(tmp_path / "log", [delete_message]),
    )
    run_cli("refine")
    assert row_multiset(
        read_mart(spark, lake.refined, marts.PER_RESIDENT)
    ) == row_multiset([(1, Decimal("2.50"))])


@pytest.mark.parametrize(
    ("command", "folder", "column", "expected"),
    [
        (
            "replicate --table transacoes",
            "live/transacoes/transacoes",
            "transacao_id",
            [4],
        ),
        ("stream deduped-log", "live/deduped-log/log", "msg_offset", [0]),
        ("stream hourly-rates", "live/hourly-rates/rates", "inserts", [2]),
        (
            f"subscribe --topics {TRANSACTIONS_TOPIC}",
            "archive/subscribed",
            "msg_offset",
            [0, 1],
        ),
    ],
)
def test_cli_starts_streams(spark, lake, tmp_path, command, folder, column, expected):
    duplicates = [
        make_message(TRANSACTIONS_TOPIC, offset, envelope("c", 9, transaction(4)))
        for offset in (0, 1)
    ]
    archive_path = add_to_archive(tmp_path / "broker", duplicates)
    main([*command.split(), "--archive", archive_path, "--lake", lake.root])
    assert values(spark.read.parquet(lake.folder(folder)), column) == expected


def test_cli_runs_catalog_queries(spark, awkward_dir, tmp_path):
    main(
        [
            "query",
            "check_constraints",
            "--data",
            awkward_dir,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 27


def test_every_query_is_listed_in_cli_and_readme(capsys):
    main(["queries"])
    listing = capsys.readouterr().out
    readme = Path(__file__).parents[1].joinpath("README.md").read_text(encoding="utf-8")
    assert [
        name for name in all_queries() if name not in listing or name not in readme
    ] == []
