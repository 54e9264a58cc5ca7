"""Tests for message ingestion: restarts, lost checkpoints and failures. Corrupt data is synthetic."""

import time
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader
from pyspark.sql.streaming import DataStreamReader

from condolake.model import CONDOMINIUMS, TRANSACTIONS, Field, FieldKind
from condolake.runtime import session_config
from condolake.sources.append_log import AppendLog
from condolake.sources.folders import LostCheckpointError
from condolake.sources.messages import (
    MESSAGE_SCHEMA,
    ArchiveSource,
    KafkaSource,
    from_kafka,
)
from condolake.streaming import ingest
from condolake.streaming.live_tables import LiveDailyMart
from condolake.streaming.runner import Stream, foreach_batch_sink, run_streams
from tests.builders import (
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

FLAT = "source.public.transacoes"
ENVELOPES = "dbserver1.public.transacoes"
KAFKA_COLUMNS = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int"
)


def flat(*offsets, **columns):
    return [
        make_message(FLAT, offset, transaction(offset, **columns)) for offset in offsets
    ]


def inserts(*offsets):
    return [
        make_message(ENVELOPES, n, envelope("c", n, transaction(n))) for n in offsets
    ]


def run_flat_ingest(spark, lake, source, table=TRANSACTIONS, **options):
    ingest.ingest_flat(
        spark, source, lake.raw, lake.checkpoints("raw"), [table], **options
    )
    return AppendLog(spark, lake.raw_table(table))


def test_restart_appends_only_new_messages_without_rewriting_files(
    spark, lake, tmp_path
):
    source = ArchiveSource(add_to_archive(tmp_path / "broker", flat(0, 1)))
    run_flat_ingest(spark, lake, source, tags={"run": 1})
    initial_mtimes = parquet_file_mtimes(lake.raw)
    add_to_archive(source.path, flat(2))
    run_flat_ingest(spark, lake, source, tags={"run": 2})
    log = run_flat_ingest(spark, lake, source, tags={"run": 3})
    assert row_multiset(log.read(), "transacao_id", "run") == row_multiset(
        [(0, 1), (1, 1), (2, 2)]
    )
    assert initial_mtimes.items() <= parquet_file_mtimes(lake.raw).items()
    assert Path(lake.checkpoints("raw"), "source_public_transacoes", "commits").is_dir()


def test_batch_replay_after_crash_is_idempotent(spark, lake, tmp_path):
    source = ArchiveSource(add_to_archive(tmp_path / "broker", flat(0, 1)))
    original_append = AppendLog.append

    def append_then_crash(*args):
        original_append(*args)
        raise OSError("made-up crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(AppendLog, "append", append_then_crash)
        run_flat_ingest(spark, lake, source)
    assert values(run_flat_ingest(spark, lake, source).read(), "transacao_id") == [0, 1]


def test_batch_limit_preview_and_corrupt_bodies(spark, lake, tmp_path, capsys):
    add_to_archive(tmp_path / "broker", flat(0, cents=12345))
    malformed = [
        make_message(FLAT, 1, b"\xff{"),
        make_message(FLAT, 2, b""),
        make_message(FLAT, 3, None),
    ]
    source = ArchiveSource(
        add_to_archive(tmp_path / "broker", malformed), max_files_per_batch=1
    )
    log = run_flat_ingest(spark, lake, source, preview_rows=3)
    assert len(log.contents().live) == 2
    stored = row_multiset(log.read(), "msg_offset", "transacao_id", "corrupt_body")
    assert stored == row_multiset([(0, 0, None), (1, None, b"\xff{"), (2, None, b"")])
    stdout = capsys.readouterr().out
    assert stdout.count(f"{FLAT}, batch") == 2
    assert "MDk=" in stdout


def test_added_column_is_null_in_older_files(spark, lake, tmp_path):
    source = ArchiveSource(
        add_to_archive(tmp_path / "broker", flat(0, forma_pagamento="lost"))
    )
    run_flat_ingest(spark, lake, source)
    add_to_archive(
        source.path, flat(1, forma_pagamento="pix") + flat(2, FORMA_PAGAMENTO="no")
    )
    evolved = TRANSACTIONS.with_field(Field("forma_pagamento", FieldKind.TEXT))
    stored = row_multiset(
        run_flat_ingest(spark, lake, source, evolved).read(),
        "transacao_id",
        "forma_pagamento",
    )
    assert stored == row_multiset([(0, None), (1, "pix"), (2, None)])


def test_recovery_fills_offset_gaps_and_is_idempotent(
    spark, lake, tmp_path, large_data_plans
):
    log = AppendLog(spark, lake.raw_table(TRANSACTIONS))
    log.append(
        make_dataframe(
            spark, "raw_transacoes", [transaction(n) | origin(n) for n in (0, 2, 2)]
        )
    )
    other_partition_message = make_message(FLAT, 2, transaction(9), partition=1)
    messages = [*flat(1, 2, 3), other_partition_message, make_message(FLAT, 4, b"{cut")]
    source = ArchiveSource(add_to_archive(tmp_path / "broker", messages))
    for checkpoint_name in ("lost again", "raw"):
        paths = lake.raw, lake.checkpoints(checkpoint_name), lake.quarantine
        ingest.recover_flat_ingest(spark, source, *paths, [TRANSACTIONS])
        assert values(log.read(), "transacao_id") == [0, 1, 2, 2, 3, 9]
    quarantine = AppendLog(spark, f"{lake.quarantine}/source_public_transacoes")
    assert values(quarantine.read(), "corrupt_body") == [b"{cut"]

    add_to_archive(source.path, flat(5))
    assert values(run_flat_ingest(spark, lake, source).read(), "transacao_id") == [
        0,
        1,
        2,
        2,
        3,
        5,
        9,
    ]


def run_csv_ingest(spark, lake, source, table=TRANSACTIONS):
    paths = lake.csv, lake.checkpoints("csv"), lake.quarantine
    ingest.ingest_after_images(spark, source, *paths, [table])
    return ingest.read_after_images(spark, lake.csv, table)


def test_arbitrary_text_round_trips_through_csv(spark, lake, tmp_path):
    rng = Random(0)
    tokens = [
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "a",
        "ç",
        "\U0001f3e0",
        "\\N",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(5))) for _ in range(1500)]
    texts += [None] * 300 + ["x" * 50_000]
    rows = [tuple(rng.choices(texts, k=3)) for _ in range(1500)] + [
        (None, None, texts[-1])
    ]
    topic = "dbserver1.public.condominios"
    messages = [
        make_message(
            topic, n, {"after": dict(zip(CONDOMINIUMS.columns, row, strict=True))}
        )
        for n, row in enumerate(rows)
    ]
    messages += [
        make_message(topic, -1, {"op": "d"}),
        make_message(topic, -2, b"{cut"),
        make_message(topic, -3, None),
    ]
    source = ArchiveSource(add_to_archive(tmp_path / "broker", messages))
    assert row_multiset(
        run_csv_ingest(spark, lake, source, CONDOMINIUMS)
    ) == row_multiset([*rows, (None, None, None)])
    quarantined_df = spark.read.parquet(f"{lake.quarantine}/{ingest.UNREADABLE_FOLDER}")
    assert row_multiset(quarantined_df, "msg_offset", "msg_value") == row_multiset(
        [(-2, b"{cut")]
    )


@pytest.mark.parametrize("earlier_files", [0, 2])
def test_start_at_latest_applies_only_to_first_run(
    spark, lake, tmp_path, earlier_files
):
    (tmp_path / "broker").mkdir()
    source = ArchiveSource(
        str(tmp_path / "broker"), max_files_per_batch=1, start_at="latest"
    )
    for offset in range(earlier_files):
        add_to_archive(source.path, inserts(offset))
    assert run_csv_ingest(spark, lake, source).count() == 0
    add_to_archive(source.path, inserts(7, 8))
    assert values(run_csv_ingest(spark, lake, source), "transacao_id") == ["7", "8"]


def test_lost_checkpoint_raises_if_rows_would_be_dropped_or_duplicated(
    spark, lake, tmp_path
):
    source = ArchiveSource(add_to_archive(tmp_path / "broker", inserts(1)))
    run_csv_ingest(spark, lake, source)
    paths = lake.csv, lake.checkpoints("another"), lake.quarantine
    with pytest.raises(LostCheckpointError, match="transacoes"):
        ingest.ingest_after_images(spark, source, *paths, [TRANSACTIONS])

    job = LiveDailyMart(
        spark, lake.folder("live"), make_dataframe(spark, "imoveis", [])
    )
    job.apply(make_dataframe(spark, "flat_messages", flat(1)), "of-a-lost-checkpoint")
    with pytest.raises(LostCheckpointError, match="mart"):
        job.run(source)


def test_output_is_partitioned_by_operation_across_restarts(spark, lake, tmp_path):
    delete_message = make_message(ENVELOPES, 2, envelope("d", 2, {"transacao_id": 1}))
    for messages in (inserts(1), [delete_message]):
        source = ArchiveSource(add_to_archive(tmp_path / "broker", messages))
        ingest.ingest_by_operation(
            spark, source, lake.raw, lake.checkpoints("ops"), [TRANSACTIONS]
        )
    ingested_df = ingest.read_by_operation(spark, lake.raw, TRANSACTIONS)
    assert row_multiset(ingested_df, "op", "transacao_id", "imovel_id") == row_multiset(
        [("c", 1, 1), ("d", 1, None)]
    )
    assert {path.parent.name for path in parquet_file_mtimes(lake.raw)} == {
        "op=c",
        "op=d",
    }


def test_archived_topics_can_be_replayed(spark, lake, tmp_path):
    source = ArchiveSource(add_to_archive(tmp_path / "broker", flat(0, 1) + inserts(2)))
    ingest.archive_topics(
        spark, source, [FLAT], lake.folder("copy"), lake.checkpoints("copy")
    )
    assert values(spark.read.parquet(lake.folder("copy")), "topic") == [FLAT, FLAT]
    log = run_flat_ingest(spark, lake, ArchiveSource(lake.folder("copy")))
    assert values(log.read(), "transacao_id") == [0, 1]


def test_stream_failure_stops_all_streams(spark, lake, tmp_path):
    def fail_batch(batch_df, batch_id):
        raise OSError("made-up failure")

    source = ArchiveSource(add_to_archive(tmp_path / "broker", flat(0)), follow=True)
    healthy = Stream(
        [FLAT], lambda df: df.writeStream.format("noop"), lake.checkpoints("a")
    )
    failing = Stream([FLAT], foreach_batch_sink(fail_batch), lake.checkpoints("b"))
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        run_streams(spark, source, [healthy, failing])
    assert spark.streams.active == []


@pytest.mark.parametrize(("start_at", "skipped"), [("earliest", 0), ("latest", 1)])
def test_bounded_run_applies_rate_limit_per_partition(
    spark, lake, tmp_path, start_at, skipped
):
    archive_path = add_to_archive(
        tmp_path / "broker", [make_message(FLAT, 0, None, partition=999)]
    )
    source = ArchiveSource(archive_path, start_at=start_at, records_per_second=10)
    paths = lake.folder("copy"), lake.checkpoints("copy")
    ingest.archive_topics(spark, source, [FLAT], *paths)
    backlog = {0: 40} | dict.fromkeys(range(1, 400), 10)
    messages = [
        make_message(FLAT, n, None, partition=p)
        for p in backlog
        for n in range(backlog[p])
    ]
    add_to_archive(archive_path, messages)

    start_time = time.monotonic()
    ingest.archive_topics(spark, source, [FLAT], *paths)
    # The largest partition needs 4 seconds. A global rate limit would take over 400 seconds.
    assert 4 <= time.monotonic() - start_time < 40
    assert (
        spark.read.parquet(lake.folder("copy")).count() == len(messages) + 1 - skipped
    )


def test_session_config_adds_connector_only_when_kafka_is_enabled():
    assert "spark.jars.packages" not in session_config(None, kafka=False)
    packages = session_config({"spark.jars.packages": "a:b:1"}, kafka=True)[
        "spark.jars.packages"
    ]
    assert packages.startswith("a:b:1,org.apache.spark:spark-sql-kafka-0-10_2.13:4.")


def test_kafka_options():
    assert KafkaSource("broker.invalid:9092", max_messages_per_batch=5000).options(
        ["a", "b"]
    ) == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "a,b",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "5000",
    }
    source = KafkaSource(
        "broker.invalid", start_at="latest", settings={"minPartitions": "64"}
    )
    assert source.records_per_second == 1000
    assert {
        "startingOffsets": "latest",
        "minPartitions": "64",
    }.items() <= source.options([]).items()
    with pytest.raises(ValueError, match="start_at"):
        KafkaSource("broker.invalid", start_at="yesterday")


def test_ingests_from_fake_kafka_source(spark, lake, monkeypatch):
    body = flat(7)[0]["msg_value"]

    class SingleRecordReader(SimpleDataSourceStreamReader):
        def __init__(self, topic):
            self.topic = topic

        def initialOffset(self):
            return {"next": 0}

        def read(self, start):
            return self.readBetweenOffsets(start, {"next": 1}), {"next": 1}

        def readBetweenOffsets(self, start, end):
            offsets = range(start["next"], end["next"])
            return iter(
                [(None, body, self.topic, 3, offset, None, 0) for offset in offsets]
            )

    class MadeUpKafka(DataSource):
        def schema(self):
            return KAFKA_COLUMNS

        def simpleStreamReader(self, schema):
            return SingleRecordReader(self.options["subscribe"])

    spark.dataSource.register(MadeUpKafka)
    original_format = DataStreamReader.format
    fake_formats = {"kafka": "MadeUpKafka"}
    monkeypatch.setattr(
        DataStreamReader,
        "format",
        lambda reader, name: original_format(reader, fake_formats[name]),
    )
    log = run_flat_ingest(spark, lake, KafkaSource("broker.invalid"))
    assert row_multiset(
        log.read(), "transacao_id", "msg_partition", "msg_offset"
    ) == row_multiset([(7, 3, 0)])


def test_from_kafka_maps_records_to_message_schema(spark):
    messages_df = from_kafka(
        spark.createDataFrame([(b"k", b"v", "t", 1, 2, None, 0)], KAFKA_COLUMNS)
    )
    assert messages_df.schema == spark.createDataFrame([], MESSAGE_SCHEMA).schema
    assert tuple(messages_df.first()) == ("t", 1, 2, None, 0, b"k", b"v")
