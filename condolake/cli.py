"""Command-line interface: ``python -m condolake <command> --help``."""

from __future__ import annotations

import argparse
import inspect
import logging
import textwrap
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from condolake.jobs.compaction import DEFAULT_FILE_BYTES, compact_raw_table
from condolake.jobs.erasure import erase_rows
from condolake.jobs.refine import refine
from condolake.jobs.runs import run_daily_pipeline, run_full_pipeline
from condolake.jobs.transform import transform, transform_new_files
from condolake.model import ENVELOPE_FEED, FLAT_FEED, TABLES, Feed, Table
from condolake.operators.changes import deleted_ids
from condolake.plans.catalog import all_queries
from condolake.runtime import build_session
from condolake.sources.append_log import AppendLog
from condolake.sources.lake import Lake
from condolake.sources.messages import (
    DEFAULT_RATE,
    MESSAGE_SCHEMA,
    ArchiveSource,
    KafkaSource,
    MessageSource,
)
from condolake.streaming import ingest
from condolake.streaming.live_tables import (
    DedupedChangeLog,
    LiveDailyMart,
    LiveReplica,
    LiveResidentTotals,
)
from condolake.streaming.matching import (
    PendingTransactionBuffer,
    UpdatesAfterTransactions,
)
from condolake.streaming.monitors import EditSessions, HourlyRates, LateChangeRouter

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], None]

_TABLES = {table.name: table for table in TABLES}
_ENVELOPE_JOBS = {
    "deduped-log": DedupedChangeLog,
    "hourly-rates": HourlyRates,
    "late-changes": LateChangeRouter,
    "edit-sessions": EditSessions,
    "updates-after-transactions": UpdatesAfterTransactions,
    "hold-for-parents": PendingTransactionBuffer,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. A failed job raises, so the process exits with a non-zero status."""
    args = build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in all_queries().items():
            print(
                name,
                textwrap.indent(inspect.getdoc(query), "    "),
                sep="\n",
                end="\n\n",
            )
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("condolake").setLevel(logging.INFO)
    use_kafka = bool(getattr(args, "kafka", None))
    args.run(
        SparkSession.getActiveSession() or build_session(args.master, kafka=use_kafka),
        args,
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="condolake", description="Run the jobs of a lake."
    )
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, handler: Command, *option_groups: Callable
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for add_options in option_groups:
            add_options(command)
        return command

    add_command(
        "ingest",
        _ingest,
        _add_lake_argument,
        _messages,
        _add_tables_argument,
        _make_topic_prefix_option(FLAT_FEED),
    ).add_argument(
        "--preview",
        type=int,
        default=0,
        metavar="ROWS",
        help="print each batch's first rows",
    )
    add_command("subscribe", _subscribe, _add_lake_argument, _messages).add_argument(
        "--topics",
        nargs="+",
        required=True,
        help="topics to copy into the lake's archive",
    )
    add_command(
        "recover",
        _recover,
        _add_lake_argument,
        _messages,
        _add_tables_argument,
        _make_topic_prefix_option(FLAT_FEED),
    )
    add_command(
        "ingest-csv",
        _ingest_csv,
        _add_lake_argument,
        _messages,
        _add_tables_argument,
        _make_topic_prefix_option(ENVELOPE_FEED),
    )
    add_command(
        "replicate",
        _replicate,
        _add_lake_argument,
        _messages,
        _add_table_argument,
        _make_topic_prefix_option(ENVELOPE_FEED),
    )
    add_command(
        "live-mart",
        _live_mart,
        _add_lake_argument,
        _messages,
        _add_export_argument,
        _make_topic_prefix_option(FLAT_FEED),
    )
    totals_parser = add_command(
        "live-totals",
        _live_totals,
        _add_lake_argument,
        _messages,
        _add_export_argument,
        _make_topic_prefix_option(ENVELOPE_FEED),
    )
    totals_parser.add_argument(
        "--since",
        required=True,
        type=date.fromisoformat,
        help="day on which the export was taken",
    )
    add_command(
        "stream",
        _stream,
        _add_lake_argument,
        _messages,
        _make_topic_prefix_option(ENVELOPE_FEED),
    ).add_argument("job", choices=_ENVELOPE_JOBS)
    add_command(
        "transform",
        _transform,
        _add_lake_argument,
        _add_tables_argument,
        _add_date_argument,
        _make_topic_prefix_option(FLAT_FEED),
    )
    add_command(
        "transform-new",
        _transform_new,
        _add_lake_argument,
        _add_tables_argument,
        _make_topic_prefix_option(FLAT_FEED),
    ).add_argument(
        "--drop-repeats",
        action="store_true",
        help="add a message once even if ingested twice",
    )
    add_command(
        "refine",
        _refine,
        _add_lake_argument,
        _add_date_argument,
        _make_topic_prefix_option(FLAT_FEED),
    )
    add_command(
        "daily",
        _daily,
        _add_lake_argument,
        _add_date_argument,
        _make_topic_prefix_option(FLAT_FEED),
    )
    add_command(
        "run",
        _run,
        _add_lake_argument,
        _messages,
        _add_date_argument,
        _make_topic_prefix_option(FLAT_FEED),
    )
    add_command(
        "compact",
        _compact,
        _add_lake_argument,
        _add_tables_argument,
        _make_topic_prefix_option(FLAT_FEED),
    ).add_argument(
        "--file-bytes", type=int, default=DEFAULT_FILE_BYTES, help="size to aim for"
    )
    add_command(
        "erase",
        _erase,
        _add_lake_argument,
        _add_table_argument,
        _make_topic_prefix_option(FLAT_FEED),
    ).add_argument(
        "--envelopes",
        required=True,
        help="archive of the envelope feed, which has the deletes",
    )
    add_command("superseded", _list_superseded).add_argument(
        "folder", help="a table or a folder of marts"
    )
    subparsers.add_parser("queries", help="Describe the ready-made queries.")
    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name", choices=sorted(all_queries()), metavar="name", help="%(choices)s"
    )
    query_parser.add_argument("--data", required=True, help="dataset folder")
    query_parser.add_argument(
        "--lake", help="where a query that writes puts its tables"
    )
    query_parser.add_argument(
        "--output", help="write the result to this new Parquet folder"
    )
    return parser


def _add_lake_argument(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--lake", required=True, type=Lake, help="root folder of the lake"
    )


def _add_tables_argument(command: argparse.ArgumentParser) -> None:
    command.add_argument("--tables", nargs="+", choices=_TABLES, default=list(_TABLES))


def _add_table_argument(command: argparse.ArgumentParser) -> None:
    command.add_argument("--table", required=True, choices=_TABLES)


def _add_export_argument(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--export", required=True, metavar="PATH", help="typed Parquet table"
    )


def _add_date_argument(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--date", type=date.fromisoformat, help="snapshot date, YYYY-MM-DD"
    )


def _make_topic_prefix_option(
    default_feed: Feed,
) -> Callable[[argparse.ArgumentParser], object]:
    return lambda command: command.add_argument(
        "--topic-prefix",
        dest="feed",
        metavar="PREFIX",
        type=lambda prefix: Feed(default_feed.name, prefix),
        default=default_feed,
        help=f"<server>.<schema> of the topics (default: {default_feed.prefix})",
    )


def _messages(command: argparse.ArgumentParser) -> None:
    source_group = command.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--kafka", metavar="SERVERS", help="bootstrap servers of a live broker"
    )
    source_group.add_argument(
        "--archive", metavar="PATH", help="Parquet file or folder of messages"
    )
    command.add_argument(
        "--start-at", choices=["earliest", "latest"], default="earliest"
    )
    command.add_argument(
        "--follow", action="store_true", help="keep waiting for new messages"
    )
    command.add_argument("--batch-seconds", type=int, default=10)
    command.add_argument(
        "--rate",
        type=int,
        help=f"records per second and partition; 0: no limit (default: {DEFAULT_RATE} from Kafka)",
    )
    command.add_argument(
        "--batch-files", type=int, help="most archive files in one batch"
    )


def _source(args: Arguments) -> MessageSource:
    options = {
        "start_at": args.start_at,
        "follow": args.follow,
        "batch_seconds": args.batch_seconds,
    }
    if args.rate is not None:
        options["records_per_second"] = args.rate or None
    if args.kafka:
        return KafkaSource(args.kafka, **options)
    return ArchiveSource(args.archive, args.batch_files, **options)


def _get_selected_tables(args: Arguments) -> list[Table]:
    return [table for name, table in _TABLES.items() if name in args.tables]


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Stream flat records into the raw layer."""
    folders = args.lake.raw, args.lake.checkpoints("raw")
    ingest.ingest_flat(
        spark,
        _source(args),
        *folders,
        _get_selected_tables(args),
        args.feed,
        preview_rows=args.preview,
    )


def _subscribe(spark: SparkSession, args: Arguments) -> None:
    """Copy messages from the given topics, byte for byte, into the lake's archive."""
    folders = args.lake.folder("archive/subscribed"), args.lake.checkpoints(
        "archive/subscribed"
    )
    ingest.archive_topics(spark, _source(args), args.topics, *folders)


def _recover(spark: SparkSession, args: Arguments) -> None:
    """After checkpoint loss, append only the flat records missing from the raw layer."""
    folders = args.lake.raw, args.lake.checkpoints("raw"), args.lake.quarantine
    ingest.recover_flat_ingest(
        spark, _source(args), *folders, _get_selected_tables(args), args.feed
    )


def _ingest_csv(spark: SparkSession, args: Arguments) -> None:
    """Stream the after image of each envelope into CSV folders."""
    folders = args.lake.csv, args.lake.checkpoints("csv"), args.lake.quarantine
    ingest.ingest_after_images(
        spark, _source(args), *folders, _get_selected_tables(args), args.feed
    )


def _replicate(spark: SparkSession, args: Arguments) -> None:
    """Maintain a live replica of a table by applying its CDC envelopes."""
    folder = args.lake.folder(f"live/{args.table}")
    LiveReplica(spark, folder, _TABLES[args.table], args.feed).run(_source(args))


def _live_mart(spark: SparkSession, args: Arguments) -> None:
    """Maintain the daily mart from the flat transaction stream and a properties export."""
    properties = spark.read.parquet(args.export)
    job = LiveDailyMart(
        spark, args.lake.folder("live/daily-mart"), properties, args.feed
    )
    job.run(_source(args))


def _live_totals(spark: SparkSession, args: Arguments) -> None:
    """Maintain per-resident totals from CDC envelopes, seeded with a transactions export."""
    job = LiveResidentTotals(
        spark, args.lake.folder("live/resident-totals"), args.since, args.feed
    )
    job.seed(spark.read.parquet(args.export))
    job.run(_source(args))


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Run a stateful streaming job whose only input is the envelope feed."""
    job = _ENVELOPE_JOBS[args.job](
        spark, args.lake.folder(f"live/{args.job}"), feed=args.feed
    )
    job.run(_source(args))


def _transform(spark: SparkSession, args: Arguments) -> None:
    """Write typed snapshots of raw tables, by default for today."""
    names = map(args.feed.folder, _get_selected_tables(args))
    transform(spark, names, args.lake.raw, args.lake.snapshots, args.date)


def _transform_new(spark: SparkSession, args: Arguments) -> None:
    """Append the raw files that arrived since the last run to typed tables."""
    for table in _get_selected_tables(args):
        folders = args.lake.raw_table(table, args.feed), args.lake.typed_table(
            table, args.feed
        )
        transform_new_files(spark, *folders, drop_repeats=args.drop_repeats)


def _refine(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the marts from a snapshot, by default the latest."""
    refine(spark, args.lake.snapshots, args.lake.refined, args.date, args.feed)


def _daily(spark: SparkSession, args: Arguments) -> None:
    """Run the transform and refine jobs in order."""
    run_daily_pipeline(spark, args.lake, args.date, args.feed)


def _run(spark: SparkSession, args: Arguments) -> None:
    """Ingest the available messages, then run the transform and refine jobs."""
    run_full_pipeline(spark, _source(args), args.lake, args.date, args.feed)


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Compact raw tables into fewer, larger files."""
    for table in _get_selected_tables(args):
        compact_raw_table(spark, args.lake.raw_table(table, args.feed), args.file_bytes)


def _erase(spark: SparkSession, args: Arguments) -> None:
    """Erase rows deleted in the source database from a raw table and its typed copies."""
    table = _TABLES[args.table]
    envelopes = spark.read.schema(MESSAGE_SCHEMA).parquet(args.envelopes)
    erase_rows(args.lake, table, deleted_ids(envelopes, table), args.feed)


def _list_superseded(spark: SparkSession, args: Arguments) -> None:
    """List the paths of a table that a retention job may remove."""
    for path in AppendLog(spark, args.folder).superseded():
        print(path)


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query on a dataset folder."""
    query = all_queries()[args.name]
    writes_to_lake = "lake_root" in inspect.signature(query).parameters
    result = query(
        spark, args.data, **({"lake_root": args.lake} if writes_to_lake else {})
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()
