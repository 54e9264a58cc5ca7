"""Pipelines that run the lake layers in order, each reading the previous layer's output."""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession

from condolake.jobs.refine import refine
from condolake.jobs.transform import today, transform
from condolake.model import FLAT_FEED, TABLES, Feed
from condolake.operators.marts import MART_SCHEMAS
from condolake.sources.filesystem import Location
from condolake.sources.lake import Lake
from condolake.sources.messages import MessageSource
from condolake.sources.snapshots import SnapshotStore
from condolake.streaming.ingest import ingest_flat


def run_daily_pipeline(
    spark: SparkSession,
    lake: Lake,
    run_date: date | None = None,
    feed: Feed = FLAT_FEED,
) -> None:
    """Snapshot all four raw tables, then rebuild the marts from the lake's latest snapshot.

    Raises:
        FileNotFoundError: If a snapshot or a mart is missing after its step.
    """
    snapshot_date = run_date or today()
    table_names = [feed.folder(table) for table in TABLES]
    transform(spark, table_names, lake.raw, lake.snapshots, snapshot_date)
    _check_outputs_exist(
        [
            SnapshotStore(spark, lake.snapshots).folder(name, snapshot_date)
            for name in table_names
        ]
    )
    refine(spark, lake.snapshots, lake.refined, feed=feed)
    _check_outputs_exist(
        [Location(spark, lake.refined) / mart for mart in MART_SCHEMAS]
    )


def run_full_pipeline(
    spark: SparkSession,
    source: MessageSource,
    lake: Lake,
    run_date: date | None = None,
    feed: Feed = FLAT_FEED,
) -> None:
    """Ingest all currently available messages, then call :func:`run_daily_pipeline`."""
    if source.follow:
        raise ValueError(
            "a full run needs a source that ends; this one follows for ever"
        )
    ingest_flat(spark, source, lake.raw, lake.checkpoints("raw"), feed=feed)
    run_daily_pipeline(spark, lake, run_date, feed)


def _check_outputs_exist(folders: list[Location]) -> None:
    missing = [folder.path for folder in folders if not folder.exists()]
    if missing:
        raise FileNotFoundError(f"the run did not produce {', '.join(missing)}")
