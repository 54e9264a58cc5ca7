"""Spark session setup, shared scratch storage and concurrent Spark actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

import pyspark
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from condolake.sources.filesystem import ScratchFolder

Item = TypeVar("Item")
Result = TypeVar("Result")

# Convenient defaults for the library's jobs; results do not depend on them.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
MAX_CONCURRENT_ACTIONS = 8
KAFKA_CONNECTOR = f"org.apache.spark:spark-sql-kafka-0-10_2.13:{pyspark.__version__}"

_scratch_scope: ContextVar[ScratchFolder | None] = ContextVar(
    "scratch_scope", default=None
)


def session_config(settings: Mapping[str, str] | None, kafka: bool) -> dict[str, str]:
    """Merge ``settings`` over the defaults, adding the Kafka connector if ``kafka`` is set."""
    config = {**SESSION_DEFAULTS, **(settings or {})}
    if kafka:
        packages = [config.get("spark.jars.packages"), KAFKA_CONNECTOR]
        config["spark.jars.packages"] = ",".join(filter(None, packages))
    return config


def build_session(
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
    kafka: bool = False,
) -> SparkSession:
    """Get or create a session for the library's jobs. Omit ``master`` under ``spark-submit``.

    Args:
        kafka: Fetch the Kafka connector at startup. Required to connect to a live broker.
    """
    builder = SparkSession.builder.appName("condolake")
    if master:
        builder = builder.master(master)
    return builder.config(map=session_config(settings, kafka)).getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """Return the directory that is shared by all executors and survives executor loss.

    Configured by ``spark.checkpoint.dir``, which only local sessions may leave unset.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="condolake-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared root."""
    return f"{shared_root(spark)}/condolake/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete everything that :func:`materialize` wrote inside the block."""
    scratch_dir = ScratchFolder(spark, new_scratch_path(spark, "scratch"))
    token = _scratch_scope.set(scratch_dir)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        scratch_dir.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared scratch storage and return a DataFrame that reads the copy.

    The copy survives executor loss, truncates the lineage, supports column pruning and
    gives the optimizer accurate size statistics. Outside a :func:`scratch_scope` it is
    retained until the application exits.
    """
    spark = rows.sparkSession
    scratch_dir = _scratch_scope.get()
    if scratch_dir is None:
        scratch_dir = ScratchFolder(spark, new_scratch_path(spark, "scratch"))
        scratch_dir.remove_on_exit()
    path = f"{scratch_dir.path}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so small tables do not leave the cluster idle.

    Returns the results in input order. If any actions fail, the first failure is raised after
    all have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
    return [future.result() for future in futures]
