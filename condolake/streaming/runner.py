"""Run multiple streaming queries as one job, with exactly-once batch processing."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from condolake.runtime import run_concurrently, scratch_scope
from condolake.sources.batch_names import format_batch_name
from condolake.sources.folders import require_checkpoint
from condolake.sources.messages import ArchiveSource, MessageSource, Sink
from condolake.streaming.replay import OrderedReplay

_POLL_SECONDS = 0.05


@dataclass(frozen=True)
class Stream:
    """The input topics, sink and checkpoint location of one streaming query.

    Attributes:
        tied_output: An output folder whose writes can only be resumed from this checkpoint.
    """

    topics: Sequence[str]
    sink: Sink
    checkpoint: str
    tied_output: str | None = None


def run_streams(
    spark: SparkSession, source: MessageSource, streams: Sequence[Stream]
) -> None:
    """Run the streams concurrently until all have terminated.

    As soon as any of them fails, the others are stopped and its error is raised.
    """
    for stream in streams:
        if stream.tied_output:
            require_checkpoint(spark, stream.checkpoint, stream.tied_output)

    queries: list[StreamingQuery] = []
    # PySpark starts its callback server with the first Python sink, which is not thread-safe.
    sink_lock = threading.Lock()

    def start_query(stream: Stream) -> None:
        def attach_sink(messages: DataFrame) -> DataStreamWriter:
            with sink_lock:
                return stream.sink(messages)

        queries.append(
            source.start(spark, stream.topics, attach_sink, stream.checkpoint)
        )

    try:
        run_concurrently(spark, start_query, streams)
        running = queries
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()


def foreach_batch_sink(handler: Callable[[DataFrame, str], None]) -> Sink:
    """Return a sink that calls ``handler`` with each micro-batch's messages and batch name.

    A batch that Spark replays after a failure keeps its name. A stream with a new checkpoint
    never reuses an earlier stream's batch names, even though its batch ids restart at zero.
    """

    def process_batch(messages: DataFrame, batch_id: int) -> None:
        spark = messages.sparkSession
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        if not query_id:
            raise RuntimeError("cannot name the batch: its streaming query has no id")
        with scratch_scope(spark):
            handler(messages, format_batch_name(query_id, batch_id))

    return lambda stream_df: stream_df.writeStream.foreachBatch(process_batch)


class StatefulJob(ABC):
    """A streaming job that stores its state and result tables in ``folder``, with its checkpoint.

    These jobs must process arbitrarily late messages, which rules out watermarks. Their state
    would therefore grow without bound in Spark's state store, with all of a hot key's state in
    one partition. State kept in tables is columnar, queryable, and processed by the same
    skew-resistant operators as the batch jobs.

    Attributes:
        arrival_order: The columns by which the job's batches must be ordered, if any. An archive
            is replayed in that order.
    """

    arrival_order: Sequence[str] = ()

    def __init__(self, spark: SparkSession, folder: str, topics: Sequence[str]):
        self.spark = spark
        self.folder = folder
        self.topics = topics
        self.tied_output: str | None = None

    @abstractmethod
    def apply(self, messages: DataFrame, batch: str) -> None:
        """Process a batch. Must be safe to retry after a failure at any point."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result of the batches applied so far."""

    def run(self, source: MessageSource) -> None:
        """Consume the source, resuming from the checkpoint in this job's folder."""
        checkpoint = f"{self.folder}/checkpoint"
        handler = self.apply
        if self.arrival_order and isinstance(source, ArchiveSource):
            replay = OrderedReplay(
                source, self.arrival_order, handler, f"{self.folder}/replay"
            )
            source, handler = replay.source, replay.apply
        stream = Stream(
            self.topics, foreach_batch_sink(handler), checkpoint, self.tied_output
        )
        run_streams(self.spark, source, [stream])
