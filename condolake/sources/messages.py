"""Streaming message sources backed by a live Kafka cluster or a Parquet archive.

Both sources produce :data:`MESSAGE_SCHEMA`, so every streaming job can run against either.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from condolake.operators.routing import filter_topics
from condolake.sources.filesystem import Location
from condolake.sources.folders import stream_files
from condolake.sources.pacing import throttle

MESSAGE_SCHEMA = (
    "topic string, msg_partition int, msg_offset bigint, msg_ts timestamp, "
    "msg_ts_type int, msg_key binary, msg_value binary"
)
# Default rate limit for a live broker, in messages per second per partition.
DEFAULT_RATE = 1000

Sink = Callable[[DataFrame], DataStreamWriter]


@dataclass(frozen=True, kw_only=True)
class MessageSource(ABC):
    """Base class for message sources, with start position, trigger and rate limit settings.

    Attributes:
        start_at: Starting position when there is no checkpoint. A stream with a checkpoint
            always resumes from it.
        follow: Whether to keep waiting for new messages. If false, the stream stops after
            consuming the messages available at startup.
        batch_seconds: Trigger interval in seconds when ``follow`` is true.
        records_per_second: Rate limit per topic partition, measured in processing time, or
            ``None`` for no limit. Messages are delayed, never dropped.
    """

    start_at: Literal["earliest", "latest"] = "earliest"
    follow: bool = False
    batch_seconds: int = 10
    records_per_second: float | None = None

    def __post_init__(self) -> None:
        if self.start_at not in ("earliest", "latest"):
            raise ValueError(
                f"start_at must be 'earliest' or 'latest', not {self.start_at!r}"
            )
        if self.records_per_second is not None and self.records_per_second <= 0:
            raise ValueError(
                "records_per_second must be positive, or None for no limit"
            )

    @abstractmethod
    def subscribe(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        """Return a streaming DataFrame of the messages on ``topics``."""

    def start(
        self, spark: SparkSession, topics: Sequence[str], sink: Sink, checkpoint: str
    ) -> StreamingQuery:
        """Start streaming ``topics`` to ``sink``, resuming from ``checkpoint`` if it exists."""
        messages = self.subscribe(spark, topics)
        if self.records_per_second is not None:
            messages = throttle(messages, self.records_per_second)
        writer = sink(messages).option("checkpointLocation", checkpoint)
        if self.follow:
            return writer.trigger(
                processingTime=f"{self.batch_seconds} seconds"
            ).start()
        return writer.trigger(availableNow=True).start()


@dataclass(frozen=True)
class KafkaSource(MessageSource):
    """Reads from Kafka. Requires the Kafka connector; see ``build_session(kafka=True)``.

    Attributes:
        max_messages_per_batch: Maximum messages per micro-batch across all partitions.
        settings: Additional options for Spark's Kafka source, such as security settings.
    """

    bootstrap_servers: str
    records_per_second: float | None = field(default=DEFAULT_RATE, kw_only=True)
    max_messages_per_batch: int = 1_000_000
    settings: Mapping[str, str] = field(default_factory=dict)

    def options(self, topics: Sequence[str]) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": ",".join(topics),
            "startingOffsets": self.start_at,
            "maxOffsetsPerTrigger": str(self.max_messages_per_batch),
            **self.settings,
        }

    def subscribe(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        return from_kafka(
            spark.readStream.format("kafka").options(**self.options(topics)).load()
        )


def from_kafka(records: DataFrame) -> DataFrame:
    """Rename the columns of Spark's Kafka source to match :data:`MESSAGE_SCHEMA`."""
    return records.selectExpr(
        "topic",
        "`partition` AS msg_partition",
        "`offset` AS msg_offset",
        "`timestamp` AS msg_ts",
        "timestampType AS msg_ts_type",
        "`key` AS msg_key",
        "`value` AS msg_value",
    )


@dataclass(frozen=True)
class ArchiveSource(MessageSource):
    """Reads archived messages from a Parquet file or a directory that receives new files.

    Each micro-batch reads whole files, oldest first. ``max_files_per_batch`` and
    ``max_bytes_per_batch`` are mutually exclusive.
    """

    path: str
    max_files_per_batch: int | None = None
    max_bytes_per_batch: int | None = None

    def subscribe(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        messages = stream_files(
            spark,
            self.path,
            MESSAGE_SCHEMA,
            maxFilesPerTrigger=self.max_files_per_batch,
            maxBytesPerTrigger=self.max_bytes_per_batch,
        )
        return filter_topics(messages, topics)

    def start(
        self, spark: SparkSession, topics: Sequence[str], sink: Sink, checkpoint: str
    ) -> StreamingQuery:
        checkpoint_dir = Location(spark, checkpoint)
        # An empty archive commits no batch, so a marker file is needed to detect a restart.
        start_marker = checkpoint_dir / "started"
        if not start_marker.exists():
            if self.start_at == "latest" and not (checkpoint_dir / "commits").names():
                self._skip_present_files(spark, sink, checkpoint)
            start_marker.write_text(self.start_at)
        return super().start(spark, topics, sink, checkpoint)

    def _skip_present_files(
        self, spark: SparkSession, sink: Sink, checkpoint: str
    ) -> None:
        """Commit all existing files as one empty batch. The metadata filter avoids reading them."""
        empty_df = stream_files(spark, self.path, MESSAGE_SCHEMA).filter(
            "_metadata.file_size < 0"
        )
        writer = sink(empty_df).option("checkpointLocation", checkpoint)
        writer.trigger(availableNow=True).start().awaitTermination()
