"""Route broker messages by topic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    octet_length,
)

from condolake.functions.topics import folder_name, table_name
from condolake.model import TABLES, Feed, Table


def filter_topics(messages: DataFrame, topics: str | Sequence[str]) -> DataFrame:
    """Return the messages whose topic exactly matches one of ``topics``."""
    return messages.filter(
        col("topic").isin([topics] if isinstance(topics, str) else [*topics])
    )


def drop_tombstones(messages: DataFrame) -> DataFrame:
    return messages.filter("msg_value IS NOT NULL")


def topic_traffic(
    messages: DataFrame, feed: Feed, tables: Sequence[Table] = TABLES
) -> DataFrame:
    """Report each topic's destination and volume, and whether any job subscribes to it."""
    traffic = messages.groupBy("topic").agg(
        count("*").alias("messages"),
        count_if(isnull("msg_value")).alias("tombstones"),
        coalesce(F.sum(octet_length("msg_value")), lit(0)).alias("body_bytes"),
    )
    return traffic.select(
        "topic",
        folder_name("topic").alias("folder_name"),
        table_name("topic").alias("table_name"),
        col("topic").isin(feed.topics(tables)).alias("subscribed"),
        "messages",
        "tombstones",
        "body_bytes",
    )
