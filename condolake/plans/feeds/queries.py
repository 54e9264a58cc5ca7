"""Decode and audit archived messages from the flat and envelope feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from condolake.model import ENVELOPE_FEED, FLAT_FEED, PROPERTIES, TABLES, TRANSACTIONS
from condolake.operators import envelopes, feed_audits, sketches
from condolake.operators.changes import change_messages
from condolake.operators.flat import POSITION_COLUMNS, flat_records
from condolake.operators.frames import union_with_label, union_tables, union_all
from condolake.operators.normalize import normalize
from condolake.operators.outages import detect_capture_outages
from condolake.operators.routing import topic_traffic
from condolake.sources.dataset import Dataset
from condolake.sources.folders import replace_table
from condolake.sources.lake import Lake

FEEDS = (FLAT_FEED, ENVELOPE_FEED)
# Tables that the CDC connector is configured to capture.
INCLUDE_LIST = "public.condominios, public.moradores, public.imoveis, public.transacoes"


def route_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each topic's destination, message volume and subscription status.

    Returns one row per feed and exact topic name. Messages on an unsubscribed topic never
    reach the lake.
    """
    dataset = Dataset(spark, data_dir)
    return union_with_label(
        {feed.name: topic_traffic(dataset.messages(feed), feed) for feed in FEEDS},
        "feed",
    )


def decode_flat_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flat feed records with dates and amounts decoded, without writing to the raw layer.

    Previews an ingestion run, with one row per valid message across the four tables.
    """
    messages = Dataset(spark, data_dir).messages(FLAT_FEED)
    records = {table: flat_records(messages, table) for table in TABLES}
    return normalize(union_tables(records, before=POSITION_COLUMNS))


def decode_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each envelope's before and after images, operation, source and transaction.

    Returns one row per message with a payload, keeping each field as its original string. No
    validation or deduplication is applied; ``readable`` is false for unparseable payloads.
    """
    return envelopes.decode_envelopes(Dataset(spark, data_dir).messages(ENVELOPE_FEED))


def unwrap_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten envelopes to their after images, dropping deletes and tombstones.

    This lets flat feed consumers use the envelope feed. Redeliveries are not deduplicated.
    """
    return envelopes.unwrap(Dataset(spark, data_dir).messages(ENVELOPE_FEED))


def include_listed_tables(
    spark: SparkSession, data_dir: str, include_list: str = INCLUDE_LIST
) -> DataFrame:
    """Return the envelopes whose source table is on the include list.

    The table name comes from the envelope, regardless of topic, and must match in full.
    """
    messages = Dataset(spark, data_dir).messages(ENVELOPE_FEED)
    included = envelopes.include_tables(messages, include_list)
    return included.select("topic", *POSITION_COLUMNS, "source_table", "op")


def assemble_source_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group events by source database transaction and flag incomplete transactions.

    Returns one row per transaction id across all topics. ``has_gap`` means that its events are
    not numbered consecutively from 1, so replaying them would apply a partial transaction.
    """
    return envelopes.summarize_source_transactions(
        Dataset(spark, data_dir).messages(ENVELOPE_FEED)
    )


def quarantine_bad_messages(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Quarantine invalid messages for replay, with their original bytes and rejection reason.

    Flat messages are rejected as ``unreadable`` or ``bad_id``, and envelopes as ``unreadable``,
    ``bad_op``, ``bad_position`` or ``no_row_id``. Tombstones are not treated as errors.
    """
    dataset = Dataset(spark, data_dir)
    flat_messages = dataset.messages(FLAT_FEED)
    invalid_by_feed = {
        FLAT_FEED.name: union_all(
            feed_audits.find_corrupt_flat_messages(flat_messages, t) for t in TABLES
        ),
        ENVELOPE_FEED.name: feed_audits.find_invalid_envelopes(
            dataset.messages(ENVELOPE_FEED)
        ),
    }
    quarantine_path = f"{Lake.at(spark, lake_root).quarantine}/messages"
    return replace_table(
        union_with_label(invalid_by_feed, "feed").hint("rebalance"), quarantine_path
    ).selectExpr(
        "feed",
        "topic",
        *POSITION_COLUMNS,
        "reason",
        "bigint(octet_length(msg_value)) AS body_bytes",
    )


def audit_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unexpected and missing fields in the flat feed relative to the declared schema.

    Returns one row per table and field name. Ingestion silently drops undeclared fields, so new
    source columns appear here first.
    """
    return feed_audits.detect_schema_drift(Dataset(spark, data_dir).messages(FLAT_FEED))


def audit_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset ranges missing from both the raw layer and the broker messages.

    Returns one row per gap between a partition's minimum and maximum offsets. A gap may
    indicate message loss.
    """
    dataset = Dataset(spark, data_dir)
    raw_offsets = union_with_label(
        {FLAT_FEED.topic(t): dataset.raw(t).select(*POSITION_COLUMNS) for t in TABLES},
        "topic",
    )
    broker_offsets = [
        dataset.messages(feed).select("topic", *POSITION_COLUMNS) for feed in FEEDS
    ]
    return feed_audits.find_offset_gaps(union_all([raw_offsets, *broker_offsets]))


def audit_message_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows whose changes span multiple partitions or have a missing or wrong message key.

    The broker does not guarantee ordering for these rows, so consumers must sort by ``lsn``.
    """
    return feed_audits.find_message_key_violations(
        Dataset(spark, data_dir).messages(ENVELOPE_FEED)
    )


def audit_missing_tombstones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deleted rows that broker log compaction would retain because a tombstone is missing.

    ``partitions`` counts the partitions where one of the row's messages is the latest for its key.
    """
    return feed_audits.find_missing_tombstones(
        Dataset(spark, data_dir).messages(ENVELOPE_FEED)
    )


def find_capture_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which most committed changes took over ten minutes to reach the broker.

    Consecutive lagging ten-minute windows of commit time are merged into one row, which
    indicates a likely connector outage.
    """
    return detect_capture_outages(
        change_messages(Dataset(spark, data_dir).messages(ENVELOPE_FEED))
    )


def approx_capture_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the latency from database commit to broker, per table and day.

    Counts and the maximum are exact. Redeliveries are included because they indicate connector
    problems.
    """
    return sketches.capture_lag(
        change_messages(Dataset(spark, data_dir).messages(ENVELOPE_FEED))
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find the most frequent property and resident ids in the transaction log or change feed.

    Lists every id that accounts for at least ``min_share`` of its source column. These hot keys
    cause join and partition skew.
    """
    dataset = Dataset(spark, data_dir)
    transactions = dataset.raw(TRANSACTIONS)
    property_changes = change_messages(dataset.messages(ENVELOPE_FEED), [PROPERTIES])
    hot_keys = {
        "transaction_property": sketches.frequent_ids(
            transactions, "imovel_id", min_share
        ),
        "transaction_resident": sketches.frequent_ids(
            transactions, "morador_id", min_share
        ),
        "changed_property": sketches.frequent_ids(
            property_changes, "row_id", min_share
        ),
    }
    return union_with_label(hot_keys, "id_list")
