"""Derive a unified cross-feed log, a ledger and clean replay messages from the change log."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    explode,
    expr,
    get,
    inline,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    unix_micros,
    when,
)

from condolake.functions.utc import (
    date_literal,
    epoch_ms_to_timestamp,
    midnight_timestamp,
    utc_date,
)
from condolake.model import TABLES, TRANSACTIONS, Table, all_columns, all_fields
from condolake.operators.changes import ROW_KEY, deduplicate_changes, decode_after_image
from condolake.operators.envelopes import typed_columns
from condolake.operators.flat import POSITION_COLUMNS
from condolake.operators.frames import union_tables, with_row_ids
from condolake.operators.normalize import normalize
from condolake.operators.ordered import (
    next_row,
    previous_row,
    running_sum,
    scan_in_order,
)
from condolake.operators.versions import ARRIVAL_ORDER
from condolake.runtime import materialize

# Event sources of the unified log, in the order they occur in a row's history.
ORIGINS = ("flat", "envelope", "inferred")


def unified_log(
    raw_dfs: Mapping[Table, DataFrame],
    record_dfs: Mapping[Table, DataFrame],
    change_log_df: DataFrame,
    cutover_date: date,
    full_snapshot_tables: Sequence[Table],
) -> DataFrame:
    """Build each row's change history across the cutover from flat records to envelopes.

    No-op events are dropped. The rest are numbered by ``seq``, with ``op`` derived from the
    before and after states. The flat feed never emitted deletes, so a row missing from the
    envelope feed's initial snapshot gets an ``inferred`` delete at the start of ``cutover_date``.

    Args:
        record_dfs: Flat records. Those already in ``raw_dfs`` are skipped.
        change_log_df: A change log of the same tables, with after images.
        full_snapshot_tables: The tables whose initial snapshot contains all rows.
    """
    stored_df, incoming_df = (
        union_tables(with_row_ids(table_dfs), before=["row_id", *ARRIVAL_ORDER])
        for table_dfs in (raw_dfs, record_dfs)
    )
    join_keys = ["table_name", *POSITION_COLUMNS]
    flat_df = stored_df.unionByName(
        incoming_df.join(stored_df.select(join_keys).distinct(), join_keys, "left_anti")
    )
    flat_events_df = normalize(flat_df.filter("row_id IS NOT NULL")).select(
        *ROW_KEY,
        lit(ORIGINS.index("flat")).alias("phase"),
        unix_micros("msg_ts").alias("tick"),
        *POSITION_COLUMNS,
        col("msg_ts").alias("event_ts"),
        struct(*all_columns(raw_dfs)).alias("state"),
    )
    change_events_df = change_log_df.select(
        *ROW_KEY,
        lit(ORIGINS.index("envelope")),
        "lsn",
        *[lit(0) for _ in POSITION_COLUMNS],
        epoch_ms_to_timestamp(col("commit_ms")),
        when(col("op") != "d", struct(*typed_columns("after", all_fields(raw_dfs)))),
    )

    sort_keys = ["phase", "tick", *POSITION_COLUMNS]
    with_neighbors_df = scan_in_order(
        flat_events_df.union(change_events_df),
        ROW_KEY,
        sort_keys,
        previous=previous_row("state"),
        following=next_row("phase"),
    )
    is_flat = col("phase") == ORIGINS.index("flat")
    has_full_snapshot = col("table_name").isin(
        [table.name for table in full_snapshot_tables]
    )
    op = expr("IF(state IS NULL, 'd', IF(previous.state IS NULL, 'c', 'u'))")
    observed_event = struct("phase", op.alias("op"), "event_ts", "state")
    inferred_delete = struct(
        lit(ORIGINS.index("inferred")).alias("phase"),
        lit("d").alias("op"),
        midnight_timestamp(cutover_date).alias("event_ts"),
        lit(None).alias("state"),
    )
    events = array(
        when(expr("NOT state <=> previous.state"), observed_event),
        when(is_flat & has_full_snapshot & isnull("following"), inferred_delete),
    )
    state_changes_df = with_neighbors_df.select(
        *ROW_KEY, "tick", *POSITION_COLUMNS, inline(array_compact(events))
    )
    return scan_in_order(
        state_changes_df, ROW_KEY, sort_keys, seq=running_sum(lit(1))
    ).select(
        *ROW_KEY,
        "seq",
        "op",
        get(lit(list(ORIGINS)), "phase").alias("origin"),
        "event_ts",
        "state.*",
    )


def transaction_ledger(
    export_df: DataFrame, change_log_df: DataFrame, opening_date: date
) -> DataFrame:
    """Build ledger entries whose totals match those of the active transactions in any grouping.

    Each exported transaction has an ``opening`` entry. A change that modifies a transaction
    produces a ``reversal`` of its previous state, if any, and a ``booking`` of its new state, if
    any. Only the transactions that changed are sorted.

    Args:
        change_log_df: The changes since the export, with after images.
    """
    key = TRANSACTIONS.key
    values = struct(*TRANSACTIONS.value_columns)
    changes_df = materialize(
        decode_after_image(
            change_log_df, TRANSACTIONS, "lsn", "op", "commit_ms"
        ).select(
            key,
            lit(1).alias("phase"),
            "lsn",
            utc_date(epoch_ms_to_timestamp(col("commit_ms"))).alias("posted_on"),
            when(col("op") != "d", values).alias("state"),
        )
    )
    openings_df = export_df.select(
        key, lit(0), lit(0), date_literal(opening_date), values
    )
    openings_df = openings_df.toDF(*changes_df.columns)
    states_df = changes_df.union(
        openings_df.join(changes_df.select(key).distinct(), key, "left_semi")
    )
    entries_df = (
        scan_in_order(
            states_df, [key], ["phase", "lsn"], previous=previous_row("state")
        )
        .filter("phase = 1 AND NOT state <=> previous.state")
        .selectExpr(
            key,
            "lsn",
            "posted_on",
            "stack(2, 'reversal', previous.state, 'booking', state) AS (entry, state)",
        )
        .filter("state IS NOT NULL")
        .union(openings_df.selectExpr(key, "NULL", "posted_on", "'opening'", "state"))
    )
    return entries_df.select(key, "lsn", "entry", "posted_on", "state.*").withColumn(
        "valor_transacao",
        expr("IF(entry = 'reversal', -valor_transacao, valor_transacao)"),
    )


def rebuild_change_messages(
    changes_df: DataFrame, num_partitions: int, tables: Sequence[Table] = TABLES
) -> DataFrame:
    """Rebuild a clean stream of change messages for topics with ``num_partitions`` partitions.

    Changes are deduplicated, keyed by primary key, hash-partitioned by that key and ordered by
    ``lsn``. A tombstone directly follows each delete. Offsets are contiguous and start at 0.
    """
    if num_partitions < 1:
        raise ValueError(f"a topic needs at least one partition: {num_partitions}")
    key_name = coalesce(*[when(col("table_name") == t.name, t.key) for t in tables])
    key = concat(lit('{"'), key_name, lit('":'), col("row_id").cast("string"), lit("}"))
    partitioned_df = (
        deduplicate_changes(changes_df.drop("msg_key"))
        .withColumn("msg_key", key.cast("binary"))
        .withColumn(
            "msg_partition", pmod(F.hash("topic", "msg_key"), lit(num_partitions))
        )
    )
    message_count = expr("IF(op = 'd', 2, 1)")
    cumulative_df = scan_in_order(
        partitioned_df,
        ["topic", "msg_partition"],
        ["lsn", "row_id"],
        so_far=running_sum(message_count),
    )
    return (
        cumulative_df.withColumn("nth", explode(sequence(lit(0), message_count - 1)))
        .withColumn("msg_offset", col("so_far") - message_count + col("nth"))
        .withColumn("msg_value", expr("IF(nth = 0, msg_value, NULL)"))
        .select(*changes_df.columns)
    )
