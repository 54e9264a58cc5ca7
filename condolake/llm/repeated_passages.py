"""Exact substring deduplication using a sparse suffix array.

A byte is removed if it is in a window of ``min_bytes`` that also occurs elsewhere, in any text.
Sorting a suffix for every byte would shuffle many times the corpus size, so the search is pruned
in two ways that never miss a duplicate:

- Only segments that share an anchor are candidates, and identical segments are sorted once;
  see :mod:`condolake.llm.stretches`.
- Suffixes start only on a grid of fixed-size cells, aligned to each segment's anchor. Equal
  windows have equal anchors, so they are split into the same cells.

Prefix doubling ranks those suffixes up to the *core*, the complete cells that every window
contains. A final sort by the core's rank and the few surrounding bytes ranks the windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    expr,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
    zip_with,
)

from condolake.llm.prefix_doubling import rank_prefixes, rank_duplicate_keys
from condolake.llm.rows import (
    materialize_with_cleanup,
    pack_rows,
    unpack_rows,
    text_or_empty,
    with_bytes,
)
from condolake.llm.stretches import TEXT_KEY, find_candidate_segments
from condolake.runtime import materialize

_CELLS_PER_WINDOW = 8
_SPANS_TYPE = "array<struct<start: int, end: int>>"


def remove_repeated_passages(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Add each text's repeated passages as ``removed_spans`` and the remainder as ``kept_bytes``.

    Spans are the maximal removed ranges, as ``start`` and exclusive ``end`` in UTF-8 bytes. They
    can split a character, so the remainder is binary. All occurrences are removed, including the
    first and those within a single text. Matches never cross document boundaries.

    A null text is treated as empty. Each row is a separate document regardless of ``doc_id``,
    so duplicate rows match each other. Empty input produces an empty result.
    """
    if min_bytes < 1:
        raise ValueError(f"a passage has at least one byte: {min_bytes}")
    packed = pack_rows(
        docs,
        doc_key=coalesce(col("doc_id").cast("bigint"), lit(0)),
        text_hash=xxhash64(text_or_empty()),
        text=text_or_empty().cast("binary"),
    )
    spans = materialize_with_cleanup(
        docs.sparkSession, lambda: _spans(packed.drop("row"), min_bytes)
    )
    deduplicated = (
        packed.join(spans, TEXT_KEY, "left")
        .withColumn("removed_spans", coalesce("spans", array().cast(_SPANS_TYPE)))
        .withColumn("kept_bytes", with_bytes(col("text"), _strip_removed_spans))
    )
    return unpack_rows(deduplicated, "removed_spans", "kept_bytes")


def _spans(texts: DataFrame, window: int) -> DataFrame:
    """Return the ``spans`` to remove from each text that contains a repeated passage."""
    candidates = materialize_with_cleanup(
        texts.sparkSession, lambda: find_candidate_segments(texts, window)
    )
    segments_to_rank = materialize(_with_content(candidates.filter("contested"), texts))
    # All windows of a segment overlap at its anchor, so the repeated ones form a contiguous range.
    partial_matches = segments_to_rank.join(
        _find_repeated_windows(segments_to_rank, window), "stretch"
    ).selectExpr(*TEXT_KEY, "start + first AS start", f"start + last + {window} AS end")
    full_matches = candidates.filter("copied").selectExpr(
        *TEXT_KEY, "start", "start + size AS end"
    )
    return _merge_ranges(full_matches.union(partial_matches))


def _with_content(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each segment's bytes and a ``stretch`` id, which is only stable once materialized."""
    segments_by_text = segments.groupBy(*TEXT_KEY).agg(
        collect_list(struct("start", "size", "anchor_offset")).alias("wanted")
    )

    def extract_segments(text: Column) -> Column:
        return transform(
            "wanted",
            lambda seg: seg.withField(
                "content", substring(text, seg.start + 1, seg.size)
            ),
        )

    return (
        texts.join(segments_by_text, TEXT_KEY)
        .select(*TEXT_KEY, inline(with_bytes(col("text"), extract_segments)))
        .withColumn("stretch", monotonically_increasing_id())
    )


def _find_repeated_windows(segments: DataFrame, window: int) -> DataFrame:
    """Return the ``first`` and ``last`` repeated window offsets of each segment that has any."""
    cell_bytes = max(1, window // _CELLS_PER_WINDOW)
    core_cells = (window - cell_bytes + 1) // cell_bytes
    core_bytes = core_cells * cell_bytes
    stride = 2 * window
    location_exprs = [
        f"position DIV {stride} AS stretch",
        f"int(position % {stride}) AS offset",
    ]

    cells = segments.selectExpr(
        "*",
        f"explode(sequence(anchor_offset % {cell_bytes}, size - {cell_bytes}, {cell_bytes})) AS offset",
    ).selectExpr(
        f"stretch * {stride} + offset AS position",
        f"substring(content, offset + 1, {cell_bytes}) AS content",
    )
    cores = rank_prefixes(cells, cell_bytes, core_cells, stride).selectExpr(
        "*", *location_exprs
    )
    windows = (
        cores.join(segments, "stretch")
        .selectExpr("*", f"explode(sequence(0, {cell_bytes - 1})) AS lead")
        .filter(f"lead <= offset AND offset - lead + {window} <= size")
        .select(
            (col("position") - col("lead")).alias("position"),
            col("rank").alias("core"),
            "lead",
            concat(
                expr("substring(content, offset - lead + 1, lead)"),
                expr(
                    f"substring(content, offset + {core_bytes + 1}, {window - core_bytes} - lead)"
                ),
            ).alias("rim"),
        )
    )
    return (
        rank_duplicate_keys(windows)
        .selectExpr(*location_exprs)
        .groupBy("stretch")
        .agg(F.min("offset").alias("first"), F.max("offset").alias("last"))
    )


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ranges within each text."""
    text_window = Window.partitionBy(*TEXT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        text_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges.withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("run", count_if("after_gap").over(text_window))
        .groupBy(*TEXT_KEY, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*TEXT_KEY)
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


def _strip_removed_spans(text: Column) -> Column:
    spans = col("removed_spans")
    starts = concat(array(lit(0)), spans["end"])
    ends = concat(spans["start"], array(length(text)))
    # Only strings can be concatenated in one pass. Casting to string and back preserves the bytes.
    parts = zip_with(
        starts,
        ends,
        lambda start, end: substring(text, start + 1, end - start).cast("string"),
    )
    return concat_ws("", parts).cast("binary")
