"""Source mixing with temperature-based sampling.

A source's weight is its token share raised to an exponent: 1 keeps the original proportions and
0 makes them uniform. The exponent is found by bisection. The token budget is then allocated by
weight, and each source fills its allocation with documents, which are hashed into blocks that
are reshuffled every epoch.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    to_json,
    when,
    xxhash64,
)

from condolake.llm.rows import pack_rows, unpack_rows
from condolake.llm.workers import flatten_bytes, chunk_texts, make_arrow_udf
from condolake.operators.skew import skew_aware_join
from condolake.runtime import materialize

# Bounds the prefix sum over a source's blocks. Sources over this limit get larger blocks instead.
_MAX_BLOCKS_PER_SOURCE = 1 << 18
_BISECTION_STEPS = 50


@dataclass(frozen=True)
class MixTarget:
    """Targets and constraints for a source mix.

    Attributes:
        entropy: Target entropy of the weights, as a fraction of the entropy of uniform weights.
            Token shares are flattened just enough to reach it.
        max_epochs: Maximum number of epochs for any source. Takes precedence over ``entropy``.
        budget_share: Output token budget, as a multiple of the input token count.
    """

    entropy: float = 0.98
    max_epochs: float = 2.0
    budget_share: float = 0.9

    def __post_init__(self) -> None:
        if not 0 <= self.entropy <= 1:
            raise ValueError(f"entropy must lie between 0 and 1: {self.entropy}")
        if not 0 < self.budget_share <= self.max_epochs:
            raise ValueError("budget_share must be positive and at most max_epochs")

    def exponent(self, sizes: np.ndarray, source_counts: np.ndarray) -> float:
        """Find the exponent for ``source_counts[i]`` sources of ``sizes[i] > 0`` tokens each."""
        shares = sizes / (sizes @ source_counts)

        def compute_weights(exponent: float) -> np.ndarray:
            return shares**exponent / (shares**exponent @ source_counts)

        def is_below_target_entropy(exponent: float) -> bool:
            entropy = (
                -(compute_weights(exponent) * np.log(compute_weights(exponent)))
                @ source_counts
            )
            return entropy < self.entropy * math.log(source_counts.sum())

        def is_within_max_epochs(exponent: float) -> bool:
            return (
                self.budget_share * (compute_weights(exponent) / shares).max()
                <= self.max_epochs
            )

        return max(
            _find_min_exponent(is_below_target_entropy),
            _find_min_exponent(is_within_max_epochs),
        )


def mix_sources(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    *,
    tokens: Column | None = None,
    block_tokens: int = 20_000,
    seed: int = 0,
) -> DataFrame:
    """Sample documents to the target mix, returning each once per epoch it is sampled in.

    Adds ``epoch`` (zero-based), ``source_weight`` and ``mix_order``. Sorting by ``mix_order``
    gives a training order that keeps blocks contiguous and interleaves the sources throughout.
    Each source's token count is within half a document of its budget.

    Documents with a null ``source`` form one source. Rows with the same ``doc_id``, including
    null, are sampled together. Zero-token documents are sampled with their block, while
    zero-token sources have no weight and are excluded. Empty input returns an empty result.

    Args:
        tokens: Token count per document. Defaults to the word count of ``text``. Null and
            negative values count as 0.
        block_tokens: Approximate number of tokens per block.
        seed: Seed for block assignment and ordering. The result is independent of partitioning.
    """
    if tokens is None:
        tokens = make_arrow_udf(docs.sparkSession, _count_words, "bigint")("text")
    key_cols = {
        "source_key": to_json(array(col("source").cast("string"))),
        "draw": xxhash64(lit(seed), "doc_id"),
    }
    token_counts = materialize(
        pack_rows(
            docs, **key_cols, tokens=greatest(tokens.cast("bigint"), lit(0))
        ).drop("row")
    )
    budgets = materialize(_compute_source_budgets(token_counts, target, block_tokens))
    plans = materialize(
        budgets.join(
            _find_partial_epoch_cutoffs(token_counts, budgets, seed),
            "source_key",
            "left",
        )
    )

    joined_df = skew_aware_join(
        pack_rows(docs, **key_cols), plans, ["source_key"], spread_by=["draw"]
    )
    block_position = _shuffle_position(col("epoch"), seed)
    sampled_df = joined_df.withColumn(
        "epoch", explode(sequence(lit(0), "full_epochs"))
    ).filter(
        (col("epoch") < col("full_epochs"))
        | (struct(block_position.alias("turn"), "draw") <= col("last_drawn"))
    )
    mixed_df = sampled_df.withColumn(
        "mix_order", (col("epoch") + block_position) / col("epochs")
    )
    return unpack_rows(mixed_df, "epoch", "source_weight", "mix_order")


def _find_min_exponent(predicate: Callable[[float], bool]) -> float:
    """Bisect [0, 1] for the smallest value satisfying ``predicate``; return 1 if none does."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high


def _count_words(texts: pa.Array) -> pa.Array:
    counts = []
    for chunk in chunk_texts(texts, 1 << 20):
        data, offsets = flatten_bytes(chunk)
        is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
        follows_boundary = np.append(True, is_space)
        follows_boundary[offsets] = True
        word_starts = np.flatnonzero(follows_boundary[:-1] & ~is_space)
        counts.append(np.diff(np.searchsorted(word_starts, offsets)))
    return pa.array(np.concatenate(counts))


def _compute_source_budgets(
    token_counts: DataFrame, target: MixTarget, block_tokens: int
) -> DataFrame:
    """Compute each source's weight, epoch count, block count and partial-epoch token budget."""
    sources = materialize(
        token_counts.groupBy("source_key")
        .agg(F.sum("tokens").alias("size"))
        .filter("size > 0")
    )
    # Safe to collect for any number of sources: n tokens give fewer than sqrt(2n) distinct sizes.
    histogram = sources.groupBy("size").count().toArrow().sort_by("size")
    sizes, source_counts = (
        column.to_numpy().astype(float) for column in histogram.columns
    )
    exponent = target.exponent(sizes, source_counts) if len(sizes) else 1.0
    weight = F.pow("size", exponent) / float(sizes**exponent @ source_counts)
    budget = F.round(weight * target.budget_share * float(sizes @ source_counts)).cast(
        "bigint"
    )
    n_blocks = least(ceil(col("size") / block_tokens), lit(_MAX_BLOCKS_PER_SOURCE))
    return sources.select(
        "source_key",
        weight.alias("source_weight"),
        n_blocks.alias("blocks"),
        (budget / col("size")).alias("epochs"),
        floor(budget / col("size")).cast("int").alias("full_epochs"),
        (budget % col("size")).alias("rest"),
    )


def _shuffle_position(epoch: Column, seed: int) -> Column:
    """Return the position in [0, 1) of a document's block in its source's order for an epoch."""
    block_hash = xxhash64(lit(seed), "source_key", epoch, pmod("draw", "blocks"))
    return shiftrightunsigned(block_hash, 11) / float(1 << 53)


def _find_partial_epoch_cutoffs(
    token_counts: DataFrame, budgets: DataFrame, seed: int
) -> DataFrame:
    """Find each source's partial-epoch cutoff: first the block, then the document within it."""
    partial_df = skew_aware_join(
        token_counts, budgets.filter("rest > 0"), ["source_key"], spread_by=["draw"]
    )
    partial_df = partial_df.withColumn(
        "turn", _shuffle_position(col("full_epochs"), seed)
    )

    def with_remaining_budget(df: DataFrame, *order_cols: str) -> DataFrame:
        """Sum tokens by ``order_cols`` and set ``rest`` to the budget left before each group."""
        token_sums = df.groupBy("source_key", "rest", *order_cols).agg(
            F.sum("tokens").alias("tokens")
        )
        running_total = F.sum("tokens").over(
            Window.partitionBy("source_key").orderBy(*order_cols)
        )
        return token_sums.withColumn(
            "rest", col("rest") - running_total + col("tokens")
        )

    cutoff_blocks = materialize(
        with_remaining_budget(partial_df, "turn")
        .filter("rest > 0 AND rest <= tokens")
        .drop("tokens")
    )
    block_docs = skew_aware_join(
        partial_df.drop("rest"),
        cutoff_blocks,
        ["source_key", "turn"],
        spread_by=["draw"],
    )
    # A null draw sorts first, so a null cutoff excludes the entire block.
    cutoff_draw = F.max(when(2 * col("rest") >= col("tokens"), col("draw")))
    return (
        with_remaining_budget(block_docs, "turn", "draw")
        .groupBy("source_key", "turn")
        .agg(cutoff_draw.alias("draw"))
        .select("source_key", struct("turn", "draw").alias("last_drawn"))
    )
