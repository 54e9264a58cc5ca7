"""Train an LSTM-CRF span tagger on labelled data and run inference on texts of any length."""

from __future__ import annotations

import random
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, xxhash64

from condolake.llm import lstm_crf
from condolake.llm.personal_patterns import Span
from condolake.llm.workers import Batches, map_batches

SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"
ARROW_SPANS = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)
EXAMPLE_CHARACTERS = 72

_WINDOW, _OVERLAP = 512, 64
_WINDOWS_PER_BATCH = 512
_CHARACTERS_PER_NEGATIVE_EXAMPLE = 4000
_MAX_SPAN_GAP_CHARACTERS = 6
# Unlabelled matches are hard negatives: the tagger needs them to avoid false positives.
_UNUSUAL_TEXT_PATTERN = re.compile(r"[^a-z\s.,\x80-\U0010ffff]{2,}|[0-9@]")

Example = tuple[str, Sequence[Span]]


@dataclass(frozen=True)
class SpanTagger:
    """A trained sequence tagger in which tag ``n`` maps to ``kinds[n - 1]``."""

    kinds: tuple[str, ...]
    network: lstm_crf.Network

    def find(self, texts: Sequence[str]) -> list[list[Span]]:
        """Predict the spans in each text, independently of the other texts in the batch.

        Each text is split into overlapping windows, which are decoded separately and then merged
        into a single tag sequence.
        """
        windows = [_split_into_windows(text) for text in texts]
        symbols = np.concatenate(windows)
        batches = np.array_split(symbols, -(-len(symbols) // _WINDOWS_PER_BATCH))
        tags = np.concatenate(
            [lstm_crf.predict_tags(self.network, batch.T).T for batch in batches]
        )
        window_offsets = np.cumsum([0, *map(len, windows)])
        return [
            (
                self._spans(
                    merge_window_paths(tags[start:end], _OVERLAP)[1 : len(text) + 1]
                )
                if tags[start:end].any()
                else []
            )
            for text, (start, end) in zip(texts, pairwise(window_offsets), strict=True)
        ]

    def _spans(self, tags: np.ndarray) -> list[Span]:
        boundaries = np.flatnonzero(np.diff(tags, prepend=0, append=0)).tolist()
        return [
            Span(self.kinds[tags[start] - 1], start, end)
            for start, end in pairwise(boundaries)
            if tags[start]
        ]


def merge_window_paths(paths: np.ndarray, overlap: int) -> np.ndarray:
    """Merge the tag sequences of consecutive overlapping windows into one.

    Switch windows where their predictions agree, as close to the middle of the overlap as possible.
    This avoids building a span from conflicting predictions and drops low-context window edges.
    """
    stride = paths.shape[1] - overlap
    midpoint_distance = np.abs(np.arange(overlap) - overlap // 2)
    left_tags = paths[:-1, stride:]
    right_tags = paths[1:, :overlap]
    switch_points = (midpoint_distance + overlap * (left_tags != right_tags)).argmin(
        axis=1
    )
    merged = paths[:, :stride].copy()
    merged[1:, :overlap] = np.where(
        np.arange(overlap) < switch_points[:, None], left_tags, right_tags
    )
    return np.append(merged, paths[-1, stride:])


def train_span_tagger(
    labelled_df: DataFrame,
    max_examples: int = 8000,
    hidden_size: int = 8,
    steps: int = 300,
) -> SpanTagger:
    """Train a tagger on ``text`` and its ``spans`` (``kind``, ``start``, ``end``, in code points).

    Null texts and spans with a null field are ignored. A tagger trained on no spans predicts none.

    Args:
        max_examples: Maximum number of sampled training examples. Each is a window of
            ``EXAMPLE_CHARACTERS`` around a span, unusual characters or a random position. Data
            augmentation adds up to 50% more.
        hidden_size: Hidden units per LSTM direction. Inference time scales linearly with it.
        steps: Number of training batches.
    """
    valid_spans = F.filter(
        coalesce("spans", array().cast(SPANS_TYPE)),
        lambda span: span.kind.isNotNull() & (span.start < span.end),
    )
    valid_df = labelled_df.filter(col("text") != "").select(
        "text", valid_spans.alias("spans")
    )
    examples = (
        map_batches(
            valid_df, _extract_example_batches, f"text string, spans {SPANS_TYPE}"
        )
        .distinct()
        .orderBy(xxhash64("text", "spans"))
        .take(max_examples)
    )
    kinds = tuple(sorted({span.kind for example in examples for span in example.spans}))
    examples = [*examples, *_generate_adjacent_span_examples(examples)]
    symbols = np.full((EXAMPLE_CHARACTERS, len(examples)), lstm_crf.PADDING, np.uint8)
    tags = np.zeros_like(symbols)
    for example_index, (text, spans) in enumerate(examples):
        symbols[: len(text), example_index] = lstm_crf.to_symbols(text)
        for kind, start, end in spans:
            tags[start:end, example_index] = kinds.index(kind) + 1
    network = lstm_crf.fit(
        symbols, tags, len(kinds) + 1, hidden_size, steps if kinds else 0
    )
    return SpanTagger(kinds, network)


def clip_spans(spans: Sequence[Span], start: int, end: int) -> list[Span]:
    """Clip spans to ``[start, end)`` and make their offsets relative to ``start``."""
    return [
        Span(span.kind, max(span.start, start) - start, min(span.end, end) - start)
        for span in spans
        if span.start < end and span.end > start
    ]


def build_labelled_batch(examples: Sequence[Example]) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "text": pa.array([text for text, _ in examples], pa.string()),
            "spans": pa.array([spans for _, spans in examples], ARROW_SPANS),
        }
    )


def _split_into_windows(text: str) -> np.ndarray:
    """Return sliding windows over the text, padded by one symbol before and at least one after."""
    stride = _WINDOW - _OVERLAP
    n_windows = max(1, -(-(len(text) + 2 - _OVERLAP) // stride))
    padded = np.full(n_windows * stride + _OVERLAP, lstm_crf.PADDING, np.uint8)
    padded[1 : len(text) + 1] = lstm_crf.to_symbols(text)
    return sliding_window_view(padded, _WINDOW)[::stride]


def _extract_example_batches(batches: Batches) -> Batches:
    for batch in batches:
        examples = []
        for row in batch.to_pylist():
            spans = [
                Span(span["kind"], span["start"], span["end"]) for span in row["spans"]
            ]
            examples += _sample_examples(row["text"], spans)
        yield build_labelled_batch(examples)


def _sample_examples(text: str, spans: Sequence[Span]) -> Iterator[Example]:
    rng = random.Random(text)
    unusual_ranges = [match.span() for match in _UNUSUAL_TEXT_PATTERN.finditer(text)]
    n_negatives = int(len(text) / _CHARACTERS_PER_NEGATIVE_EXAMPLE + rng.random())
    targets = [
        (span.start, span.end) for span in rng.sample(spans, min(len(spans), 20))
    ]
    targets += rng.sample(unusual_ranges, min(len(unusual_ranges), 1 if spans else 3))
    targets += [
        (pos, pos) for pos in rng.choices(range(len(text)), k=min(n_negatives, 20))
    ]
    for target_start, target_end in targets:
        start = max(
            0,
            rng.randint(
                min(target_start, target_end - EXAMPLE_CHARACTERS), target_start
            ),
        )
        end = min(len(text), start + EXAMPLE_CHARACTERS)
        yield text[start:end], clip_spans(spans, start, end)


def _generate_adjacent_span_examples(examples: Sequence[Example]) -> Iterator[Example]:
    """Yield synthetic windows that place spans from two examples close together.

    This is common in signatures and contact lists but rare in sampled windows. Without this
    augmentation, the hidden state from one span leaks into the next.
    """
    rng = random.Random(0)
    sampled = [(text, spans, rng.choice(spans)) for text, spans in examples if spans]
    unclipped = [
        (text, spans, span)
        for text, spans, span in sampled
        if span.start and text[span.end :]
    ]
    rng.shuffle(unclipped)
    pairs = zip(unclipped[::2], unclipped[1::2], strict=False)
    for (left_text, left_spans, first_span), (
        right_text,
        right_spans,
        second_span,
    ) in pairs:
        prefix_len, suffix_len, gap = (
            rng.randint(1, _MAX_SPAN_GAP_CHARACTERS) for _ in range(3)
        )
        left_start, right_start = max(0, first_span.start - prefix_len), max(
            0, second_span.start - gap
        )
        head = left_text[left_start : first_span.end + suffix_len]
        tail = right_text[right_start : right_start + EXAMPLE_CHARACTERS - len(head)]
        shifted_spans = [
            Span(kind, len(head) + start, len(head) + end)
            for kind, start, end in clip_spans(
                right_spans, right_start, right_start + len(tail)
            )
        ]
        yield head + tail, [
            *clip_spans(left_spans, left_start, left_start + len(head)),
            *shifted_spans,
        ]
