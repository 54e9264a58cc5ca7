"""Detect and mask personally identifiable information (PII) with regexes and a trained tagger.

The regexes match standard formats. A character-level LSTM-CRF also runs on every text and adds
what they miss, such as ``name [at] example.com`` or a phone number without its country code.
It can be trained on manually labelled spans, or on weak labels generated by the regexes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct, xxhash64

from condolake.functions.once import evaluate_once
from condolake.llm.personal_patterns import (
    KINDS,
    Span,
    is_plausible,
    generate_format_variants,
    find_pattern_spans,
)
from condolake.llm.span_tagger import (
    ARROW_SPANS,
    EXAMPLE_CHARACTERS,
    SPANS_TYPE,
    SpanTagger,
    build_labelled_batch,
    clip_spans,
)
from condolake.llm.workers import Batches, map_batches, chunk_texts, make_arrow_udf

_DETECTED_SPANS_TYPE = (
    "array<struct<kind: string, start: int, end: int, learned: boolean>>"
)
_ARROW_DETECTED_SPANS = pa.list_(
    pa.struct([*ARROW_SPANS.value_type, pa.field("learned", pa.bool_())])
)
_CHUNK_BYTES = 2 << 20
_AUGMENTED_SPANS_PER_TEXT = 20


def label_with_patterns(docs: DataFrame, max_documents: int = 5000) -> DataFrame:
    """Build weakly labelled data for :func:`~condolake.llm.span_tagger.train_span_tagger`.

    The result contains sampled texts labelled with their regex matches, plus augmented excerpts
    in which a match is rewritten in another common format.

    Args:
        max_documents: Approximate number of documents to sample.
    """
    fraction = max_documents / max(1, docs.count())
    sample = (
        docs.filter(xxhash64("text") / 2.0**64 + 0.5 < fraction).select("text").dropna()
    )
    return map_batches(
        sample.distinct(), _label_batches, f"text string, spans {SPANS_TYPE}"
    )


def find_personal_data(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Add a ``spans`` column of detected PII: ``kind``, ``start``, ``end`` and ``learned``.

    Offsets are in code points, and the end is exclusive. Spans are sorted by kind, in ``KINDS``
    order, and then by start. Regex matches are always kept, even where kinds overlap. A
    ``learned`` span is added if it overlaps no regex match, does not split a word or number, and
    is plausible for its kind. A null text has no spans, and duplicate rows are preserved.
    """
    detect_udf = make_arrow_udf(
        docs.sparkSession, partial(_detect_spans, tagger), _DETECTED_SPANS_TYPE
    )
    return docs.withColumn("spans", evaluate_once(detect_udf("text")))


def masked(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder for its kind, such as ``<email>``.

    Overlapping spans share one placeholder. The result is null if the text or the span array is
    null. Each text is copied once, regardless of the number of spans.
    """
    mask_udf = make_arrow_udf(SparkSession.active(), _mask_batch, "string")
    return mask_udf(struct(text.alias("text"), spans.alias("spans")))


def _mask_batch(rows: pa.Array) -> pa.Array:
    return pa.array([_mask_text(**row) for row in rows.to_pylist()], pa.string())


def _mask_text(text: str | None, spans: list[dict] | None) -> str | None:
    if text is None or spans is None:
        return None
    parts, cursor = [], 0
    for span in sorted(
        spans, key=lambda span: (span["start"], -span["end"], span["kind"])
    ):
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"<{span['kind']}>"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])


def _label_batches(batches: Batches) -> Batches:
    for batch in batches:
        rows = []
        for text in batch["text"].to_pylist():
            spans = find_pattern_spans(text)
            rows += [(text, spans), *_generate_augmented_examples(text, spans)]
        yield build_labelled_batch(rows)


def _generate_augmented_examples(
    text: str, spans: Sequence[Span]
) -> Iterator[tuple[str, list[Span]]]:
    for kind, start, end in spans[:: 1 + len(spans) // _AUGMENTED_SPANS_PER_TEXT]:
        context_start, context_end = (
            max(0, start - EXAMPLE_CHARACTERS),
            end + EXAMPLE_CHARACTERS,
        )
        for variant in generate_format_variants(kind, text[start:end]):
            head = text[context_start:start] + variant
            trailing_spans = [
                Span(span.kind, len(head) + span.start, len(head) + span.end)
                for span in clip_spans(spans, end, context_end)
            ]
            variant_span = Span(kind, start - context_start, len(head))
            yield head + text[end:context_end], [
                *clip_spans(spans, context_start, start),
                variant_span,
                *trailing_spans,
            ]


def _detect_spans(tagger: SpanTagger, texts: pa.Array) -> pa.Array:
    spans_per_text = []
    for chunk in chunk_texts(texts, _CHUNK_BYTES):
        text_batch = chunk.to_pylist()
        spans_per_text += map(_reconcile_spans, text_batch, tagger.find(text_batch))
    return pa.array(spans_per_text, _ARROW_DETECTED_SPANS)


def _reconcile_spans(
    text: str, learned: Sequence[Span]
) -> list[tuple[str, int, int, bool]]:
    spans = [(*span, False) for span in find_pattern_spans(text)]
    if not learned:
        return spans
    is_matched = np.zeros(len(text), bool)
    for _, start, end, _ in spans:
        is_matched[start:end] = True

    def splits_word(offset: int) -> bool:
        return (
            0 < offset < len(text) and text[offset - 1 : offset + 1].encode().isalnum()
        )

    spans += [
        (kind, start, end, True)
        for kind, start, end in learned
        if not (is_matched[start:end].any() or splits_word(start) or splits_word(end))
        and is_plausible(kind, text[start:end])
    ]
    kind_order = {kind: index for index, kind in enumerate(KINDS)}
    return sorted(
        spans, key=lambda span: (kind_order.get(span[0], len(kind_order)), span)
    )
