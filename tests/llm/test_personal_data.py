"""Tests for regex-based PII detection and the trained span tagger. All PII values are synthetic."""

import re
from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from condolake.llm import lstm_crf
from condolake.llm.personal_data import find_personal_data, label_with_patterns, masked
from condolake.llm.personal_patterns import find_pattern_spans
from condolake.llm.span_tagger import merge_window_paths, train_span_tagger
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_unchanged,
    documents,
    generate_text,
)


def luhn_sum(digits):
    doubled = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return sum(value - 9 * (value > 9) for value in doubled)


def spans_by_reference_regex(text):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    for kind, pattern in patterns.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (
                    kind == "card"
                    and 13 <= len(digits) <= 19
                    and luhn_sum(digits) % 10 == 0
                )
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                yield kind, *match.span()


def generate_fake_pii(rng):
    card = f"4{rng.randrange(10**14):014d}"
    return {
        "email": f"{generate_text(rng, 1)}.{rng.randrange(99)}@{generate_text(rng, 1)}.example.com",
        "ip": f"10.{rng.randrange(256)}.{rng.randrange(256)}.{rng.randrange(256)}",
        "card": f"{card}{-luhn_sum(card + '0') % 10}",
        "phone": f"+1 ({rng.randrange(200, 999)}) 555-01{rng.randrange(10, 99)}",
    }


@pytest.fixture(scope="module")
def tagger(spark):
    rng = Random(0)
    values = [value for _ in range(60) for value in generate_fake_pii(rng).values()]
    values += [f"Version {rng.randrange(9)}.{rng.randrange(30)}," for _ in range(40)]
    texts = [
        f"{generate_text(rng, 15)} {value} {generate_text(rng, 15)}" for value in values
    ]
    return train_span_tagger(
        label_with_patterns(documents(spark, [*texts, *EDGE_CASE_TEXTS]))
    )


def test_linear_time_patterns_match_reference_regex():
    rng = Random(0)
    fragments = [
        *"@@...--+ ()aZ_é٣",
        "a.b",
        "1.2",
        "255",
        "256",
        "0007",
        "+1",
        "4111111111111111",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(16)))
        assert find_pattern_spans(text) == list(spans_by_reference_regex(text)), text
    assert find_pattern_spans("a" * 10**6 + "1" * 10**6 + ".1.1.1") == []


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    untrained = lstm_crf.Network.untrained(3, 4, rng)
    network = lstm_crf.Network(*(weights.astype(float) for weights in untrained))
    batch = rng.integers(0, 129, (9, 5)), rng.integers(0, 3, (9, 5))
    loss, gradients = lstm_crf.loss_and_gradient(network, *batch)
    for name, gradient in gradients._asdict().items():
        step = rng.normal(0, 1e-7, gradient.shape)
        perturbed = network._replace(**{name: getattr(network, name) + step})
        loss_delta = lstm_crf.loss_and_gradient(perturbed, *batch)[0] - loss
        assert loss_delta == pytest.approx((gradient * step).sum(), rel=1e-3), name


def test_viterbi_finds_highest_scoring_path():
    rng = np.random.default_rng(0)
    emissions = rng.normal(size=(5, 3, 20))
    transitions = rng.normal(size=(3, 3))
    paths = list(product(range(3), repeat=5))
    totals = [
        emissions[range(5), path].sum(0) + transitions[path[:-1], path[1:]].sum()
        for path in paths
    ]
    assert (
        lstm_crf.viterbi(emissions, transitions).T
        == np.array(paths)[np.argmax(totals, 0)]
    ).all()


def test_overlapping_windows_merge_where_tags_match():
    paths = np.array([[0, 0, 1, 1, 1, 1, 1, 0], [2, 2, 2, 0, 0, 0, 3, 3]])
    assert merge_window_paths(paths, overlap=4).tolist() == [
        0,
        0,
        1,
        1,
        1,
        1,
        1,
        0,
        0,
        0,
        3,
        3,
    ]


@pytest.mark.parametrize("words_between", [(5, 40), (1, 2)])
def test_tagger_finds_held_out_spans_in_long_text(tagger, words_between):
    rng, text, expected = Random(1), "", set()
    for _ in range(200):
        for kind, value in generate_fake_pii(rng).items():
            text += f"{generate_text(rng, rng.randint(*words_between))} {value} "
            expected.add((kind, len(text) - len(value) - 1, len(text) - 1))
    (actual,) = tagger.find([text])
    assert len(expected & set(actual)) >= 0.97 * max(len(expected), len(actual))


def test_tagger_detects_format_variants_and_leaves_clean_text_unchanged(spark, tagger):
    rng = Random(2)
    expected = {
        "on ther.7@whing.example.com ing": "on <email> ing",
        "on ther.7[at]whing.example.com ing": "on <email> ing",
        "\U0001f3e0 ther (202) 555-0143 on 10.0.12.7": "\U0001f3e0 ther <phone> on <ip>",
        "ther 10.1.2.3@example.com on": "ther <email> on",
    }
    clean_texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 5000),
        "on 4111111111111112 or 999.1.1.1 in Version 2.0",
    ]
    expected |= {text: text for text in clean_texts}
    spans_df = find_personal_data(
        documents(spark, [*expected] * 2, [None] * 2 * len(expected)), tagger
    )
    rows = spans_df.withColumn("masked", masked(col("text"), col("spans"))).collect()
    assert [row.masked for row in rows] == [*expected.values()] * 2
    assert [span.learned for row in rows[:4] for span in row.spans] == [
        0,
        1,
        0,
        1,
        0,
        0,
    ]
    assert_extra_columns_unchanged(rows, "spans")


def test_tagger_trained_without_labelled_spans_predicts_no_spans(spark):
    empty_tagger = train_span_tagger(
        label_with_patterns(documents(spark, ["No 1 here"]))
    )
    assert empty_tagger.find(["(202) 555-0143", ""]) == [[], []]


def test_masking_handles_many_spans_overlaps_and_nulls(spark):
    line, n_lines = "é 192.0.2.1\n", 100_000
    ip_spans = [
        ("ip", n * len(line) + 2, (n + 1) * len(line) - 1) for n in range(n_lines)
    ]
    overlapping_spans = [("ip", 4, 7), ("card", 1, 3), ("phone", 1, 5), ("email", 7, 8)]
    cases = [
        (line * n_lines, ip_spans, "é <ip>\n" * n_lines),
        ("\U0001f3e0abcdefgh", overlapping_spans, "\U0001f3e0<phone><email>h"),
        ("plain", [], "plain"),
        ("", [], ""),
        (None, [], None),
        ("unjudged", None, None),
    ]
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>, wanted string"
    df = spark.createDataFrame(cases, schema).coalesce(1)
    matches_expected = masked(df.text, df.spans).eqNullSafe(df.wanted)
    assert [row[0] for row in df.select(matches_expected).collect()] == [True] * len(
        cases
    )
