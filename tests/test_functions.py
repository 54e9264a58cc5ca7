"""Tests for column expressions against plain Python. All malformed values are synthetic."""

import unicodedata
from datetime import date, timedelta
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import DecimalType

from condolake.functions import utc, wire
from condolake.functions.bodies import is_readable
from condolake.functions.text import fold_name
from condolake.model import FieldKind
from condolake.operators.normalize import normalize
from tests.builders import wire_amount
from tests.fixtures import session_settings


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(spark, request):
    """Yield a helper that maps inputs to a column function's results, with ANSI mode on and off."""

    def apply_function(function, inputs, data_type="string"):
        df = spark.createDataFrame([(value,) for value in inputs], f"value {data_type}")
        outputs = [row[0] for row in df.select(function(col("value"))).collect()]
        return dict(zip(inputs, outputs, strict=True))

    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield apply_function


def test_decimals_round_trip_at_sign_boundaries(evaluate):
    rng = Random(0)
    boundaries = [2**bit + delta for bit in range(49) for delta in (-1, 0, 1)] + [
        10**15 - 1
    ]
    cents = [
        *boundaries,
        *[-boundary for boundary in boundaries],
        *rng.sample(range(-(10**14), 10**14), 500),
    ]
    expected_decoded = {
        wire_amount(value): Decimal(value).scaleb(-2) for value in cents
    }
    expected_encoded = {amount: text for text, amount in expected_decoded.items()}
    assert evaluate(wire.decode_decimal, expected_decoded) == expected_decoded
    assert (
        evaluate(wire.encode_decimal, expected_encoded, "decimal(15,2)")
        == expected_encoded
    )


def test_decode_decimal_accepts_sign_extended_values(evaluate):
    padded = {"AAAAAAAAMDk=": Decimal("123.45"), "////////z8c=": Decimal("-123.45")}
    assert evaluate(wire.decode_decimal, padded) == padded


def test_decode_decimal_returns_null_for_invalid_input(evaluate):
    malformed = [
        None,
        "",
        "=",
        "====",
        "A===",
        "MDk",
        " MDk=",
        "MDk=\n",
        "MD-_",
        "AA==AA==",
        "1.5",
    ]
    out_of_range = [
        wire_amount(n) for n in (10**15, -(10**15), 2**63 - 1, -(2**63), 2**64)
    ]
    assert set(
        evaluate(wire.decode_decimal, [*malformed, *out_of_range, "A" * 12]).values()
    ) == {None}


def test_decode_decimal_with_custom_precision_and_scale(evaluate):
    decoded = evaluate(
        lambda text: wire.decode_decimal(text, DecimalType(5, 4)), ["MDk=", "AYag"]
    )
    assert decoded == {"MDk=": Decimal("1.2345"), "AYag": None}
    with pytest.raises(ValueError, match="18 digits"):
        wire.decode_decimal(col("value"), DecimalType(19, 2))


def test_decode_date(evaluate):
    valid = {
        "19000": "2022-01-08",
        "  +019000 ": "2022-01-08",
        "-1": "1969-12-31",
        "-719162": "0001-01-01",
        "2932896": "9999-12-31",
    }
    invalid = dict.fromkeys(
        [None, "", "-", "1.0", "1e3", "\t1", "1\n", "-719163", "2932897"]
    )
    expected = valid | invalid | {"9" * 30: None, "2024-03-17": None}
    assert (
        evaluate(lambda text: utc.day_key(wire.decode_date(text)), expected) == expected
    )


def test_parse_integer(evaluate):
    expected = {"7": 7, "+07": 7, str(-(2**63)): -(2**63), str(2**63): None}
    expected |= {" 7": None, "7.0": None}
    assert evaluate(wire.parse_integer, expected) == expected


def test_is_readable_requires_exactly_one_json_object(evaluate):
    readable = [
        b"{}",
        b' {"a": [1, {"b": null}]}\n',
        b'{"a":1,"a":2}',
        '{"é":"ç"}'.encode(),
    ]
    non_objects = [None, b"", b" ", b"null", b"1", b'"{}"', b"[]", b"[{}]"]
    trailing_data = [b"{}{}", b"{},{}", b"{} x", b"{}}", b"{}]}", b"{},"]
    trailing_data += [b'{}],"a":[{}', b'{"a":1},"b":2']
    invalid_json = [
        b"{",
        b'{"a":1',
        b"{'a':1}",
        b'{"a":NaN}',
        b'{"a":01}',
        b'{"a":1,}',
        b'{"a":"\n"}',
    ]
    invalid_encoding = [b'{"a":"\xff"}', b"\xef\xbb\xbf{}", "{}".encode("utf-16")]
    unreadable = dict.fromkeys(
        non_objects + trailing_data + invalid_json + invalid_encoding, False
    )
    expected = dict.fromkeys(readable, True) | unreadable
    assert evaluate(is_readable, expected, "binary") == expected


def test_utc_date_rolls_over_at_midnight_before_and_after_epoch(evaluate):
    timestamps_ms = [0, -1, utc.DAY_MS - 1, utc.DAY_MS, -utc.DAY_MS, -utc.DAY_MS - 1]
    expected = {
        ms: date(1970, 1, 1) + timedelta(ms // utc.DAY_MS) for ms in timestamps_ms
    }
    expected[2**62] = None
    assert (
        evaluate(
            lambda ms: utc.utc_date(utc.epoch_ms_to_timestamp(ms)), expected, "bigint"
        )
        == expected
    )


def test_fold_name_normalizes_case_accents_and_whitespace(evaluate):
    def reference_fold_name(name):
        decomposed = unicodedata.normalize("NFD", name)
        unaccented = "".join(
            c for c in decomposed if not unicodedata.category(c).startswith("M")
        )
        return " ".join(unaccented.lower().split())

    names = [
        " JOS\u00c9\t Teste ",
        "Jose\u0301\u00a0Teste",
        "d'\u00c1gua",
        "\u0301 ",
        "",
    ]
    names += ["\ud55c", "\u00d8 \ufb01 2\u00aa", "\u0130"]
    assert evaluate(fold_name, names) == {
        name: reference_fold_name(name) for name in names
    }


def test_normalize_matches_whole_words_and_preserves_column_order(spark):
    schema = "metadata string, valor_pago string, data_valor string, valores string, x_data int"
    normalized_df = normalize(
        spark.createDataFrame([("1", "MDk=", "1", "MDk=", 2)], schema)
    )
    expected = ("1", Decimal("123.45"), date(1970, 1, 2), "MDk=", date(1970, 1, 3))
    assert tuple(normalized_df.first()) == expected
    assert tuple(normalize(normalized_df).first()) == expected


def test_declared_field_kinds_override_name_based_inference(spark):
    df = spark.createDataFrame([("note", "MDk=")], "data_source string, fee string")
    normalized_df = normalize(
        df, {"data_source": FieldKind.TEXT, "fee": FieldKind.AMOUNT}
    )
    assert tuple(normalized_df.first()) == ("note", Decimal("123.45"))
