"""Tests for the flat and envelope decoders, using synthetic payloads and hand-written expectations."""

from condolake.model import PROPERTIES
from condolake.operators.changes import build_change_log
from condolake.operators.envelopes import decode_envelopes
from condolake.operators.feed_audits import find_missing_tombstones
from condolake.operators.flat import decode_flat
from condolake.operators.history import column_change_history
from tests.builders import row_multiset, envelope, make_dataframe, make_message

FLAT = "source.public.imoveis"
ENVELOPES = "dbserver1.public.imoveis"
NUMBERS = ["1.50", "12345678.90", "1e3", "0.0001", "-2.5E+07", "-0", "12"]
TEXTS = {number: number for number in NUMBERS} | {r'"\"tipo\":1.50,"': '"tipo":1.50,'}


def messages(spark, topic, bodies):
    records = [
        make_message(topic, offset, body.encode()) for offset, body in enumerate(bodies)
    ]
    return make_dataframe(spark, "flat_messages", records)


def test_flat_decoder_preserves_numeric_literals(spark):
    bodies = [f'{{"imovel_id":1,"tipo" : {value}\n}}' for value in TEXTS]
    decoded_df = decode_flat(messages(spark, FLAT, bodies), PROPERTIES)
    assert [row.tipo for row in decoded_df.collect()] == [*TEXTS.values()]


def test_envelope_decoder_preserves_numeric_literals_even_with_malformed_source(spark):
    bodies = [
        f'{{"op":"c","source":{source},"after":{{"tipo":{value},"imovel_id":1}}}}'
        for source in ("{}", "5")
        for value in TEXTS
    ]
    decoded_df = decode_envelopes(messages(spark, ENVELOPES, bodies))
    assert [row.after_tipo for row in decoded_df.collect()] == [*TEXTS.values()] * 2


def test_trailing_zero_is_recorded_as_change(spark):
    body = """{"op":"u","source":{"lsn":1,"ts_ms":1},
               "before":{"imovel_id":1,"valor":1.5},"after":{"imovel_id":1,"valor":1.50}}"""
    change_log_df = build_change_log(
        messages(spark, ENVELOPES, [body]), images=["before", "after"]
    )
    (row,) = column_change_history(change_log_df).collect()
    assert {"1.5", "1.50"} <= set(row)


def test_parser_wrapper_cannot_be_spoofed_or_hide_corrupt_bodies(spark):
    corrupt_bodies = ['{"imovel_id":1},{"condolake_marker":true}', '{"imovel_id":1.0}']
    corrupt_bodies += [
        f'{{"tipo":{number}}}' for number in ("01.5", "1.", "1.5e", "1.5.5", ".5")
    ]
    valid_bodies = ['{"imovel_id":1,"condolake_marker":"x"}']
    rows = decode_flat(
        messages(spark, FLAT, corrupt_bodies + valid_bodies), PROPERTIES
    ).collect()
    assert [row.corrupt_body for row in rows] == [
        *map(str.encode, corrupt_bodies),
        None,
    ]


def test_reports_missing_tombstones_for_wrong_or_null_message_keys(spark):
    records = []
    for row_id, create_key in ((1, {"imovel_id": 1}), (2, {"imovel_id": 9}), (3, None)):
        row = {"imovel_id": row_id}
        events = [
            (envelope("c", 1, row), create_key),
            (envelope("d", 2, row), row),
            (None, row),
        ]
        records += [
            make_message(ENVELOPES, 3 * row_id + n, *event)
            for n, event in enumerate(events)
        ]
    missing_df = find_missing_tombstones(
        make_dataframe(spark, "envelope_messages", records)
    )
    assert row_multiset(missing_df, "row_id", "partitions") == row_multiset(
        [(2, 1), (3, 1)]
    )
