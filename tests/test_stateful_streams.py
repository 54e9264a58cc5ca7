"""Stateful streams must produce the same result regardless of batching, restarts or crashes."""

from datetime import timedelta
from decimal import Decimal
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from condolake.model import PROPERTIES, TRANSACTIONS
from condolake.operators.changes import CHANGE_KEY
from condolake.operators.flat import POSITION_COLUMNS
from condolake.plans import EXPORT_DATE
from condolake.plans.catalog import equivalent_sql
from condolake.plans.streams import queries
from condolake.sources.dataset import Dataset
from condolake.sources.filesystem import Location
from condolake.sources.messages import ArchiveSource
from condolake.streaming.live_tables import (
    DedupedChangeLog,
    LiveDailyMart,
    LiveReplica,
    LiveResidentTotals,
)
from condolake.streaming.matching import (
    PendingTransactionBuffer,
    UpdatesAfterTransactions,
)
from condolake.streaming.monitors import EditSessions, HourlyRates, LateChangeRouter
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    START,
    START_MS,
    add_to_archive,
    row_multiset,
    envelope,
    make_dataframe,
    make_message,
    transaction,
    values,
)
from tests.comparison import assert_matches_sql, sql_rows

MINUTE_MS = 60_000


class SimulatedCrash(Exception):
    """A made-up failure right after a write has become visible."""


def split_into_batches(feed="envelope", count=2, in_offset_order=False):
    messages = generate_edge_case_tables(seed=1)[f"{feed}_messages"]
    Random(0).shuffle(messages)
    if in_offset_order:
        messages.sort(key=lambda message: message["msg_offset"])
    batch_size = -(-len(messages) // count)
    return [
        messages[start : start + batch_size]
        for start in range(0, len(messages), batch_size)
    ]


def apply_all(spark, job, batches):
    for batch_id, messages in enumerate(batches):
        job.apply(
            make_dataframe(spark, "envelope_messages", messages), f"batch-{batch_id}"
        )


def apply_with_crashes(spark, job, batches):
    """Apply all batches, crashing after each write of the last and retrying until it succeeds."""
    apply_all(spark, job, batches[:-1])
    original_publish = Location.publish_as
    crashed_dirs = set()

    def publish_then_crash(pending, target):
        original_publish(pending, target)
        parent_dir = target.path.rpartition("/")[0]
        if parent_dir not in crashed_dirs:
            crashed_dirs.add(parent_dir)
            raise SimulatedCrash

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Location, "publish_as", publish_then_crash)
        while True:
            try:
                job.apply(
                    make_dataframe(spark, "envelope_messages", batches[-1]), "last"
                )
            except SimulatedCrash:
                continue
            assert crashed_dirs
            return


def change(table, offset, op, lsn, row, minutes=0, **message_kwargs):
    body = envelope(op, lsn, row, START_MS + minutes * MINUTE_MS)
    return make_message(f"dbserver1.public.{table}", offset, body, **message_kwargs)


def test_daily_mart(spark, lake, awkward_dir):
    job = LiveDailyMart(
        spark, lake.root, Dataset(spark, awkward_dir).export(PROPERTIES)
    )
    apply_with_crashes(spark, job, split_into_batches("flat"))
    expected_sql = """
        WITH records AS (SELECT * FROM {{flat_rows}} WHERE table_name = 'transacoes')
        SELECT t.data_transacao::VARCHAR AS data_transacao, p.tipo,
               sum(valor_transacao)::DECIMAL(25, 2) AS valor_total_diario,
               count(transacao_id) AS total_transacoes_diarias
        FROM {{typed of records}} t JOIN imoveis p USING (imovel_id) GROUP BY ALL"""
    assert_matches_sql(job.read(), expected_sql, awkward_dir)


def test_stale_change_does_not_overwrite_or_undelete_rows_after_restart(
    spark, lake, tmp_path
):
    first_batch = [
        change("imoveis", 0, "u", 100, {"imovel_id": 1, "tipo": "new"}),
        change("imoveis", 1, "d", 100, {"imovel_id": 2}),
        change("imoveis", 2, "d", 100, {"imovel_id": 3}),
    ]
    second_batch = [
        change("imoveis", 3, "u", 99, {"imovel_id": 1, "tipo": "stale"}),
        change("imoveis", 4, "u", 99, {"imovel_id": 2, "tipo": "stale"}),
        change("imoveis", 5, "c", 101, {"imovel_id": 3}),
    ]
    for messages in (first_batch, second_batch):
        job = LiveReplica(spark, lake.root, PROPERTIES)
        job.run(ArchiveSource(add_to_archive(tmp_path / "broker", messages)))
    assert row_multiset(job.read(), "imovel_id", "tipo", "lsn") == row_multiset(
        [(1, "new", 100), (3, None, 101)]
    )


def test_resident_totals(spark, lake, awkward_dir, large_data_plans):
    job = LiveResidentTotals(spark, lake.root, since=EXPORT_DATE)
    for _ in range(2):
        job.seed(Dataset(spark, awkward_dir).export(TRANSACTIONS))
    apply_with_crashes(spark, job, split_into_batches(count=3))
    expected_sql = """
        SELECT morador_id, count(*) AS transactions,
               sum(valor_transacao)::DECIMAL(25, 2) AS valor_total_transacoes
        FROM {{merged_rows}} WHERE table_name = 'transacoes' GROUP BY morador_id"""
    assert_matches_sql(job.read(), expected_sql, awkward_dir)


def test_total_becomes_null_or_is_removed_when_amounts_are_retracted(spark, lake):
    job = LiveResidentTotals(spark, lake.root, since=EXPORT_DATE)
    inserts = [
        change("transacoes", n, "c", n, transaction(n, morador_id=n)) for n in (1, 2, 3)
    ]
    edits = [
        change("transacoes", 4, "u", 4, transaction(1, valor_transacao="###")),
        change("transacoes", 5, "u", 5, transaction(2, cents=700, morador_id=None)),
        change("transacoes", 6, "d", 6, {"transacao_id": 3}),
    ]
    apply_all(spark, job, [inserts, edits])
    assert row_multiset(job.read()) == row_multiset(
        [(1, 1, None), (None, 1, Decimal(7))]
    )


def test_deduped_log(spark, lake, awkward_dir, large_data_plans):
    job = DedupedChangeLog(spark, lake.root)
    apply_with_crashes(spark, job, split_into_batches(count=3))
    change_keys_sql = "SELECT table_name, row_id, lsn FROM {{changes}}"
    assert_matches_sql(job.read().select(*CHANGE_KEY), change_keys_sql, awkward_dir)
    # Duplicates can have conflicting values; the first to arrive is kept intact.
    columns = [*CHANGE_KEY, "op", "commit_ms", *POSITION_COLUMNS, "msg_value"]
    source_rows = sql_rows(
        "SELECT " + ", ".join(columns) + " FROM {{change_messages}}", awkward_dir
    )
    assert row_multiset(job.read(), *columns) <= row_multiset(source_rows)


def test_hourly_rates_count_late_messages_after_restart(
    spark, lake, tmp_path, awkward_dir
):
    for messages in split_into_batches():
        job = HourlyRates(spark, lake.root)
        job.run(ArchiveSource(add_to_archive(tmp_path / "broker", messages)))
    assert_matches_sql(
        job.read(), equivalent_sql(queries.stream_hourly_change_rates), awkward_dir
    )


def test_late_changes(spark, lake, awkward_dir):
    job = LateChangeRouter(spark, lake.root)
    apply_with_crashes(spark, job, split_into_batches(count=3, in_offset_order=True))
    late_df = job.read().select(
        "table_name", *POSITION_COLUMNS, "row_id", "lsn", "behind_ms"
    )
    assert_matches_sql(
        late_df, equivalent_sql(queries.stream_late_changes), awkward_dir
    )
    columns = ["topic", "msg_offset", "msg_value"]
    routed_df = job.late.read().select(columns).union(job.timely.read().select(columns))
    all_messages_sql = "SELECT topic, msg_offset, msg_value FROM {{change_messages}}"
    assert_matches_sql(routed_df, all_messages_sql, awkward_dir)


def test_late_change_router_rejects_batches_out_of_offset_order(spark, lake):
    batches = [
        [change("imoveis", offset, "u", 1, {"imovel_id": 1})] for offset in (5, 4)
    ]
    with pytest.raises(Exception, match="went back in the offsets"):
        apply_all(spark, LateChangeRouter(spark, lake.root), batches)


def test_edit_sessions(spark, lake, awkward_dir, large_data_plans):
    job = EditSessions(spark, lake.root)
    apply_with_crashes(spark, job, split_into_batches())
    assert_matches_sql(
        job.read(), equivalent_sql(queries.stream_edit_sessions), awkward_dir
    )


def test_late_change_merges_sessions_and_corrected_duplicate_splits_them(spark, lake):
    job = EditSessions(spark, lake.root)

    def apply_and_get_session_sizes(batch_name, *edits):
        messages = [
            change("imoveis", offset, "u", lsn, {"imovel_id": 1}, minutes)
            for offset, lsn, minutes in edits
        ]
        job.apply(make_dataframe(spark, "envelope_messages", messages), batch_name)
        return values(job.read(), "changes")

    assert apply_and_get_session_sizes(
        "apart", (10, 1, 0), (11, 3, 60), (12, 4, 91)
    ) == [1, 1, 1]
    assert apply_and_get_session_sizes("bridged", (13, 2, 30), (14, 1, 0)) == [1, 3]
    assert apply_and_get_session_sizes("corrected", (5, 2, 29)) == [1, 1, 2]


def test_updates_after_transactions(spark, lake, awkward_dir, large_data_plans):
    job = UpdatesAfterTransactions(spark, lake.root)
    apply_with_crashes(spark, job, split_into_batches())
    expected_sql = equivalent_sql(queries.stream_updates_after_transactions)
    assert_matches_sql(job.read(), expected_sql, awkward_dir)


def test_one_week_window_is_inclusive_and_corrected_duplicate_retracts_matches(
    spark, lake
):
    job = UpdatesAfterTransactions(spark, lake.root)
    week_minutes = 7 * 24 * 60
    updates = [
        change("imoveis", lsn, "u", lsn, {"imovel_id": 1}, minutes)
        for lsn, minutes in enumerate([-1, 0, week_minutes, week_minutes + 1])
    ]
    apply_all(spark, job, [updates, [change("transacoes", 9, "c", 50, transaction(1))]])
    assert values(job.read(), "property_lsn") == [1, 2]
    correction = change("transacoes", 8, "c", 50, transaction(1), minutes=1)
    job.apply(make_dataframe(spark, "envelope_messages", [correction]), "corrected")
    assert values(job.read(), "property_lsn") == [2, 3]


def test_transactions_are_buffered_until_both_parents_exist_and_released_once(
    spark, lake
):
    job = PendingTransactionBuffer(spark, lake.root)
    next_day = START + timedelta(days=1)
    transactions = [
        transaction(1),
        transaction(2, morador_id=2),
        transaction(3, imovel_id=None),
    ]
    first_batch = [
        change("imoveis", 0, "r", 1, {"imovel_id": 1}),
        change("moradores", 0, "r", 1, {"morador_id": 1}),
        change("moradores", 1, "d", 2, {"morador_id": 2}),
        *[
            change("transacoes", n, "c", n, row)
            for n, row in enumerate(transactions, start=10)
        ],
    ]
    apply_all(spark, job, [first_batch])
    assert values(job.released.read(), "transacao_id") == [1]
    assert values(job.pending.read(), "transacao_id") == [2, 3]

    duplicates = [
        change("transacoes", n + 10, "c", n, row)
        for n, row in enumerate(transactions, start=10)
    ]
    second_batch = [
        change("moradores", 2, "c", 3, {"morador_id": 2}, sent=next_day),
        *duplicates,
    ]
    job = PendingTransactionBuffer(spark, lake.root)
    apply_with_crashes(spark, job, [second_batch])
    assert values(job.released.read(), "transacao_id") == [1, 2]
    assert values(job.pending.read(), "transacao_id") == [3]
    statuses = row_multiset(job.read(), "transacao_id", "status")
    assert statuses == row_multiset([(1, "immediate"), (2, "held"), (3, "pending")])


def test_later_duplicate_cannot_turn_update_into_insert(spark, lake):
    first_batch = [
        change("imoveis", 0, "r", 1, {"imovel_id": 1}),
        change("moradores", 0, "r", 1, {"morador_id": 1}),
        change("transacoes", 1, "u", 5, transaction(1)),
    ]
    job = PendingTransactionBuffer(spark, lake.root)
    apply_all(
        spark, job, [first_batch, [change("transacoes", 9, "c", 5, transaction(1))]]
    )
    assert job.released.read().count() == job.read().count() == 0


@pytest.mark.parametrize("job_type", [LateChangeRouter, PendingTransactionBuffer])
def test_out_of_order_files_match_single_batch_result(spark, lake, tmp_path, job_type):
    for batch_messages in split_into_batches():
        archive = add_to_archive(tmp_path / "broker", batch_messages)
    single_batch_job = job_type(spark, lake.folder("whole"))
    multi_batch_job = job_type(spark, lake.folder("sliced"))
    single_batch_job.run(ArchiveSource(archive))
    original_apply, calls = multi_batch_job.apply, []

    def crash_on_second_call(messages, batch):
        calls.append(batch)
        if len(calls) == 2:
            raise SimulatedCrash
        original_apply(messages, batch)

    multi_batch_job.apply = crash_on_second_call
    with pytest.raises(StreamingQueryException):
        multi_batch_job.run(ArchiveSource(archive, max_files_per_batch=1))
    multi_batch_job.run(ArchiveSource(archive, max_files_per_batch=1))
    assert calls[0] != calls[1] == calls[2] == calls[-1]
    assert (
        row_multiset(multi_batch_job.read())
        == row_multiset(single_batch_job.read())
        != row_multiset([])
    )
