"""A small, skewed dataset of mostly edge cases, in which one hot key has a third of the rows.

All names, addresses and corrupt message bodies are synthetic.
"""

from __future__ import annotations

import json
from collections import Counter
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from random import Random

from tests.builders import SOURCE_COLUMNS, make_message, origin, wire_amount

IDS = [1, 2, 3, 4, 5, 6, 0, -7, 2**40, 2**63 - 1]
TEXTS = [
    "Casa",
    "casa ",
    "",
    " ",
    "Jos\u00e9  Teste",
    "JOSE\u0301\u00a0teste",
    'a,"b"\\c\r\nd\re\n',
    "null",
    "\U0001f3e0" * 50,
    "x" * 256,
]
DAYS = [
    19358,
    19358,
    19359,
    19390,
    19420,
    19722,
    19723,
    19910,
    19940,
    0,
    -1,
    -719162,
    2932896,
]
CENTS = [
    10000,
    10000,
    10001,
    10050,
    9900,
    10200,
    990000,
    0,
    -10000,
    127,
    128,
    -129,
    10**15 - 1,
]
BAD_DAYS = [
    "",
    "x",
    "2024-03-17",
    "1.5",
    "\t5",
    " 19358 ",
    "+019358",
    "2932897",
    "9" * 25,
]
BAD_AMOUNTS = [
    "",
    "###",
    "MDk",
    "MDk=\n",
    "AAAAAAAAJxA=",
    "f/////////8=",
    "AQIDBAUGBwgJ",
]
BAD_IDS = ["2", " 2", "pending", 1.5, 2**63, True, [1]]
UNPARSEABLE_BODIES = [
    b"",
    b"null",
    b"[{}]",
    b'{"a":1} x',
    b"{}{}",
    b"{'a':1}",
    b'{"a":"\xff"}',
    b"\xff",
]


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)
        self.offsets: Counter = Counter()

    def sometimes(self, probability: float) -> bool:
        return self.random.random() < probability

    def row_id(self, column: str) -> int:
        if column == "transacao_id":
            return self.random.randrange(1, 90)
        return 1 if self.sometimes(1 / 3) else self.random.choice(IDS)

    def typed_value(self, column: str):
        if column.endswith("_id"):
            return self.row_id(column)
        if column.startswith("data"):
            return date(1970, 1, 1) + timedelta(self.random.choice(DAYS))
        if column.startswith("valor"):
            return Decimal(self.random.choice(CENTS)).scaleb(-2)
        return TEXTS[0] if self.sometimes(1 / 3) else self.random.choice(TEXTS)

    def wire_value(self, column: str):
        if self.sometimes(0.04):
            return None
        is_malformed = self.sometimes(0.15)
        if column.startswith("data"):
            return self.random.choice(BAD_DAYS if is_malformed else DAYS)
        if column.startswith("valor"):
            choice = self.random.choice
            return choice(BAD_AMOUNTS) if is_malformed else wire_amount(choice(CENTS))
        return self.typed_value(column)

    def image(self, table: str) -> dict:
        row = {column: self.wire_value(column) for column in SOURCE_COLUMNS[table]}
        column = self.random.choice(list(row))
        if self.sometimes(0.05):
            row[column.upper()] = row.pop(column)
        elif self.sometimes(0.1) and column.endswith("_id"):
            row[column] = self.random.choice(BAD_IDS)
        if self.sometimes(0.1):
            row = {
                "tipo": "Loja",
                "forma_pagamento": "pix",
                "extra": {"nome": None},
            } | row
        return row

    def instant(self, start_date: date, num_days: int) -> datetime:
        """Return a random timestamp, often exactly on a month boundary, the queries' cutoff."""
        day = start_date + timedelta(self.random.randrange(num_days))
        if self.sometimes(0.3):
            return datetime(day.year, day.month, 1, tzinfo=UTC)
        minutes = self.random.choice([0, 30, 60, 91, 1439])
        return datetime(day.year, day.month, day.day, tzinfo=UTC) + timedelta(
            minutes=minutes
        )

    def place(self, topic: str, sent_at: datetime) -> dict:
        partition = self.random.choice([0, 0, 1, 7])
        self.offsets[topic, partition] += self.random.choice([1] * 12 + [2, 64, 130])
        return {
            "offset": self.offsets[topic, partition],
            "partition": partition,
            "sent": sent_at,
        }

    def send(
        self, topic: str, body: dict, sent_at: datetime, key: dict | None = None
    ) -> dict:
        if self.sometimes(0.1):
            body = self.random.choice(
                [None, json.dumps(body).encode()[:-1], *UNPARSEABLE_BODIES]
            )
        if self.sometimes(0.04):
            topic = self.random.choice([f"{topic}_antigas", topic.upper(), "heartbeat"])
        return make_message(topic, body=body, key=key, **self.place(topic, sent_at))

    def export(self, table: str) -> list[dict]:
        key_col, *value_cols = SOURCE_COLUMNS[table]
        ids = [*range(5, 400)] if table == "transacoes" else [i for i in IDS if i != 5]
        return [
            {key_col: i, **{col: self.typed_value(col) for col in value_cols}}
            for i in ids
        ]

    def raw(self, table: str) -> list[dict]:
        rows = []
        for _ in range(200 if table == "transacoes" else 25):
            row = {column: self.wire_value(column) for column in SOURCE_COLUMNS[table]}
            for column, value in row.items():
                if column.startswith("data") and value is not None:
                    row[column] = str(value)
            metadata = self.place(
                f"source.public.{table}", self.instant(date(2023, 1, 1), 516)
            )
            rows += [row | origin(**metadata)] * self.random.choice([1, 1, 1, 1, 3])
        return rows

    def flat(self, table: str) -> list[dict]:
        topic = f"source.public.{table}"
        # Rewind the offset so that the first messages overlap with the raw table.
        self.offsets[topic, 0] = max(0, self.offsets[topic, 0] - 4)
        timestamps = [self.instant(date(2024, 5, 20), 100) for _ in range(60)]
        return [self.send(topic, self.image(table), sent_at) for sent_at in timestamps]

    def disagreeing_copy(self, body: dict, row: dict) -> dict:
        """Duplicate a change event with a conflicting operation, row image and commit time."""
        if not isinstance(body["source"], dict):
            return body
        shifted_ms = (
            body["source"]["ts_ms"] + self.random.choice([-40, -1, 1, 40]) * 86_400_000
        )
        overrides = {
            "op": self.random.choice("rcud"),
            "source": body["source"] | {"ts_ms": shifted_ms},
        }
        return body | overrides | {"before": row, "after": row}

    def envelopes(self, table: str) -> list[dict]:
        key_col = next(iter(SOURCE_COLUMNS[table]))
        deliveries = []
        for lsn in self.random.sample(range(5, 400), 130):
            op = self.random.choice(
                ["r", "c", "c", "c", "u", "u", "u", "u", "d", "d", "m", None]
            )
            row = self.image(table)
            committed_at = self.instant(date(2024, 8, 28), 130)
            before_image = self.random.choice([{}, self.image(table)]) | {
                key_col: row.get(key_col)
            }
            source = {
                "lsn": self.random.choice(
                    [lsn] * 20 + [str(lsn), f"+{lsn}", None, "0/1A"]
                ),
                "ts_ms": int(committed_at.timestamp()) * 1000,
                "schema": self.random.choice(["public"] * 6 + ["arquivo", None]),
                "table": table,
                "txId": lsn // 2,
            }
            body = {
                "before": before_image if op == "d" or self.sometimes(0.6) else None,
                "after": None if op == "d" else row,
                "source": source,
                "op": op,
                "transaction": {
                    "id": "t",
                    "total_order": self.random.choice([1, 1, 1, 2, 3, 0]),
                },
            }
            if self.sometimes(0.1):
                field = self.random.choice(["before", "after", "source", "transaction"])
                body[field] = self.random.choice([5, "", [row], json.dumps(row)])
            for _ in range(self.random.choice([1, 1, 1, 2, 3])):
                delay = timedelta(days=self.random.choice([0, 0, 0, -1, 20]))
                msg_key = self.random.choice(
                    [{key_col: row.get(key_col)}] * 9 + [None, {key_col: 3}, b"{"]
                )
                deliveries.append((body, committed_at + delay, msg_key))
                if self.sometimes(0.4):
                    body = self.disagreeing_copy(
                        body, self.image(table) | {key_col: row.get(key_col)}
                    )
        self.random.shuffle(deliveries)
        return [
            self.send(f"dbserver1.public.{table}", *delivery) for delivery in deliveries
        ]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate the rows of every table in a dataset, keyed by table name."""
    generator = _EdgeCaseGenerator(seed)
    tables: dict[str, list[dict]] = {"flat_messages": [], "envelope_messages": []}
    for table in SOURCE_COLUMNS:
        tables[table] = generator.export(table)
        tables[f"raw_{table}"] = generator.raw(table)
        tables["flat_messages"] += generator.flat(table)
        tables["envelope_messages"] += generator.envelopes(table)
    return tables | {"standby_messages": tables["envelope_messages"]}
