"""Builders for synthetic rows and messages, encoded in plain Python independently of condolake."""

from __future__ import annotations

import base64
import json
import os
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

_ID = pa.int64()
_TEXT = pa.string()
_DATE = pa.date32()
_MONEY = pa.decimal128(15, 2)
_MESSAGE_METADATA = {
    "msg_partition": pa.int32(),
    "msg_offset": _ID,
    "msg_ts": pa.timestamp("us", "UTC"),
}

SOURCE_COLUMNS = {
    "condominios": {"condominio_id": _ID, "nome": _TEXT, "endereco": _TEXT},
    "moradores": {
        "morador_id": _ID,
        "nome": _TEXT,
        "condominio_id": _ID,
        "data_registro": _DATE,
    },
    "imoveis": {"imovel_id": _ID, "tipo": _TEXT, "condominio_id": _ID, "valor": _MONEY},
    "transacoes": {
        "transacao_id": _ID,
        "imovel_id": _ID,
        "morador_id": _ID,
        "data_transacao": _DATE,
        "valor_transacao": _MONEY,
    },
}
MESSAGE_ARROW_SCHEMA = pa.schema(
    {"topic": _TEXT, **_MESSAGE_METADATA, "msg_ts_type": pa.int32()}
    | {"msg_key": pa.binary(), "msg_value": pa.binary()}
)
SCHEMAS = {
    f"{feed}_messages": MESSAGE_ARROW_SCHEMA for feed in ("flat", "envelope", "standby")
}
for _name, _columns in SOURCE_COLUMNS.items():
    SCHEMAS[_name] = pa.schema(_columns)
    SCHEMAS[f"raw_{_name}"] = pa.schema(
        {column: _ID if dtype == _ID else _TEXT for column, dtype in _columns.items()}
        | _MESSAGE_METADATA
    )

START = datetime(2024, 10, 5, tzinfo=UTC)
START_MS = int(START.timestamp()) * 1000


def wire_amount(cents: int) -> str:
    num_bytes = (cents if cents >= 0 else ~cents).bit_length() // 8 + 1
    return base64.b64encode(cents.to_bytes(num_bytes, "big", signed=True)).decode()


def origin(offset: int, partition: int = 0, sent: datetime | None = None) -> dict:
    sent = sent or START + timedelta(seconds=offset)
    return {"msg_partition": partition, "msg_offset": offset, "msg_ts": sent}


def make_message(
    topic: str, offset: int, body: dict | bytes | None, key=None, **metadata
) -> dict:
    def serialize(value):
        return (
            json.dumps(value, ensure_ascii=False).encode()
            if isinstance(value, dict)
            else value
        )

    content = {
        "msg_ts_type": 0,
        "msg_key": serialize(key),
        "msg_value": serialize(body),
    }
    return {"topic": topic, **origin(offset, **metadata), **content}


def envelope(op: str, lsn: int, row: dict, commit_ms: int = START_MS) -> dict:
    images = (
        {"before": row, "after": None} if op == "d" else {"before": None, "after": row}
    )
    return {**images, "op": op, "source": {"lsn": lsn, "ts_ms": commit_ms}}


def transaction(row_id: int, cents: int = 100, **overrides) -> dict:
    """Build a transaction row in the message wire format."""
    defaults = {"imovel_id": 1, "morador_id": 1, "data_transacao": "19000"}
    return {
        "transacao_id": row_id,
        **defaults,
        "valor_transacao": wire_amount(cents),
        **overrides,
    }


def make_dataframe(
    spark: SparkSession, table: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame with the schema of ``table``. Omitted columns are null."""
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), SCHEMAS[table]))


def add_to_archive(folder: str | Path, messages: Iterable[Mapping]) -> str:
    """Write messages to a new archive file with a later modification time than existing files."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    file_index = len(list(Path(folder).iterdir()))
    path = Path(folder) / f"{file_index:04d}.parquet"
    pq.write_table(pa.Table.from_pylist(list(messages), MESSAGE_ARROW_SCHEMA), path)
    os.utime(path, (START.timestamp() + file_index,) * 2)
    return str(folder)


def write_dataset(folder: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Write one Parquet file per table to ``folder``. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(list(tables.get(name, [])), schema)
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def row_multiset(rows: DataFrame | Iterable, *columns: str) -> Counter:
    """Return rows as a multiset of tuples for order-insensitive comparison."""
    if isinstance(rows, DataFrame):
        rows = (rows.select(*columns) if columns else rows).collect()
    return Counter(tuple(row) for row in rows)


def values(df: DataFrame, column: str) -> list:
    """Collect a column's values, sorted with nulls last."""
    column_values = [row[0] for row in df.select(column).collect()]
    return sorted(column_values, key=lambda value: (value is None, value))


def parquet_file_mtimes(folder: str | Path) -> dict[Path, int]:
    """Map each Parquet file under ``folder`` to its modification time in nanoseconds."""
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*.parquet")}
