"""Convert tables between their wire encoding and their database types."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DecimalType

from condolake.functions.wire import (
    decode_date,
    decode_decimal,
    encode_date,
    encode_decimal,
)
from condolake.model import MONEY, FieldKind, Table

# Column name tokens that identify a date or an amount, in order of precedence.
KIND_BY_NAME_TOKEN = {"data": FieldKind.DATE, "valor": FieldKind.AMOUNT}


def infer_kind_from_name(column: str) -> FieldKind | None:
    """Infer a column's field kind from its name, or return None if no token matches.

    Only whole tokens match: ``data_registro`` is a date, but ``metadata`` is not.
    """
    tokens = column.split("_")
    return next(
        (kind for token, kind in KIND_BY_NAME_TOKEN.items() if token in tokens), None
    )


def decode_dates(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Decode the given columns from days since 1970-01-01 to dates."""
    return df.withColumns({name: decode_date(df[f"`{name}`"]) for name in columns})


def decode_decimals(
    df: DataFrame, columns: Iterable[str], target_type: DecimalType = MONEY
) -> DataFrame:
    """Decode the given columns from base64-encoded unscaled values to decimals."""
    return df.withColumns(
        {name: decode_decimal(df[f"`{name}`"], target_type) for name in columns}
    )


def normalize(
    df: DataFrame, declared_kinds: Mapping[str, FieldKind] | None = None
) -> DataFrame:
    """Decode the date and amount columns of any raw table, preserving column order.

    A column's kind is inferred from its name unless given in ``declared_kinds``. Columns that
    are already dates or decimals are left unchanged, so the operation is idempotent.
    """
    kinds = {
        name: (declared_kinds or {}).get(name) or infer_kind_from_name(name)
        for name, dtype in df.dtypes
        if dtype in ("string", "int", "bigint")
    }
    date_cols = [name for name, kind in kinds.items() if kind is FieldKind.DATE]
    amount_cols = [name for name, kind in kinds.items() if kind is FieldKind.AMOUNT]
    return decode_decimals(decode_dates(df, date_cols), amount_cols)


def to_wire(df: DataFrame, table: Table) -> DataFrame:
    """Encode a typed table's date and amount columns in the connector's wire format."""
    encoders = {FieldKind.DATE: encode_date, FieldKind.AMOUNT: encode_decimal}
    return df.withColumns(
        {
            field.name: encoders[field.kind](col(field.name))
            for field in table.fields
            if field.kind in encoders
        }
    )
