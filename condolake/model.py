"""The source database's tables and the feeds that carry their changes.

Each table is declared once. Its wire, text and typed schemas, its constraints and its
topic and folder names are all derived from that declaration.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from enum import IntEnum

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
)

MONEY = DecimalType(15, 2)
MONEY_TOTAL = DecimalType(25, 2)


class Kind(IntEnum):
    """What a column holds. Stacked tables list their columns in this order."""

    ID = 1
    TEXT = 2
    DATE = 3
    AMOUNT = 4


_TYPES = {
    Kind.ID: LongType(),
    Kind.TEXT: StringType(),
    Kind.DATE: DateType(),
    Kind.AMOUNT: MONEY,
}


@dataclass(frozen=True)
class Field:
    """A column of a source table. ``parent`` names the table that a foreign key points to."""

    name: str
    kind: Kind
    max_length: int | None = None
    parent: str | None = None

    @property
    def data_type(self) -> DataType:
        return _TYPES[self.kind]

    @property
    def wire_type(self) -> DataType:
        return LongType() if self.kind is Kind.ID else StringType()


@dataclass(frozen=True)
class Table:
    """A source table. Its first field is the primary key, called the *row id*."""

    name: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def value_columns(self) -> list[str]:
        """Every column but the row id."""
        return self.columns[1:]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def typed_schema(self) -> StructType:
        """The columns as the database types them."""
        return StructType(
            [StructField(field.name, field.data_type) for field in self.fields]
        )

    @property
    def wire_schema(self) -> StructType:
        """The columns as the raw layer keeps them: dates and amounts are still encoded."""
        return StructType(
            [StructField(field.name, field.wire_type) for field in self.fields]
        )

    def with_field(self, field: Field) -> Table:
        """The table after the database has gained a column."""
        return replace(self, fields=(*self.fields, field))


@dataclass(frozen=True)
class Feed:
    """A connector's output: one topic ``<prefix>.<table>`` for each table."""

    name: str
    prefix: str

    def topic(self, table: Table) -> str:
        return f"{self.prefix}.{table.name}"

    def topics(self, tables: Iterable[Table]) -> list[str]:
        return [self.topic(table) for table in tables]

    def folder(self, table: Table) -> str:
        """The table's folder name in the raw and snapshot layers."""
        return self.topic(table).replace(".", "_")


CONDOMINIUMS = Table(
    "condominios",
    (
        Field("condominio_id", Kind.ID),
        Field("nome", Kind.TEXT, max_length=255),
        Field("endereco", Kind.TEXT),
    ),
)
RESIDENTS = Table(
    "moradores",
    (
        Field("morador_id", Kind.ID),
        Field("nome", Kind.TEXT, max_length=255),
        Field("condominio_id", Kind.ID, parent="condominios"),
        Field("data_registro", Kind.DATE),
    ),
)
PROPERTIES = Table(
    "imoveis",
    (
        Field("imovel_id", Kind.ID),
        Field("tipo", Kind.TEXT, max_length=50),
        Field("condominio_id", Kind.ID, parent="condominios"),
        Field("valor", Kind.AMOUNT),
    ),
)
TRANSACTIONS = Table(
    "transacoes",
    (
        Field("transacao_id", Kind.ID),
        Field("imovel_id", Kind.ID, parent="imoveis"),
        Field("morador_id", Kind.ID, parent="moradores"),
        Field("data_transacao", Kind.DATE),
        Field("valor_transacao", Kind.AMOUNT),
    ),
)

# Parents come before the tables that point to them.
TABLES = (CONDOMINIUMS, RESIDENTS, PROPERTIES, TRANSACTIONS)

FLAT_FEED = Feed("flat", "source.public")
ENVELOPE_FEED = Feed("envelope", "dbserver1.public")
# The same envelopes, sent separately to a second broker.
STANDBY_FEED = Feed("standby", "dbserver1.public")


def all_fields(tables: Iterable[Table]) -> list[Field]:
    """The distinct fields of several tables: ids first, then text, dates and amounts."""
    by_name: dict[str, Field] = {}
    for table in tables:
        for field in table.fields:
            by_name.setdefault(field.name, field)
    return sorted(by_name.values(), key=lambda field: field.kind)


def all_columns(tables: Iterable[Table]) -> list[str]:
    return [field.name for field in all_fields(tables)]


def text_schema(names: Iterable[str]) -> StructType:
    """A schema that reads each of the named fields as text."""
    return StructType([StructField(name, StringType()) for name in names])
