"""The connector's wire format for integers, dates and decimals.

Dates are encoded as days since 1970-01-01. Decimals are encoded as padded base64 of the
unscaled value in big-endian two's complement. Invalid input decodes to null, whether or
not the session runs in ANSI mode.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    base64,
    bitwise_not,
    conv,
    date_from_unix_date,
    greatest,
    length,
    lit,
    lpad,
    octet_length,
    right,
    shiftright,
    unbase64,
    unhex,
    unix_date,
    when,
)
from pyspark.sql.types import DecimalType

from condolake.model import MONEY, FieldKind

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_PADDED_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
# One to eight bytes, provided that the length is a multiple of four.
_SHORT_BASE64_PATTERN = r"\A[A-Za-z0-9+/]{2,11}+={0,2}\z"
# A leading base64 digit from 32 to 63 means the sign bit is set.
_NEGATIVE_BASE64_PATTERN = r"\A[g-z0-9+/]"

_EPOCH = date(1970, 1, 1)
MIN_EPOCH_DAY = (date.min - _EPOCH).days
MAX_EPOCH_DAY = (date.max - _EPOCH).days

# Any unscaled value of up to 18 digits fits in eight bytes.
MAX_PRECISION = 18


def parse_integer(text: Column) -> Column:
    """Parse optionally signed digits as a bigint, returning null on invalid input or overflow."""
    return when(text.rlike(_INTEGER_PATTERN), text).try_cast("bigint")


def is_day_number(text: Column) -> Column:
    """Check whether the text matches the encoded date format, without a range check."""
    return text.rlike(_PADDED_INTEGER_PATTERN)


def is_encoded_decimal(text: Column) -> Column:
    """Check whether the text matches the encoded decimal format, without a range check."""
    return text.rlike(_SHORT_BASE64_PATTERN) & (octet_length(text) % 4 == 0)


def decode_date(text: Column) -> Column:
    """Decode epoch days, e.g. ``19000`` to 2022-01-08. Return null outside the years 1 to 9999."""
    days = text.try_cast("int")
    is_valid = is_day_number(text) & days.between(MIN_EPOCH_DAY, MAX_EPOCH_DAY)
    return when(is_valid, date_from_unix_date(days))


def encode_date(day: Column) -> Column:
    return unix_date(day).cast("string")


def decode_decimal(text: Column, target: DecimalType = MONEY) -> Column:
    """Decode a base64 decimal, e.g. ``z8c=`` to -123.45. Return null if it overflows ``target``."""
    _check_precision(target)
    hex_digits = F.hex(unbase64(when(is_encoded_decimal(text), text)))
    sign_digit = when(text.rlike(_NEGATIVE_BASE64_PATTERN), "F").otherwise("0")
    unscaled = conv(lpad(hex_digits, 16, sign_digit), 16, -10).cast("bigint")
    unscaled_decimal = unscaled.try_cast(DecimalType(target.precision, 0))
    return (unscaled_decimal * lit(Decimal(1).scaleb(-target.scale))).cast(target)


def encode_decimal(value: Column, source: DecimalType = MONEY) -> Column:
    """Encode a decimal in the fewest bytes that keep its sign; inverts :func:`decode_decimal`."""
    _check_precision(source)
    unscaled = (value * lit(Decimal(10**source.scale))).cast("bigint")
    magnitude_bits = length(F.bin(greatest(unscaled, bitwise_not(unscaled))))
    num_hex_digits = (shiftright(magnitude_bits, 3) + 1) * 2
    return base64(unhex(right(lpad(F.hex(unscaled), 16, "0"), num_hex_digits)))


def decode_text(text: Column, kind: FieldKind) -> Column:
    """Decode a field read as a string to its database type."""
    decoders = {
        FieldKind.ID: parse_integer,
        FieldKind.DATE: decode_date,
        FieldKind.AMOUNT: decode_decimal,
    }
    return decoders[kind](text) if kind in decoders else text


def _check_precision(decimal_type: DecimalType) -> None:
    if decimal_type.precision > MAX_PRECISION:
        raise ValueError(
            f"decimals of more than {MAX_PRECISION} digits are not supported"
        )
