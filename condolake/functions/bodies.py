"""Strict JSON parsing of message bodies.

A body is *readable* if it is valid UTF-8 containing exactly one JSON object. ``from_json``
alone is more lenient: it stops after the first object and ignores trailing content. To detect
this, the body is wrapped in a frame, as the first element of an array whose second element is
a marker. The marker is parsed as the second element only if the body is one complete value.

``from_json`` also reformats a number with a fraction or an exponent when reading it as a string:
``1.50`` becomes ``1.5``. Such values in string fields are therefore quoted before parsing.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    size,
    transform,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

# Random field names prevent a body from spoofing the frame or colliding with its fields.
_MARKER, _ITEMS, _ERROR = (f"_{secrets.token_hex(8)}" for _ in range(3))
_REFORMATTED_NUMBER_PATTERN = (
    r"-?(?:0|[1-9][0-9]*+)(?=[.eE])(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|-0"
)
_WHITESPACE_PATTERN = r"[ \t\r\n]"
_STANDARD_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def parse_json_strict(body: Column, schema: StructType) -> Column:
    """Parse the body, returning null if it is unreadable or a field has the wrong JSON type."""
    text = _quote_numbers(try_validate_utf8(body.cast("string")), schema)
    framed = concat(lit(f'{{"{_ITEMS}":['), text, lit(f',{{"{_MARKER}":true}}]}}'))
    item_schema = StructType([*schema.fields, StructField(_MARKER, BooleanType())])
    frame_schema = StructType(
        [StructField(_ITEMS, ArrayType(item_schema)), StructField(_ERROR, StringType())]
    )
    parsed = from_json(
        framed,
        frame_schema,
        {**_STANDARD_JSON_OPTIONS, "columnNameOfCorruptRecord": _ERROR},
    )
    # Mapping over a one-element array lets the result be used repeatedly but parsed once.
    return get(transform(array(parsed), _extract_single_object), 0)


def is_readable(body: Column) -> Column:
    """Check whether the body is valid UTF-8 containing exactly one JSON object."""
    return isnotnull(
        parse_json_strict(body, StructType([StructField("unused", StringType())]))
    )


def parse_json_lenient(body: Column, schema: StructType | MapType) -> Column:
    """Parse the body, setting fields of the wrong type to null. Return null if it is unreadable."""
    text = _quote_numbers(body.cast("string"), schema)
    return when(is_readable(body), from_json(text, schema, _STANDARD_JSON_OPTIONS))


def _quote_numbers(text: Column, schema: DataType) -> Column:
    """Quote numbers in string fields that ``from_json`` would otherwise reformat.

    A regex is safe here: a name in unescaped quotes followed by a colon cannot occur inside
    a JSON string.
    """
    name_pattern = "|".join(
        rf"\Q{name}\E" for name in sorted(_get_string_field_names(schema))
    )
    if not name_pattern:
        return text
    value_pattern = rf"{_WHITESPACE_PATTERN}*+({_REFORMATTED_NUMBER_PATTERN})(?={_WHITESPACE_PATTERN}*+[,}}])"
    # Such values are rare, so match the value first and only then check the field name.
    pattern = rf':(?={value_pattern})(?<="(?:{name_pattern})"{_WHITESPACE_PATTERN}{{0,99}}:){value_pattern}'
    return regexp_replace(text, pattern, ':"$1"')


def _get_string_field_names(schema: DataType) -> set[str]:
    fields = schema.fields if isinstance(schema, StructType) else []
    top_level_names = {field.name for field in fields if field.dataType == StringType()}
    return top_level_names.union(
        *(_get_string_field_names(field.dataType) for field in fields)
    )


def _extract_single_object(frame: Column) -> Column:
    items = frame[_ITEMS]
    is_valid = isnull(frame[_ERROR]) & (size(items) == 2) & get(items, 1)[_MARKER]
    return when(is_valid, get(items, 0).dropFields(_MARKER))
