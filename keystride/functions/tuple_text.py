"""Serialization of key tuples as JSON arrays, the storage format for boundaries and log positions.

Jobs with different key schemas share one registry and one log, so tuples are stored as text. The text
does not preserve tuple order (``[10]`` sorts before ``[9]``), so it is parsed into typed values or a
``sort_key`` before any comparison. Timestamps are written in UTC with microsecond precision.

Most tuples are a few plain integers. These take a fast path that splits on commas, which is several
times faster than the JSON parser used for all other text.
"""

import json
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from decimal import Decimal
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    concat,
    concat_ws,
    forall,
    get,
    isnotnull,
    lit,
    lpad,
    size,
    split,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from keystride.functions import json_values as J
from keystride.functions.numbers import LONG_MIN, whole

LOSSLESS_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
KEY_TYPES = (
    NumericType,
    StringType,
    BooleanType,
    DateType,
    TimestampType,
    TimestampNTZType,
)

# Sentinels that sort before and after every tuple's sort key.
MIN_SORT_KEY = ""
MAX_SORT_KEY = "z"

# Integers of up to 18 digits always fit in 64 bits.
_SHORT_INTEGER = r"-?+(?:0|[1-9][0-9]{0,17}+)"
_INTEGER_TUPLE_PATTERN = rf"\A\[{_SHORT_INTEGER}(?:, ?+{_SHORT_INTEGER})*+\]\z"


def to_text(key: Column, key_schema: StructType) -> Column:
    """Serialize a key struct to a compact JSON array string."""
    parts = [_element_to_text(key[field.name], field.dataType) for field in key_schema]
    return concat(lit("["), concat_ws(",", *parts), lit("]"))


def _element_to_text(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, IntegralType):
        return coalesce(value.cast("string"), lit("null"))
    return J.strip_brackets(to_json(array(value), LOSSLESS_JSON_OPTIONS))


def serialize(values: Sequence[Any] | None) -> str | None:
    """Serialize a Python tuple to a JSON array string. Naive datetimes are treated as UTC."""
    return (
        None
        if values is None
        else "[" + ",".join(_serialize_element(value) for value in values) + "]"
    )


def _serialize_element(value: Any) -> str:
    if isinstance(value, Decimal):
        return str(value)
    if isinstance(value, datetime):
        value = _to_utc(value).replace(tzinfo=None).isoformat(" ", "microseconds")
    elif isinstance(value, date):
        value = value.isoformat()
    return json.dumps(value, ensure_ascii=False)


def _to_utc(timestamp: datetime) -> datetime:
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def to_literals(text: str | None, key_schema: StructType) -> list[Column] | None:
    """Parse a serialized tuple into literals comparable with the key columns, enabling predicate pushdown.

    Raises ValueError unless the text has one value of the correct type for each key column.
    """
    if text is None:
        return None
    values = json.loads(text, parse_float=Decimal)
    if not isinstance(values, list) or len(values) != len(key_schema):
        raise ValueError(
            f"{text} does not have one value for each of the ordinals {key_schema.names}"
        )
    return [_to_literal(value, field) for value, field in zip(values, key_schema)]


def _to_literal(value: Any, field: StructField) -> Column:
    match field.dataType, value:
        case (BooleanType(), bool()) | (StringType(), str()):
            return lit(value)
        case (IntegralType() | DecimalType(), int()) if not isinstance(value, bool):
            return whole(value)
        case DecimalType(), Decimal():
            return lit(value)
        case (
            FloatType() | DoubleType(),
            int() | Decimal() | "NaN" | "Infinity" | "-Infinity",
        ):
            return lit(float(value)).cast(field.dataType)
        case DateType(), str():
            return lit(date.fromisoformat(value))
        case TimestampType(), str():
            return lit(_to_utc(datetime.fromisoformat(value)))
        case TimestampNTZType(), str():
            return lit(datetime.fromisoformat(value).isoformat()).cast(field.dataType)
    raise ValueError(
        f"{value!r} is no value of the ordinal {field.name} ({field.dataType.simpleString()})"
    )


def to_struct(text: Column, key_schema: StructType) -> Column:
    """Parse a column of serialized tuples into typed structs, or null where the text does not match the key schema."""

    def build_struct(
        elements: Column, cast_element: Callable[[Column, DataType], Column]
    ) -> Column:
        values = [
            cast_element(get(elements, i), field.dataType)
            for i, field in enumerate(key_schema)
        ]
        matches_schema = reduce(
            and_,
            [value.isNotNull() for value in values],
            size(elements) == len(key_schema),
        )
        return when(
            matches_schema,
            struct(
                *[value.alias(field.name) for value, field in zip(values, key_schema)]
            ),
        )

    if all(isinstance(field.dataType, IntegralType) for field in key_schema):
        return J.bind_once(
            parse_integers(text),
            lambda parsed: build_struct(
                parsed, lambda value, data_type: value.try_cast(data_type)
            ),
        )
    return J.bind_once(
        J.native_array_elements(text),
        lambda parsed: build_struct(parsed, _cast_element),
    )


def _cast_element(element: Column, data_type: DataType) -> Column:
    match data_type:
        case BooleanType():
            return J.boolean_value(element)
        case IntegralType():
            return J.integer_digits(element).try_cast(data_type)
        case NumericType():
            return when(J.is_number(element), J.to_json_text(element)).try_cast(
                data_type
            )
        case TimestampType():
            return concat(J.string_value(element), lit("Z")).try_cast(data_type)
    return J.string_value(element).try_cast(data_type)


def parse_integers(text: Column) -> Column:
    """A nonempty JSON array of 64-bit integers as ``array<bigint>``, else null."""
    parsed = _null_if_incomplete(
        transform(J.native_array_elements(text), J.integer_value)
    )
    return coalesce(_parse_integers_fast(text), parsed)


def parse_strings(text: Column) -> Column:
    """Parse a non-empty JSON array of strings as ``array<string>``. Return null for any other input."""
    return _null_if_incomplete(transform(J.native_array_elements(text), J.string_value))


def lead(text: Column) -> Column:
    """Return the first element of a JSON array if it is a 64-bit integer, otherwise null."""
    return coalesce(
        get(_parse_integers_fast(text), 0),
        J.bind_once(get(J.native_array_elements(text), 0), J.integer_value),
    )


def sort_key(text: Column) -> Column:
    """Encode a serialized tuple as an order-preserving string, for use when the key schema is unknown.

    Tuples must be non-empty arrays of 64-bit integers or strings. Integers sort numerically and before
    strings, strings sort by code point, and a prefix sorts first. Any other input returns null.
    """
    return array_join(
        coalesce(
            transform(_parse_integers_fast(text), _encode_sortable_integer),
            _sortable_elements(text),
        ),
        "",
    )


def length(text: Column) -> Column:
    """Return the number of elements in a tuple, or null if the text is not a valid tuple for ``sort_key``."""
    return coalesce(
        array_size(_parse_integers_fast(text)), array_size(_sortable_elements(text))
    )


def _parse_integers_fast(text: Column) -> Column:
    return when(
        text.rlike(_INTEGER_TUPLE_PATTERN),
        split(J.strip_brackets(text), ",").cast("array<bigint>"),
    )


def _sortable_elements(text: Column) -> Column:
    def encode_element(element: Column) -> Column:
        # The "." terminator sorts before every hex digit, so a prefix sorts before longer strings.
        encoded_string = concat(lit("s"), F.hex(J.string_value(element)), lit("."))
        return coalesce(
            _encode_sortable_integer(J.integer_value(element)), encoded_string
        )

    return _null_if_incomplete(transform(J.native_array_elements(text), encode_element))


def _encode_sortable_integer(value: Column) -> Column:
    """Encode an integer as fixed-width hex, flipping the sign bit so that negative numbers sort first."""
    return concat(lit("i"), lpad(F.hex(value.bitwiseXOR(LONG_MIN)), 16, "0"))


def _null_if_incomplete(values: Column) -> Column:
    return J.bind_once(
        values, lambda arr: when((size(arr) > 0) & forall(arr, isnotnull), arr)
    )
