"""Lossless access to the elements of JSON arrays.

Neither of Spark's JSON parsers is sufficient on its own. ``parse_json`` accepts trailing garbage, rejects
duplicate object keys and cannot distinguish ``1`` from ``1.0``; ``from_json`` to ``array<string>`` cannot
distinguish ``1`` from ``"1"``. Every string and number is therefore tagged with a pipe character (a prefix
for strings, a suffix for numbers) before ``from_json`` parses the text:

    [1.50, "1", true, null, [2]]   yields the elements   1.50|   |1   true   NULL   ["2|"]

``array_elements`` and ``value_elements`` produce these tagged elements; the other functions consume them.
Spark's parser rejects valid JSON that is nested 1000 levels deep or has a very large key or string, so long
text that it rejects falls back to ``json_reader``. No other text uses the fallback.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    concat,
    from_json,
    get,
    length,
    lit,
    nullif,
    octet_length,
    pmod,
    regexp_extract,
    regexp_replace,
    rtrim,
    size,
    substr,
    substring_index,
    to_json,
    transform,
    when,
)

from keystride.functions import json_reader
from keystride.functions.json_reader import NUMBER, STRING
from keystride.functions.numbers import LONG_MIN, whole

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
# A number followed by a colon is left untagged, so that it remains invalid as an object key.
SCALAR_PATTERN = rf'(?s)"({_STRING_BODY})"?|({NUMBER})(?!\s*:)'
TAGGED_SCALAR_PATTERN = rf'(?s)(")\|({_STRING_BODY}")|"([^"|]++)\|"'
_WHITESPACE = r"[ \t\r\n]*+"
_VALID_SCALAR = rf"(?>{NUMBER}|{STRING}|true|false|null){_WHITESPACE}"
_VALID_FLAT_ARRAY = (
    rf"\A\[{_WHITESPACE}(?:{_VALID_SCALAR}(?:,{_WHITESPACE}{_VALID_SCALAR})*+)?+\]\z"
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_UINT64_MODULUS = 2**64
LEADING_INTEGER_PATTERN = r"\A\| *([+-]?[0-9]+)"
# Text shorter than this cannot hit any of Spark's parser limits.
MAX_SAFE_JSON_BYTES = 1900
# An array of scalars can only hit the string length limit, which is twice this value.
_MAX_SAFE_FLAT_JSON_BYTES = 10_000_000


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once regardless of how often ``func`` references it."""
    return transform(array(value), lambda bound: func(bound))[0]


def array_elements(text: Column) -> Column:
    """Parse a JSON array into tagged elements. Return null for null input, invalid JSON and non-array values."""
    return coalesce(
        _parse_with_fallback_udf(when(exceeds_parser_limits(text), text)),
        native_array_elements(text),
    )


def native_array_elements(text: Column) -> Column:
    """Like ``array_elements``, but subject to Spark's parser limits, which key tuples and name lists never reach."""
    tagged = regexp_replace(text, SCALAR_PATTERN, '"$2|$1"')
    # The parser stops at the end of the first value. It reaches the sentinel only if that value
    # spans the entire input, and tagged text cannot collide with the untagged sentinel.
    parsed = from_json(
        concat(lit("["), tagged, lit(',["end"]]')),
        "array<array<string>>",
        _STRICT_JSON_OPTIONS,
    )
    validated = bind_once(
        parsed,
        lambda pair: when(
            (size(pair) == 2) & (get(get(pair, 1), 0) == "end"), get(pair, 0)
        ),
    )
    return when(_starts_with_bracket(text), validated)


def value_elements(text: Column) -> Column:
    """Like ``array_elements``, but treat a non-array JSON value as a single-element array."""
    is_array_text = _starts_with_bracket(text)
    wrapped = concat(lit("["), text, lit("]"))
    parsed = array_elements(when(is_array_text, text).otherwise(wrapped))
    return bind_once(
        parsed, lambda elements: when((size(elements) == 1) | is_array_text, elements)
    )


def exceeds_parser_limits(text: Column) -> Column:
    """Return whether the text is long enough to hit Spark's parser limits and fails to parse as an array."""
    num_bytes = octet_length(text)
    may_be_nested = text.contains("{") | (substring_index(text, "[", 2) != text)
    is_long = (num_bytes >= MAX_SAFE_JSON_BYTES) & (
        may_be_nested | (num_bytes >= _MAX_SAFE_FLAT_JSON_BYTES)
    )
    return when(is_long, native_array_elements(text).isNull()).otherwise(False)


def _parse_with_fallback_udf(text: Column) -> Column:
    return json_reader.make_arrow_udf(json_reader.array_elements, "array<string>")(text)


def nested_elements(element: Column) -> Column:
    """Return the elements of a nested array."""
    return from_json(element, "array<string>")


def is_invalid_json(text: Column) -> Column:
    """Return whether the text is non-null and invalid JSON. Valid scalar arrays are matched by regex to skip parsing."""
    return (
        text.isNotNull()
        & ~text.rlike(_VALID_FLAT_ARRAY)
        & value_elements(text).isNull()
    )


def _starts_with_bracket(text: Column) -> Column:
    return text.rlike(r"\A\s*\[")


def is_string(element: Column) -> Column:
    """Return whether an element is a JSON string, or null for JSON null."""
    return element.startswith("|")


def is_number(element: Column) -> Column:
    """Return whether an element is a JSON number, or null for JSON null."""
    return element.endswith("|") & ~is_string(element)


def is_boolean(element: Column) -> Column:
    """Return whether an element is a JSON boolean, or null for JSON null."""
    return element.isin("true", "false")


def is_array(element: Column) -> Column:
    """Return whether an element is a JSON array, or null for JSON null."""
    return element.startswith("[")


def json_type(element: Column) -> Column:
    """Return an element's JSON type: 'null', 'string', 'number', 'boolean', 'array' or 'object'."""
    return (
        when(element.isNull(), "null")
        .when(is_string(element), "string")
        .when(is_number(element), "number")
        .when(is_boolean(element), "boolean")
        .when(is_array(element), "array")
        .otherwise("object")
    )


def to_json_text(element: Column) -> Column:
    """Serialize an element to JSON, preserving the original number formatting. Return null for JSON null."""
    return (
        when(is_string(element), strip_brackets(to_json(array(string_value(element)))))
        .when(is_number(element), _spelling(element))
        .otherwise(regexp_replace(element, TAGGED_SCALAR_PATTERN, "$1$2$3"))
    )


def strip_brackets(array_text: Column) -> Column:
    """Strip the enclosing brackets from a JSON array of scalars."""
    return btrim(array_text, lit("[]"))


def string_value(element: Column) -> Column:
    """Return the unescaped content of a string element, or null for other types."""
    return when(is_string(element), substr(element, lit(2)))


def text_value(element: Column) -> Column:
    """Return a string's unescaped content, 'true' or 'false' for a boolean, or null for other types."""
    return when(is_boolean(element), element).otherwise(string_value(element))


def boolean_value(element: Column) -> Column:
    """Return the value of a boolean element, or null for other types."""
    return when(is_boolean(element), element == "true")


def number_value(element: Column) -> Column:
    """Return a numeric element as the nearest double, or null for other types."""
    return when(is_number(element), _spelling(element).cast("double"))


def integer_digits(element: Column) -> Column:
    """Return the text of an integer literal (no fraction or exponent), or null for any other element."""
    return when(element.rlike(r"\A-?[0-9]+\|"), _spelling(element))


def integer_value(element: Column) -> Column:
    """Return an integer literal (no fraction or exponent) as a long if it fits in 64 bits, otherwise null."""
    return integer_digits(element).try_cast("long")


def integral_value(element: Column) -> Column:
    """Return an integral number in any notation (8, 8.0, 0.8e1) as a long if it fits in 64 bits, otherwise null."""
    numeric_text = _spelling(element)
    digits = regexp_replace(numeric_text, r"[eE].*|[-.]", "")
    significant_digits = rtrim(digits, lit("0"))
    exponent = coalesce(
        nullif(regexp_extract(numeric_text, r"[eE](.*)", 1), lit("")).cast("double"),
        lit(0),
    )
    scale = length(regexp_extract(numeric_text, r"\.([0-9]+)", 1)) - (
        length(digits) - length(significant_digits)
    )
    is_integral = (significant_digits == "") | (scale <= exponent)
    return when(
        is_number(element) & is_integral,
        _round_to_integer(numeric_text).try_cast("long"),
    )


def is_castable(element: Column) -> Column:
    """Return whether the lenient casts can extract a number from an element."""
    return _lenient_numeric_text(element).isNotNull()


def lenient_cast_signed(element: Column) -> Column:
    """Cast any element to a signed 64-bit integer, returning null only on overflow.

    Numbers are rounded to the nearest integer, with ties away from zero. Booleans become 1 or 0,
    strings are parsed for a leading integer, and everything else becomes 0.
    """
    return _lenient_cast_integral(element).try_cast("long")


def lenient_cast_unsigned(element: Column) -> Column:
    """Like ``lenient_cast_signed``, but unsigned: negative 64-bit values wrap around, as in two's complement."""
    value = _lenient_cast_integral(element)
    modulus = whole(_UINT64_MODULUS)
    return when((value >= LONG_MIN) & (value < modulus), pmod(value, modulus)).cast(
        "decimal(20,0)"
    )


def _spelling(element: Column) -> Column:
    return substring_index(element, "|", 1)


def _lenient_numeric_text(element: Column) -> Column:
    return (
        when(is_number(element), _spelling(element))
        .when(element == "true", "1")
        .when(element == "false", "0")
        .otherwise(nullif(regexp_extract(element, LEADING_INTEGER_PATTERN, 1), lit("")))
    )


def _lenient_cast_integral(element: Column) -> Column:
    return _round_to_integer(coalesce(_lenient_numeric_text(element), lit("0")))


def _round_to_integer(numeric_text: Column) -> Column:
    """Round exactly via a decimal cast. The magnitude is checked first because 1e-999999999 would stall the cast."""
    magnitude = F.abs(numeric_text.cast("double"))
    return (
        when(numeric_text.rlike(r"\A-?[0-9]{1,18}\z"), numeric_text.cast("long"))
        .when(magnitude < 0.25, 0)
        .when(magnitude < 1e30, numeric_text.cast("decimal(38,0)"))
    )
