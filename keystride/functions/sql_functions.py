"""Spark SQL functions for accessing the elements of JSON arrays.

Spark inlines these SQL functions into the caller's query plan. They mirror the Column expressions
in ``json_values``, and the tests verify that both implementations return the same results.
"""

from pyspark.sql import SparkSession

from keystride.functions import json_reader
from keystride.functions import json_values as J
from keystride.functions.numbers import LONG_MIN

_NUMERIC_TEXT_SQL = "substring_index(e, '|', 1)"
_IS_NUMBER_SQL = "endswith(e, '|') AND NOT startswith(e, '|')"
_JSON_TYPE_SQL = f"""CASE WHEN e IS NULL THEN 'null' WHEN startswith(e, '|') THEN 'string' WHEN {_IS_NUMBER_SQL} THEN 'number'
    WHEN e IN ('true', 'false') THEN 'boolean' WHEN startswith(e, '[') THEN 'array' ELSE 'object' END"""
_JSON_TEXT_SQL = f"""CASE WHEN e IS NULL THEN 'null' WHEN startswith(e, '|') THEN btrim(to_json(array(substr(e, 2))), '[]')
    WHEN {_IS_NUMBER_SQL} THEN {_NUMERIC_TEXT_SQL} ELSE regexp_replace(e, r'{J.TAGGED_SCALAR_PATTERN}', '$1$2$3') END"""
_LENIENT_NUMERIC_TEXT_SQL = rf"""CASE WHEN {_IS_NUMBER_SQL} THEN {_NUMERIC_TEXT_SQL} WHEN e = 'true' THEN '1'
    WHEN e RLIKE r'{J.LEADING_INTEGER_PATTERN}' THEN regexp_extract(e, r'{J.LEADING_INTEGER_PATTERN}') ELSE '0' END"""
_ROUND_TO_INTEGER_SQL = f"""transform(array({_LENIENT_NUMERIC_TEXT_SQL}), s -> CASE WHEN abs(double(s)) < 0.25 THEN 0
    WHEN abs(double(s)) < 1e30 THEN CAST(s AS decimal(38, 0)) END)[0]"""
_CAST_SIGNED_SQL = "try_cast(n AS bigint)"
_CAST_UNSIGNED_SQL = f"CAST(CASE WHEN n >= {LONG_MIN} AND n < {2**64} THEN pmod(n, {2**64}) END AS decimal(20, 0))"

_HELPER_FUNCTIONS = {
    "keystride_as_array(doc string) RETURNS string": r"if(doc RLIKE r'\A\s*\[', doc, concat('[', doc, ']'))",
    "keystride_parse(doc string) RETURNS array<string>": f"""transform(
        array(from_json(
            concat('[', regexp_replace(doc, r'{J.SCALAR_PATTERN}', '"$2|$1"'), ',["end"]]'), 'array<array<string>>',
            map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'))),
        pair -> if(size(pair) = 2 AND get(get(pair, 1), 0) = 'end', get(pair, 0), NULL))[0]""",
    "keystride_read(doc string) RETURNS array<string>": f"""coalesce(
        keystride_read_any(if(
            octet_length(doc) >= {J.MAX_SAFE_JSON_BYTES}
                AND keystride_parse(if(octet_length(doc) >= {J.MAX_SAFE_JSON_BYTES}, doc, NULL)) IS NULL, doc, NULL)),
        keystride_parse(doc))""",
    "keystride_elements(doc string) RETURNS array<string>": r"""transform(
        array(keystride_read(keystride_as_array(doc))),
        found -> if(size(found) = 1 OR doc RLIKE r'\A\s*\[', found, NULL))[0]""",
}
_ELEMENT_FIELDS = {
    "raw_elements": {"json_type string": _JSON_TYPE_SQL, "v string": _JSON_TEXT_SQL},
    "signed_elements": {"v bigint": _CAST_SIGNED_SQL},
    "unsigned_elements": {"v decimal(20,0)": _CAST_UNSIGNED_SQL},
    "cast_elements": {
        "json_type string": _JSON_TYPE_SQL,
        "signed bigint": _CAST_SIGNED_SQL,
        "unsigned decimal(20,0)": _CAST_UNSIGNED_SQL,
    },
}


def create_array_functions(spark: SparkSession) -> list[str]:
    """Register temporary functions that parse JSON text into struct arrays for ``inline``, and return their names.

    Every function returns ``element_ord``. ``raw_elements`` adds ``json_type`` and ``v``, the element's JSON text;
    ``signed_elements`` and ``unsigned_elements`` add ``v``, its lenient cast; ``cast_elements`` adds
    ``json_type``, ``signed`` and ``unsigned``. As in ``keystride.operators.arrays``, a non-array value is
    treated as a single element, and null or invalid input returns null::

        SELECT id, inline(elements) FROM (SELECT id, signed_elements(doc) AS elements FROM lists)
    """
    fallback_udf = json_reader.make_arrow_udf(
        json_reader.array_elements, "array<string>"
    )
    spark.udf.register("keystride_read_any", fallback_udf)
    definitions = dict(_HELPER_FUNCTIONS)
    for name, fields in _ELEMENT_FIELDS.items():
        struct_args = ", ".join(
            f"'{field.split()[0]}', {expr}" for field, expr in fields.items()
        )
        row_sql = f"named_struct('element_ord', i, {struct_args})"
        if name != "raw_elements":
            row_sql = f"transform(array({_ROUND_TO_INTEGER_SQL}), n -> {row_sql})[0]"
        signature = f"{name}(doc string) RETURNS array<struct<element_ord int, {', '.join(fields)}>>"
        definitions[signature] = (
            f"transform(keystride_elements(doc), (e, i) -> {row_sql})"
        )
    for signature, body in definitions.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")
    return list(_ELEMENT_FIELDS)
