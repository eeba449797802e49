"""Convert JSON arrays to rows, columns or tuple text, and collect rows back into arrays.

An array column may hold JSON text, variants or native arrays. The operators preserve the input's other
columns and have no limit on length or depth. All except ``pack`` work row by row, without a shuffle.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_join,
    array_position,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    exists,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import StringType

from keystride.functions import json_reader
from keystride.functions import json_values as J
from keystride.functions.names import validate_alias, column, columns
from keystride.functions.numbers import ceil_div
from keystride.operators.keys import distinct_keys, non_null_keys
from keystride.plans.scan import OrderedScan

# Element reader for each type supported by ``to_columns``. A type mismatch yields null.
COLUMN_READERS: Mapping[str, Callable[[Column], Column]] = {
    "string": J.string_value,
    "bigint": J.integral_value,
    "double": J.number_value,
    "boolean": J.boolean_value,
    "json": J.to_json_text,
}
_ELEMENT = "_element"
# Flattening level by level traverses the whole array once per level. Deeper arrays are parsed in one pass instead.
_MAX_FOLD_DEPTH = 24


def invalid_rows(rows: DataFrame, array: str) -> DataFrame:
    """Return rows whose array column is malformed JSON. They produce no elements, so callers should report them."""
    return rows.filter(J.is_invalid_json(_as_json_text(rows, array)))


def normalize(rows: DataFrame, array: str) -> DataFrame:
    """Explode to one row per element, with its 0-based ``element_ord``, type, scalar values and JSON text ``v``.

    A non-array JSON value is treated as a single element. Nested values are not flattened.
    """
    element = col(_ELEMENT)
    output_cols = {
        **_element_columns(element),
        "v": coalesce(J.to_json_text(element), lit("null")),
    }
    return _elements(rows, array).withColumns(output_cols).drop(_ELEMENT)


def normalize_signed(rows: DataFrame, array: str) -> DataFrame:
    """Explode to one row per element, leniently cast to a signed 64-bit ``v``.

    ``strict_v`` equals ``v``, but is null where ``v`` defaulted to 0 for a non-numeric element.
    """
    element = col(_ELEMENT)
    cast_df = _elements(rows, array).withColumn("v", J.lenient_cast_signed(element))
    return cast_df.withColumn("strict_v", when(J.is_castable(element), col("v"))).drop(
        _ELEMENT
    )


def normalize_unsigned(rows: DataFrame, array: str) -> DataFrame:
    """Explode to one row per element, leniently cast to an unsigned 64-bit ``v``."""
    return (
        _elements(rows, array)
        .withColumn("v", J.lenient_cast_unsigned(col(_ELEMENT)))
        .drop(_ELEMENT)
    )


def flatten_nested(rows: DataFrame, array: str) -> DataFrame:
    """Flatten nested arrays to one row per leaf, with its ``leaf_ord`` (document order) and ``element_path``."""
    text = _as_json_text(rows, array)

    def build_nodes(path: Column, elements: Column) -> Column:
        return transform(
            elements,
            lambda e, i: struct(
                array_append(path, i).alias("path"), e.alias("element")
            ),
        )

    def expand_node(node: Column) -> Column:
        children = build_nodes(node["path"], J.nested_elements(node["element"]))
        return when(J.is_array(node["element"]), children).otherwise(F.array(node))

    def build_state(level_nodes: Column) -> Column:
        def add_nested_flag(nodes: Column) -> Column:
            return struct(
                nodes.alias("nodes"),
                exists(nodes, lambda n: J.is_array(n["element"])).alias("nested"),
            )

        return J.bind_once(level_nodes, add_nested_flag)

    def flatten_level(acc: Column, _: Column) -> Column:
        return when(
            acc["nested"], build_state(flatten(transform(acc["nodes"], expand_node)))
        ).otherwise(acc)

    depth = _depth_bound(text)
    initial_state = build_state(
        build_nodes(F.array().cast("array<int>"), J.native_array_elements(text))
    )
    flattened = aggregate(
        array_repeat(lit(0), depth - 1), initial_state, flatten_level
    )["nodes"]
    read_leaves = json_reader.make_arrow_udf(
        json_reader.extract_array_leaves, json_reader.LEAVES
    )
    leaves = coalesce(
        read_leaves(
            when((depth > _MAX_FOLD_DEPTH) | J.exceeds_parser_limits(text), text)
        ),
        flattened,
    )
    return (
        rows.select(
            *_other_columns(rows, array), posexplode(leaves).alias("leaf_ord", "_leaf")
        )
        .withColumns(
            {
                "element_path": col("_leaf.path"),
                **_element_columns(col("_leaf.element")),
            }
        )
        .drop("_leaf")
    )


def to_tuple_text(rows: DataFrame, array: str) -> DataFrame:
    """Serialize each array as tuple text, such as ``4,"a b",NULL``, or null if it has no elements."""
    elements = col("_elements")
    literals = transform(
        elements, lambda element: coalesce(J.to_json_text(element), lit("NULL"))
    )
    return rows.withColumn(
        "_elements", coalesce(J.value_elements(_as_json_text(rows, array)), F.array())
    ).select(
        *_other_columns(rows, array),
        size(elements).alias("element_count"),
        (size(elements) - size(array_compact(elements))).alias("null_count"),
        when(size(elements) > 0, array_join(literals, ",")).alias("tuple_text"),
    )


def invalid_pair_rows(rows: DataFrame, keys_col: str, values_col: str) -> DataFrame:
    """Return rows to quarantine from key-value pairing, with a ``reason`` of 'invalid_json' or 'backtick_in_key'."""
    keys_json = _as_json_text(rows, keys_col)
    values_json = _as_json_text(rows, values_col)
    is_invalid = J.is_invalid_json(keys_json) | J.is_invalid_json(values_json)
    has_backtick = keys_json.rlike(r"`|\\u0060") & _has_backtick(
        J.array_elements(keys_json)
    )
    reason = when(is_invalid, "invalid_json").when(has_backtick, "backtick_in_key")
    return rows.withColumn("reason", reason).filter(col("reason").isNotNull())


def to_pairs(rows: DataFrame, keys_col: str, values_col: str) -> DataFrame:
    """Zip the key and value arrays by position and explode to one row per pair.

    ``key_name`` is a string key's content or an integer key's digits, and null for any other key.
    The longer array is truncated to the length of the shorter one.
    """
    pairs = posexplode(arrays_zip("_keys", "_values")).alias("element_ord", "_pair")
    key = col("_pair._keys")
    value = col("_pair._values")
    key_name = coalesce(J.string_value(key), J.integer_digits(key))
    return (
        _align_keys_and_values(rows, keys_col, values_col)
        .select(*_other_columns(rows, keys_col, values_col), pairs)
        .withColumns(
            {
                "key_name": key_name,
                **_element_columns(value),
                "v": J.to_json_text(value),
            }
        )
        .drop("_pair")
    )


def to_columns(
    rows: DataFrame, keys_col: str, values_col: str, column_types: Mapping[str, str]
) -> DataFrame:
    """Pair keys with values by position and extract one typed column per requested name.

    ``column_types`` maps names to types in ``COLUMN_READERS``. The first exact key match is used.
    """
    output_cols = []
    for name, data_type in column_types.items():
        if data_type not in COLUMN_READERS:
            raise ValueError(
                f"{name} cannot be read as {data_type}; choose from {sorted(COLUMN_READERS)}"
            )
        index = array_position(col("_names"), validate_alias(name)).cast("int") - 1
        output_cols.append(COLUMN_READERS[data_type](get("_values", index)).alias(name))
    aligned = _align_keys_and_values(rows, keys_col, values_col).withColumn(
        "_names", transform("_keys", J.string_value)
    )
    return aligned.select(*_other_columns(rows, keys_col, values_col), *output_cols)


def pack(
    rows: DataFrame, group_by: Sequence[str], value_col: str, piece_length: int = 65536
) -> DataFrame:
    """Collect each group's distinct values, ascending, into ``elements`` arrays of at most ``piece_length``.

    Values are numbered by a distributed scan, so tasks collect individual pieces rather than whole groups.
    """
    ordinals = [*group_by, value_col]
    scan = OrderedScan(non_null_keys(rows, ordinals), [value_col], group_by)
    numbered = scan.number(distinct_keys(rows, ordinals), "_number")
    piece_num = ceil_div(col("_number"), piece_length).cast("int").alias("piece_num")
    grouped = numbered.groupBy(*columns(group_by), piece_num)
    return grouped.agg(sort_array(collect_list(column(value_col))).alias("elements"))


def _depth_bound(text: Column) -> Column:
    """Return an upper bound on array nesting depth: the opening bracket count if small, else the exact depth."""
    count = regexp_count(text, lit(r"\["))
    brackets = split(regexp_replace(text, rf'{json_reader.STRING}|[^\[\]"]++', ""), "")

    def update_depth(acc: Column, bracket: Column) -> Column:
        current_depth = acc[0] + when(bracket == "[", 1).otherwise(-1)
        return F.array(current_depth, greatest(current_depth, acc[1]))

    return when(count <= _MAX_FOLD_DEPTH, count).otherwise(
        aggregate(brackets, lit([0, 0]), update_depth)[1]
    )


def _as_json_text(rows: DataFrame, array: str) -> Column:
    return (
        column(array)
        if isinstance(rows.schema[array].dataType, StringType)
        else to_json(column(array))
    )


def _other_columns(rows: DataFrame, *excluded: str) -> list[Column]:
    return columns(name for name in rows.columns if name not in excluded)


def _elements(rows: DataFrame, array: str) -> DataFrame:
    elements = posexplode(J.value_elements(_as_json_text(rows, array))).alias(
        "element_ord", _ELEMENT
    )
    return rows.select(*_other_columns(rows, array), elements)


def _element_columns(element: Column) -> dict[str, Column]:
    return {
        "json_type": J.json_type(element),
        "text_value": J.text_value(element),
        "number_value": J.number_value(element),
    }


def _has_backtick(keys: Column) -> Column:
    return exists(
        keys, lambda key: coalesce(J.string_value(key).contains("`"), lit(False))
    )


def _align_keys_and_values(
    rows: DataFrame, keys_col: str, values_col: str
) -> DataFrame:
    """Return rows valid for pairing, with parsed ``_keys`` and ``_values`` arrays truncated to equal length."""
    parsed = struct(
        J.array_elements(_as_json_text(rows, keys_col)).alias("_keys"),
        J.array_elements(_as_json_text(rows, values_col)).alias("_values"),
    )
    # Use a generator so the arrays are parsed once; a projection would be re-evaluated in the filter.
    parsed_df = rows.filter(column(keys_col).isNotNull()).select(
        "*", inline(F.array(parsed))
    )
    length = least(size("_keys"), size("_values"))
    valid_df = parsed_df.filter(
        col("_values").isNotNull() & ~_has_backtick(col("_keys"))
    )
    return valid_df.withColumns(
        {"_keys": F.slice("_keys", 1, length), "_values": F.slice("_values", 1, length)}
    )
