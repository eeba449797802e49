from datetime import UTC, date, datetime
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql.functions import array, col, concat, count_if, lit, struct
from pyspark.sql.types import StructType

from keystride.functions import tuple_text, tuples
from keystride.functions.names import columns
from keystride.functions.numbers import LONG_MAX, LONG_MIN
from keystride.functions.tuples import SortKey
from keystride.sources.tables import read_table
from tests.awkward_tables import INVALID_TUPLES, EDGE_CASE_STRINGS
from tests.support import assert_rows_equal, create_df, get_query_plan, collect_rows


def three_valued_greater(left, right, or_equal):
    for a, b in zip(left, right):
        if a is None or b is None:
            return None
        if a != b:
            return a > b
    return or_equal


def test_tuple_comparisons_follow_sql_null_semantics(spark):
    pairs = list(product(product([None, 1, 2], repeat=3), repeat=2))
    df = create_df(
        spark,
        [left + right for left, right in pairs],
        "a int, b int, c int, x int, y int, z int",
    )
    comparisons = [tuples.tuple_gt, tuples.tuple_ge, tuples.tuple_lt, tuples.tuple_le]
    result_df = df.select(
        "*", *[compare(columns("abc"), columns("xyz")) for compare in comparisons]
    )
    expected = [
        (
            *left,
            *right,
            *[
                three_valued_greater(left, right, or_equal)
                for or_equal in (False, True)
            ],
            *[
                three_valued_greater(right, left, or_equal)
                for or_equal in (False, True)
            ],
        )
        for left, right in pairs
    ]
    assert_rows_equal(result_df, expected)


def test_tuple_comparison_accepts_literals_and_columns_on_either_side(spark):
    df = create_df(spark, [("a", 1), ("b", 0)], "word string, n int")
    assert_rows_equal(
        df.filter(tuples.tuple_gt(["b", col("n")], [col("word"), 0])), [("a", 1)]
    )


@pytest.mark.parametrize(("left", "right"), [([1, 2], [1]), ([], [])])
def test_rejects_empty_or_unequal_length_tuples(spark, left, right):
    with pytest.raises(ValueError, match="lengths"):
        tuples.tuple_gt(left, right)


@pytest.mark.parametrize(
    ("start", "end", "kept"),
    [(None, None, [0, 1, 2]), ([0], None, [1, 2]), (None, [1], [0, 1])],
)
def test_key_range_bounds_are_optional(spark, start, end, kept):
    assert_rows_equal(
        spark.range(3).filter(tuples.in_key_range(["id"], start, end)), zip(kept)
    )


def test_key_range_predicate_is_pushed_down_to_parquet(spark, sample_dir):
    items_df = read_table(spark, sample_dir, "work_items").filter(
        tuples.in_key_range(["ordinal1", "ordinal2"], (5, 6))
    )
    assert (
        "Or(GreaterThan(ordinal1,5),And(EqualTo(ordinal1,5),GreaterThan(ordinal2,6)))"
        in get_query_plan(items_df)
    )


@pytest.mark.parametrize(
    ("flags", "default", "descending"),
    [
        ([1, 0, None], "DESC", [1, 0, 1, 1]),
        ([1, 0, None], None, [1, 0, 0, 0]),
        (None, "asc", [0, 0, 0, 0]),
    ],
)
def test_missing_direction_flags_use_default(flags, default, descending):
    expected = [SortKey(name, bool(flag)) for name, flag in zip("abcd", descending)]
    assert tuples.build_sort_keys("abcd", flags, default) == expected


def test_rejects_invalid_default_sort_direction():
    with pytest.raises(ValueError, match="direction"):
        tuples.build_sort_keys(["a"], default="down")


def test_tuple_serialization_round_trips_all_key_types(spark):
    schema = """
        n long, s string, t timestamp, local timestamp_ntz, d date, m decimal(30,10), x double, f float, b boolean"""
    dst_overlap_ts = datetime(2025, 11, 2, 5, 0, 0, 1, tzinfo=UTC)
    other_values = (
        dst_overlap_ts,
        datetime(2025, 3, 9, 2, 30),
        date(1969, 1, 2),
        Decimal("12345678901234567890.0000000001"),
    )
    df = create_df(
        spark,
        [
            (LONG_MIN, text, *other_values, 0.1, 0.1, False)
            for text in EDGE_CASE_STRINGS
        ],
        schema,
    )
    key = tuples.key_tuple(df.columns)
    serialized_df = df.withColumn("text", tuple_text.to_text(key, df.schema))
    assert serialized_df.filter(
        tuple_text.to_struct(col("text"), df.schema) == key
    ).count() == len(EDGE_CASE_STRINGS)

    serialized_keys = [
        text for (text,) in collect_rows(serialized_df.select("text"))
    ] + [tuple_text.serialize(row) for row in collect_rows(df)]
    match_conditions = [
        struct(*tuple_text.to_literals(text, df.schema)).cast(df.schema) == key
        for text in serialized_keys
    ]
    assert_rows_equal(
        df.agg(array(*map(count_if, match_conditions))), [([1] * len(serialized_keys),)]
    )


@pytest.mark.parametrize(
    "text",
    [
        "[1]",
        "[1, 2, 3]",
        "[1, null]",
        '[1, "2"]',
        "[1, 2.0]",
        "[1, true]",
        "5",
        "[1, 2",
    ],
)
def test_rejects_serialized_tuple_that_does_not_match_key_schema(spark, text):
    key_schema = spark.range(1).select("id", col("id").alias("other")).schema
    with pytest.raises(ValueError):
        tuple_text.to_literals(text, key_schema)
    assert_rows_equal(
        spark.range(1).select(tuple_text.to_struct(lit(text), key_schema)), [(None,)]
    )


def test_sort_key_orders_mixed_type_tuples(spark):
    values = [
        LONG_MIN,
        -1,
        0,
        9,
        10,
        LONG_MAX,
        "",
        "\0",
        "10",
        "9",
        "a",
        "ab",
        "ｆ",
        "🎁",
    ]
    expected = sorted(
        [*product(values), *product(values, repeat=2)],
        key=lambda key: [(isinstance(v, str), v) for v in key],
    )
    serialized_keys = [tuple_text.serialize(key) for key in expected]
    df = create_df(
        spark, zip([*INVALID_TUPLES, *reversed(serialized_keys)]), "text string"
    )
    keyed_df = df.withColumn("key", tuple_text.sort_key(col("text"))).dropna()
    assert [
        text for text, _ in collect_rows(keyed_df.orderBy("key"))
    ] == serialized_keys


def test_integer_tuple_fast_path_matches_json_parser(spark):
    # These literals are synthetic test data; some are intentionally invalid JSON.
    literals = [
        "0",
        "-0",
        "7",
        "-7",
        "07",
        "+7",
        "7.0",
        "7e0",
        "",
        "-",
        "9" * 18,
        "9" * 19,
        str(LONG_MIN),
        "٣",
    ]
    serialized_keys = [f"[{literal}]" for literal in literals]
    serialized_keys += [
        f"[{first}{separator}{second}]"
        for first, separator, second in product(literals, [",", ", ", " "], literals)
    ]
    df = create_df(spark, zip(serialized_keys), "text string")
    key_schema = StructType.fromDDL("a long, b int")

    def apply_parsers(text_col):
        parsers = [
            tuple_text.lead,
            tuple_text.parse_integers,
            tuple_text.length,
            tuple_text.sort_key,
        ]
        return df.select(
            "text",
            tuple_text.to_struct(text_col, key_schema),
            *[parse(text_col) for parse in parsers],
        )

    # A leading space leaves the JSON value unchanged but bypasses the fast path, forcing the JSON parser.
    assert_rows_equal(
        apply_parsers(col("text")),
        collect_rows(apply_parsers(concat(lit(" "), "text"))),
    )
