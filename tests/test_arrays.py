"""Test the array operators against Python's JSON parser. The documents, including malformed ones, are synthetic."""

import json
import re
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    expr,
    inline,
    lit,
    repeat,
)

from keystride.functions import json_reader
from keystride.functions.json_values import native_array_elements
from keystride.functions.numbers import LONG_MAX, LONG_MIN
from keystride.functions.sql_functions import create_array_functions
from keystride.operators import arrays
from keystride.queries import arrays as array_jobs
from keystride.queries import streams
from keystride.sources.tables import read_table, get_table_path
from tests.support import assert_rows_equal, create_df, get_query_plan, collect_rows

NUMBERS = "0 -0 7 -20 2.5 -2.5 0.49999999999999999999 8.0 0.8e1 80E-1 2e3 1e-400 1e400 0e99 9007199254740992.5".split()
NUMBERS += [
    str(value)
    for value in (
        LONG_MIN - 1,
        LONG_MIN,
        LONG_MAX,
        LONG_MAX + 1,
        2**64 - 1,
        2**64,
        10**45 + 1,
    )
]
STRINGS = ["", "cat", "null", "true", "1", " +12 x", "\t3", "-8.9", "٣"]
STRINGS += ["|", "1|", '"1|"', "[1]", "a\\", "$1", "📦\n", "end"]
SCALARS = [*NUMBERS, *map(json.dumps, STRINGS), "true", "false", "null"]
# Synthetic inputs that are not valid JSON.
MALFORMED_JSON = [
    "",
    " ",
    "[1, 2",
    "[1,]",
    "[1] x",
    "[1]]",
    "1,2",
    "1],[2",
    '[1],["end"]]',
    '"abc',
    '["a\\1]',
    "[01]",
    "[1.]",
]
MALFORMED_JSON += [
    "[+1]",
    "{1:2}",
    "['a']",
    "[NaN]",
    "[True]",
    '["a\tb"]',
    "[1 2]",
    "nul",
    "[1]//",
]
DEEPLY_NESTED_JSON = "[7," + "[" * 5000 + "8" + "]" * 5000 + ',"z"]'
LONG_KEY_JSON = '[7,{"' + "k" * 60_000 + '":8},"z"]'
TYPE_NAMES = {
    type(None): "null",
    bool: "boolean",
    int: "number",
    Decimal: "number",
    str: "string",
    list: "array",
    tuple: "object",
}


def parse_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    return json.loads(
        text,
        parse_float=Decimal,
        parse_constant=reject_constant,
        object_pairs_hook=tuple,
    )


def parse_elements(text, wrap_scalars=True):
    try:
        value = parse_json(text)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, list) else [value] if wrap_scalars else None


def describe_value(value):
    json_type = TYPE_NAMES[type(value)]
    text = {"string": value, "boolean": str(value).lower()}.get(json_type)
    return json_type, text, float(value) if json_type == "number" else None


def coerce_to_int(value):
    if isinstance(value, str):
        prefix_match = re.match(r" *([+-]?[0-9]+)", value)
        return prefix_match and int(prefix_match[1])
    return (
        int(Decimal(value).to_integral_value(ROUND_HALF_UP))
        if isinstance(value, int | Decimal)
        else None
    )


def generate_documents() -> list:
    rng = Random(3)

    def generate_json(depth):
        sample = rng.random() * (depth + 1)
        if sample > 1:
            return rng.choice(SCALARS)
        children = [generate_json(depth + 1) for _ in range(rng.randrange(5))]
        return (
            "[" + " ,\n".join(children) + "]"
            if sample < 0.8
            else "{" + ",".join(f'"k": {child}' for child in children) + "}"
        )

    def mutate(text):
        pos = rng.randrange(len(text))
        return (
            text[:pos]
            + rng.choice(['"', "", ",", "]", "\\", "1", ":"])
            + text[pos + 1 :]
        )

    valid_docs = [generate_json(0) for _ in range(200)]
    mutated_docs = [mutate(text) for text in valid_docs if "\\ud" not in text]
    return [
        None,
        "[" * 40 + "1" + "]" * 40,
        *SCALARS,
        *MALFORMED_JSON,
        *valid_docs,
        *mutated_docs,
    ]


DOCUMENTS = list(enumerate(generate_documents()))
ELEMENTS = [
    (key, pos, value)
    for key, text in DOCUMENTS
    for pos, value in enumerate(parse_elements(text) or ())
]


@pytest.fixture
def documents(spark):
    return create_df(spark, DOCUMENTS, "id int, doc string")


def assert_normalized(actual_df, documents):
    expected = {
        (key, pos): (*describe_value(v), v)
        for key, text in documents
        for pos, v in enumerate(parse_elements(text) or ())
    }
    rows = collect_rows(actual_df)
    assert {
        row[:2]: (*row[2:-1], parse_json(row[-1])) for row in rows
    } == expected and len(rows) == len(expected)


def assert_tuple_texts(actual_df, documents):
    expected = {}
    for key, text in documents:
        values = parse_elements(text) or []
        expected[key] = (len(values), values.count(None), values or None)

    def parse_tuple_text(text):
        return text and parse_json(
            "["
            + re.sub(r'("(?:[^"\\]|\\.)*")|NULL', lambda m: m[1] or "null", text)
            + "]"
        )

    assert {
        key: (count, nulls, parse_tuple_text(text))
        for key, count, nulls, text in collect_rows(actual_df)
    } == expected


def test_normalize_is_lossless(documents):
    assert_normalized(arrays.normalize(documents, "doc"), DOCUMENTS)


def test_invalid_rows_returns_only_malformed_documents(documents):
    malformed = [
        (key, text)
        for key, text in DOCUMENTS
        if text is not None and parse_elements(text) is None
    ]
    assert len(malformed) > len(MALFORMED_JSON)
    assert_rows_equal(arrays.invalid_rows(documents, "doc"), malformed)


def test_signed_casts(documents):
    def cast(value):
        number = coerce_to_int(value)
        return (
            (0, None)
            if number is None
            else (number, number) if LONG_MIN <= number <= LONG_MAX else (None, None)
        )

    assert_rows_equal(
        arrays.normalize_signed(documents, "doc"),
        [(key, pos, *cast(value)) for key, pos, value in ELEMENTS],
    )


def test_unsigned_casts(documents):
    def cast(value):
        number = coerce_to_int(value) or 0
        return number % 2**64 if LONG_MIN <= number < 2**64 else None

    assert_rows_equal(
        arrays.normalize_unsigned(documents, "doc"),
        [(key, pos, cast(value)) for key, pos, value in ELEMENTS],
    )


def test_flatten_nested_handles_arbitrary_depth(documents):
    def collect_leaves(value, path):
        if not isinstance(value, list):
            return [(path, *describe_value(value))]
        return [
            leaf
            for pos, child in enumerate(value)
            for leaf in collect_leaves(child, [*path, pos])
        ]

    leaves_by_key = {
        key: collect_leaves(parse_elements(text, wrap_scalars=False) or [], [])
        for key, text in DOCUMENTS
    }
    expected = [
        (key, pos, *leaf)
        for key in leaves_by_key
        for pos, leaf in enumerate(leaves_by_key[key])
    ]
    assert_rows_equal(arrays.flatten_nested(documents, "doc"), expected)


def test_tuple_text_round_trips(spark, documents):
    assert_tuple_texts(arrays.to_tuple_text(documents, "doc"), DOCUMENTS)
    sample_df = create_df(spark, [('[4, "a b", null, "null", 2.0]',)], "doc string")
    assert_rows_equal(
        arrays.to_tuple_text(sample_df, "doc"), [(5, 1, '4,"a b",NULL,"null",2.0')]
    )


def test_bigint_column_accepts_integers_in_any_notation(spark):
    literals = [*NUMBERS, "8.00000000000000000000001", "1200e-2", "1201e-2"]
    pairs = [(text, '["n", "n"]', f"[{text}, 1]") for text in literals]
    df = create_df(spark, pairs, "text string, k string, v string")

    def to_bigint(value):
        return (
            int(value)
            if LONG_MIN <= value <= LONG_MAX and value == int(value)
            else None
        )

    assert_rows_equal(
        arrays.to_columns(df, "k", "v", {"n": "bigint"}),
        [(text, to_bigint(parse_json(text))) for text in literals],
    )
    with pytest.raises(ValueError, match="cannot be read as"):
        arrays.to_columns(df, "k", "v", {"n": "interval"})


def test_invalid_pair_rows_reports_reason(spark):
    pairs = [
        (1, '["a"]', "[1]"),
        (2, '["a", "\\u0060"]', "[1]"),
        (3, '["a"', "[1]"),
        (4, None, "[1"),
        (5, None, "[1]"),
    ]
    df = create_df(spark, pairs, "id int, k string, v string")
    reasons_df = arrays.invalid_pair_rows(df, "k", "v").select("id", "reason")
    assert_rows_equal(
        reasons_df, [(2, "backtick_in_key"), (3, "invalid_json"), (4, "invalid_json")]
    )


def test_native_arrays_and_variants_are_accepted(spark):
    native = array(lit(-1), lit(None))
    variant = F.parse_json(lit('["7x"]'))
    df = spark.range(1).select(native.alias("native"), variant.alias("variant"))
    assert_rows_equal(
        arrays.normalize_signed(df.select("native"), "native"),
        [(0, -1, -1), (1, 0, None)],
    )
    assert_rows_equal(
        arrays.normalize_signed(df.select("variant"), "variant"), [(0, 7, 7)]
    )


def test_pack_and_normalize_round_trip_across_chunks(spark):
    df = spark.range(70_000).select(
        lit(1).alias("account"), (col("id") * 3).alias("entry")
    )
    packed_df = arrays.pack(df.union(df), ["account"], "entry", piece_length=66_000)
    unpacked_df = arrays.normalize_signed(packed_df, "elements")
    is_mismatch = col("v") != ((col("piece_num") - 1) * 66_000 + col("element_ord")) * 3
    assert_rows_equal(
        unpacked_df.agg(F.count("*"), count_if(is_mismatch)), [(70_000, 0)]
    )


def test_normalize_avoids_shuffle_and_uses_python_only_as_fallback(spark, monkeypatch):
    monkeypatch.setattr(json_reader, "array_elements", lambda text: ["|python"])
    texts = {
        "short": '["spark"]',
        "long": json.dumps(["spark"] * 5000),
        "deep": DEEPLY_NESTED_JSON,
        "broken": "[1,",
    }
    df = create_df(spark, texts.items(), "name string, doc string")
    for operator in (
        arrays.normalize,
        arrays.normalize_unsigned,
        arrays.flatten_nested,
        arrays.to_tuple_text,
    ):
        assert not re.search(
            "Exchange|BatchEvalPython", get_query_plan(operator(df, "doc"))
        )
    parsers_df = arrays.normalize(df, "doc").select("name", "text_value").distinct()
    assert_rows_equal(
        parsers_df, [("short", "spark"), ("long", "spark"), ("deep", "python")]
    )


def test_json_text_jobs_match_reference_ignoring_formatting(spark, data_dir):
    inputs = collect_rows(
        read_table(spark, data_dir, "array_inputs").select(
            "array_id", "key_array", "value_array"
        )
    )
    values = [(key, text) for key, _, text in inputs]
    assert_normalized(array_jobs.array_normalize_any(spark, data_dir), values)
    assert_tuple_texts(array_jobs.array_to_tuple_text(spark, data_dir), values)

    expected = {}
    for key, names, text in inputs:
        names = parse_elements(names, wrap_scalars=False) or []
        if not any("`" in name for name in names if isinstance(name, str)):
            for pos, (name, value) in enumerate(
                zip(names, parse_elements(text, wrap_scalars=False) or ())
            ):
                expected[key, pos] = (
                    str(name) if type(name) in (str, int) else None,
                    *describe_value(value),
                    value,
                )
    pairs = collect_rows(array_jobs.array_to_columns_long(spark, data_dir))
    assert {
        row[:2]: (*row[2:-1], row[-1] and parse_json(row[-1])) for row in pairs
    } == expected
    assert all(row[-1] != "null" for row in pairs)


def test_fallback_parser_matches_spark_parser(documents):
    for text, native_elements in collect_rows(
        documents.select("doc", native_array_elements(col("doc")))
    ):
        fallback_elements = json_reader.array_elements(text or "")
        assert (fallback_elements is None) == (native_elements is None), text
        for actual, expected in zip(
            fallback_elements or [], native_elements or [], strict=True
        ):
            assert actual == expected or parse_json(actual) == parse_json(
                expected
            ), text


@pytest.fixture(scope="module")
def extreme_dir(spark, tmp_path_factory) -> str:
    input_dir = str(tmp_path_factory.mktemp("extreme"))
    rows = [
        (i, '["qty", "x", "sku"]', text)
        for i, text in enumerate(
            [DEEPLY_NESTED_JSON, LONG_KEY_JSON, DEEPLY_NESTED_JSON[:-1]]
        )
    ]
    create_df(
        spark, rows, "array_id long, key_array string, value_array string"
    ).write.parquet(get_table_path(input_dir, "array_inputs"))
    return input_dir


def test_jobs_preserve_arrays_with_deep_nesting_or_long_keys(
    spark, extreme_dir, caplog
):
    def with_valid_ids(*rows):
        return [(array_id, *row) for array_id in (0, 1) for row in rows]

    texts_df = array_jobs.array_to_tuple_text(spark, extreme_dir)
    assert_rows_equal(
        texts_df,
        [
            (0, 3, 0, DEEPLY_NESTED_JSON[1:-1]),
            (1, 3, 0, LONG_KEY_JSON[1:-1]),
            (2, 0, 0, None),
        ],
    )
    raw_df = array_jobs.array_normalize_any(spark, extreme_dir)
    assert_rows_equal(
        raw_df.select("array_id", "element_ord", "text_value"),
        with_valid_ids((0, None), (1, None), (2, "z")),
    )
    assert "1 arrays are not JSON" in caplog.text
    assert_rows_equal(
        array_jobs.array_normalize_signed(spark, extreme_dir),
        with_valid_ids((0, 7, 7), (1, 0, None), (2, 0, None)),
    )
    assert_rows_equal(
        array_jobs.array_normalize_unsigned(spark, extreme_dir),
        with_valid_ids((0, 7), (1, 0), (2, 0)),
    )
    assert array_jobs.array_to_columns_long(spark, extreme_dir).count() == 6
    assert_rows_equal(
        array_jobs.array_to_columns_wide(spark, extreme_dir),
        with_valid_ids(("z", 7, None, None)),
    )
    assert (
        array_jobs.array_profile_sql(spark, extreme_dir)
        .agg(F.sum("element_count"))
        .first()[0]
        == 6
    )
    leaves_df = array_jobs.array_flatten_nested(spark, extreme_dir).select(
        "array_id", "element_path", "json_type"
    )
    middle_leaves = [(0, [1] + [0] * 5000, "number"), (1, [1], "object")]
    assert_rows_equal(
        leaves_df, with_valid_ids(([0], "number"), ([2], "string")) + middle_leaves
    )
    streamed_df = streams.stream_array_normalize(spark, extreme_dir).select(
        "array_id", "status", "element_count"
    )
    assert_rows_equal(streamed_df, [*with_valid_ids(("ok", 3)), (2, "invalid", 0)])


@pytest.mark.parametrize(
    ("depth", "siblings"), [(1, 70_000), (23, 10), (24, 10), (900, 20_000)]
)
def test_flatten_nested_scales_linearly_with_row_size(spark, depth, siblings):
    text = (
        "[" + '["]"],' * siblings + "[" * depth + '{"a":[]},[],null' + "]" * depth + "]"
    )
    leaves_df = arrays.flatten_nested(
        create_df(spark, [(text,)], "doc string"), "doc"
    ).filter(f"leaf_ord >= {siblings - 1}")
    inner_path = [siblings] + [0] * (depth - 1)
    expected = [
        ([siblings - 1, 0], "string"),
        ([*inner_path, 0], "object"),
        ([*inner_path, 2], "null"),
    ]
    assert_rows_equal(leaves_df.select("element_path", "json_type"), expected)


@pytest.mark.parametrize(
    ("function", "operator"),
    [
        ("raw_elements", arrays.normalize),
        ("signed_elements", arrays.normalize_signed),
        ("unsigned_elements", arrays.normalize_unsigned),
    ],
)
def test_sql_functions_match_operators(spark, documents, function, operator):
    assert function in create_array_functions(spark)
    sql_df = (
        documents.withColumn("doc", expr(f"{function}(doc)"))
        .select("*", inline("doc"))
        .drop("doc")
    )
    assert_rows_equal(
        sql_df, collect_rows(operator(documents, "doc").select(*sql_df.columns))
    )
    assert spark.sql(f"SELECT size({function}('[1, [2]]'))").first()[0] == 2


@pytest.mark.parametrize("length", [9_999_990, 20_000_001])
def test_flat_array_preserves_strings_below_and_above_parser_limit(spark, length):
    text = concat(lit('[1,"'), repeat(col("id").cast("string"), length), lit('"]'))
    elements_df = arrays.normalize(
        spark.range(1).select(text.alias("values")), "values"
    )
    assert_rows_equal(
        elements_df.select("element_ord", F.length("text_value")),
        [(0, None), (1, length)],
    )
