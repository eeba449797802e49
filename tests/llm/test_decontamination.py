import random
import re
from itertools import groupby

import pytest

from keystride.llm import queries, queries_sql
from keystride.llm.decontamination import BenchmarkIndex
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_no_python_or_cross_join,
    documents,
    generate_text,
)
from tests.support import assert_matches_sql, assert_rows_equal, create_df

ITEMS_SCHEMA = "item_id long, text string, words string"


def tokenize(text):
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force_contamination(doc_id, text, items, window_size):
    words = tokenize(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in items
    ):
        length = min(window_size, len(item_words))
        ngrams = {
            item_words[i : i + length] for i in range(len(item_words) - length + 1)
        } - {()}
        for start in range(len(words)):
            if words[start : start + length] in ngrams:
                matched_positions.update(range(start, start + length))
                matched_item_ids.add(item_id)
    spans = [
        [position for _, position in run]
        for _, run in groupby(
            enumerate(sorted(matched_positions)), lambda pair: pair[1] - pair[0]
        )
    ]
    return (
        doc_id,
        len(words),
        len(matched_positions),
        sorted(matched_item_ids - {None}),
        [{"start": span[0], "end": span[-1] + 1} for span in spans],
    )


@pytest.mark.parametrize("max_broadcast_bytes", [10**6, 1500])
def test_overlapping_and_short_windows_match_brute_force(spark, max_broadcast_bytes):
    rng = random.Random(1)

    def random_text(length):
        return "".join(
            rng.choice(["a", "B", "é", "É", "7"]) + rng.choice([" ", "_", ".\n"])
            for _ in range(length)
        )

    items = [
        (i, random_text(length)) for i, length in enumerate([0, 2, 3, 4, 4, 9, 20, 20])
    ]
    rows = [
        (i, random_text(length))
        for i, length in enumerate([*range(12), 255, 256, 257, 259, 260, 2000])
    ]
    benchmark = BenchmarkIndex(
        create_df(spark, items, ITEMS_SCHEMA), 4, max_broadcast_bytes
    )
    assert_rows_equal(
        benchmark.find(documents(spark, rows)),
        [brute_force_contamination(*row, items, 4) for row in rows],
    )


def test_edge_case_docs_and_items_match_brute_force(spark, odd_docs):
    long_doc_words = generate_text(60_000, 4).split()
    chunk_boundary_text = " ".join(long_doc_words[250:262])
    suffix_text = " ".join(long_doc_words[-10:])
    items = [
        (1, generate_text(12, 1)),
        (1, generate_text(12, 1)),
        (2, None),
        (None, "ONE"),
        (10, suffix_text),
        (9, chunk_boundary_text),
        (5, "?"),
    ]
    actual = BenchmarkIndex(create_df(spark, items, ITEMS_SCHEMA)).find(odd_docs)
    assert_rows_equal(
        actual,
        [brute_force_contamination(*row[:2], items, 10) for row in EDGE_CASE_DOCS],
    )


def test_removes_contaminated_spans_or_documents(spark):
    benchmark = BenchmarkIndex(
        create_df(spark, [(1, "red fox ran off")], ITEMS_SCHEMA), window=3
    )
    rows = [
        (1, "(Keep) RED fox, ran; off! Keep this. Red fox ran"),
        (1, "red fox"),
        (None, "fox ran off"),
        (2, None),
    ]
    docs = documents(spark, rows)
    cleaned_df = benchmark.remove_spans(docs)
    filtered_df = benchmark.drop_documents(docs)
    assert cleaned_df.columns == filtered_df.columns == docs.columns
    assert_rows_equal(
        cleaned_df.select("doc_id", "text"),
        [(1, "(Keep) Keep this. "), (1, "red fox"), (None, ""), (2, None)],
    )
    assert_rows_equal(filtered_df.select("doc_id", "text"), [(1, "red fox"), (2, None)])


def test_empty_tables(spark, no_docs):
    assert_rows_equal(
        BenchmarkIndex(create_df(spark, [], ITEMS_SCHEMA)).find(
            documents(spark, [(1, "a b")])
        ),
        [(1, 2, 0, [], [])],
    )
    assert (
        BenchmarkIndex(create_df(spark, [(1, "a")], ITEMS_SCHEMA))
        .find(no_docs)
        .isEmpty()
    )


def test_benchmark_overlap_query_matches_sql(spark, sample_dir, production_settings):
    overlap = queries.compute_benchmark_overlap(spark, sample_dir)
    assert_matches_sql(overlap, queries_sql.BENCHMARK_OVERLAP, sample_dir)
    assert not overlap.filter("contaminated").isEmpty()
    assert_no_python_or_cross_join(overlap)
