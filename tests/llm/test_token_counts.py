import os

import pytest
from sentencepiece import SentencePieceProcessor

from keystride.llm import queries
from keystride.llm.token_counts import TokenCountCache
from tests.llm.corpus import EDGE_CASE_DOCS, documents, read_sample_rows
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def counted():
    model = SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], queries.COUNTING_TOKENIZER)
    )
    return lambda doc_id, text: (
        doc_id,
        len((text or "").encode()),
        len(model.encode(text or "")),
    )


def test_tokenizes_only_distinct_cache_misses(
    spark, odd_docs, no_docs, tmp_path, counted, monkeypatch
):
    cache = TokenCountCache(spark, str(tmp_path), queries.COUNTING_TOKENIZER)
    assert cache.count(no_docs).isEmpty()
    assert_rows_equal(
        cache.count(odd_docs), [counted(*row[:2]) for row in EDGE_CASE_DOCS]
    )
    expected_cache_size = len({row.text or "" for row in EDGE_CASE_DOCS})
    assert spark.read.parquet(str(tmp_path)).count() == expected_cache_size

    next_batch = [(i, "a text that most rows share") for i in range(100)] + [
        (100, "One")
    ]
    assert_rows_equal(
        cache.count(documents(spark, next_batch)), [counted(*row) for row in next_batch]
    )
    assert spark.read.parquet(str(tmp_path)).count() == expected_cache_size + 1

    monkeypatch.setattr(TokenCountCache, "_append", pytest.fail)
    assert TokenCountCache(spark, str(tmp_path), queries.COUNTING_TOKENIZER).count(
        odd_docs
    ).count() == len(EDGE_CASE_DOCS)


def test_cache_entries_and_text_normalization_are_per_tokenizer(spark, tmp_path):
    docs = documents(
        spark,
        [
            (1, "Good  Day"),
            (2, "good\nday"),
            (3, "<|endoftext|>"),
            (4, "<|ENDOFTEXT|>"),
        ],
    )
    counting_cache = TokenCountCache(spark, str(tmp_path), queries.COUNTING_TOKENIZER)
    training_cache = TokenCountCache(spark, str(tmp_path), queries.TRAINING_TOKENIZER)
    counting_cache.count(docs)
    counts = dict(training_cache.count(docs).select("doc_id", "n_tokens").collect())
    assert (counts[1], counts[2], counts[3]) == (2, 2, 1) and counts[4] > 1
    assert (counting_cache.entries().count(), training_cache.entries().count()) == (
        4,
        3,
    )


def test_duplicate_cache_entries_do_not_duplicate_rows(spark, tmp_path, counted):
    cache = TokenCountCache(spark, str(tmp_path), queries.COUNTING_TOKENIZER)
    docs = documents(spark, [(1, "twice")])
    cache.count(docs)
    cache.entries().write.parquet(str(next(tmp_path.iterdir())), mode="append")
    assert_rows_equal(cache.count(docs), [counted(1, "twice")])


def test_token_counts_query_matches_sentencepiece(
    spark, sample_dir, production_settings, counted
):
    expected = [
        counted(*row)
        for row in read_sample_rows(sample_dir, "documents", "doc_id", "text")
    ]
    assert_rows_equal(
        queries.token_counts(spark, sample_dir),
        [(*row, row[2] > 4096) for row in expected],
    )
