from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import array, col, get, lit

from keystride.llm import joins, queries
from keystride.llm.mixing import apply_mix, plan_mix
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    Doc,
    assert_no_python_or_cross_join,
    documents,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_rows_equal, create_df, collect_rows

WEIGHTS_SCHEMA = "source string, weight double"


def compute_expected_targets(sizes):
    """Allocate the total word count by weights 1, 2, 3, capping each source at 3x its size and redistributing the excess."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped_targets = {
        source: i % 3 + 1 for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        rate = Fraction(
            sum(sizes.values()) - sum(capped_targets.values()),
            sum(weights[s] for s in sizes if s not in capped_targets),
        )
        newly_capped = {
            s: 3 * size
            for s, size in sizes.items()
            if s not in capped_targets and weights[s] * rate > 3 * size
        }
        if not newly_capped:
            return {
                source: float(capped_targets.get(source, weights[source] * rate))
                for source in sizes
            }
        capped_targets |= newly_capped


def assert_meets_targets(plan, docs):
    expected_doc_sizes = [
        (doc.doc_id, doc.source, len((doc.text or "").encode().split())) for doc in docs
    ]
    assert_rows_equal(plan.select("doc_id", "source", "size"), expected_doc_sizes)
    rows_by_source = defaultdict(list)
    for row in plan.collect():
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    for source, target in compute_expected_targets(sizes).items():
        rows = rows_by_source[source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in rows
        )
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )
        copies = [row.copies for row in rows]
        assert max(copies) <= min(3, min(copies) + 1)


def test_edge_case_docs_meet_targets_and_mix_matches_plan(odd_docs):
    plan = queries.plan_standard_mix(odd_docs)
    assert_meets_targets(plan, EDGE_CASE_DOCS)
    mix = apply_mix(odd_docs, plan)
    assert mix.columns == odd_docs.columns
    assert_rows_equal(
        mix.select("doc_id", "source"),
        [row[:2] for row in plan.collect() for _ in range(row.copies)],
    )


def test_skewed_source_mix_is_independent_of_partitioning_and_join_strategy(
    spark, monkeypatch
):
    rows = [
        Doc(i, generate_text(1 + i % 9, i), source="hot" if i % 3 else f"s{i % 7}")
        for i in range(900)
    ]
    plan = queries.plan_standard_mix(documents(spark, rows))
    assert_meets_targets(plan, rows)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    assert_rows_equal(
        queries.plan_standard_mix(documents(spark, rows[::-1]).repartition(5)),
        collect_rows(plan),
    )


def test_sampling_is_weighted_by_quality(spark):
    docs = documents(spark, [(i, "word") for i in range(9000)])
    quality = get(array(lit(1.0), lit(4.0), lit(None)), (col("doc_id") % 3).cast("int"))
    plan = plan_mix(
        docs, create_df(spark, [("web", 1.0)], WEIGHTS_SCHEMA), quality, share=0.05
    )
    sample_counts = Counter(
        row.doc_id % 3 for row in plan.filter("copies = 1").collect()
    )
    assert (
        sample_counts.total() == 450
        and sample_counts[2] == 0
        and 3 < sample_counts[1] / sample_counts[0] < 5
    )


def test_excludes_unweighted_sources_and_caps_upsampling(spark, no_docs):
    docs = documents(
        spark,
        [
            Doc(1, "a b", source="in"),
            Doc(2, "c " * 50, source="out"),
            Doc(3, "d", source="zero"),
        ],
    )
    weights = create_df(
        spark, [("in", 1.0), ("zero", 0.0), ("absent", 5.0)], WEIGHTS_SCHEMA
    )
    assert_rows_equal(
        plan_mix(docs, weights).select("doc_id", "target", "copies"),
        [(1, 6.0, 3), (2, 0.0, 0), (3, 0.0, 0)],
    )
    assert queries.plan_standard_mix(no_docs).isEmpty()


def test_source_mix_query_meets_targets(spark, sample_dir, production_settings):
    plan = queries.plan_standard_mix(
        queries.read_corpus_table(spark, sample_dir, "documents")
    )
    assert_meets_targets(
        plan,
        [Doc(*row) for row in read_sample_rows(sample_dir, "documents", *Doc._fields)],
    )
    mix = queries.compute_source_mix(spark, sample_dir)
    assert_rows_equal(mix, collect_rows(plan.select(*mix.columns)))
    assert_no_python_or_cross_join(mix)
