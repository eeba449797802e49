"""Tests for toxicity scoring. All abusive sentences are synthetic test data."""

import random
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from keystride.llm import queries
from keystride.llm.abuse_grammar import (
    GrammarWeights,
    build_abuse_grammar,
    build_rule_transducers,
)
from keystride.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    extract_toxic_clauses,
)
from tests.llm.corpus import EDGE_CASE_DOCS, documents, generate_text
from tests.support import assert_rows_equal, create_df, collect_rows

LABELS_SCHEMA = "doc_id long, toxic int"


def outputs(transducer, symbols):
    """Return every (output, weight) pair the transducer produces for the input by enumerating all paths."""
    paths = [(0, (), 1.0)]
    for symbol in symbols:
        paths = [
            (arc.state, (*output, arc.output), weight * arc.weight.value)
            for state, output, weight in paths
            for arc in transducer.arcs[state][symbol]
        ]
    return [
        (output, weight * transducer.finals[state].value)
        for state, output, weight in paths
        if state in transducer.finals
    ]


def test_composed_grammar_matches_sequential_transducers():
    transducers = build_rule_transducers(GrammarWeights())
    grammar = build_abuse_grammar(GrammarWeights())
    rng = random.Random(0)
    for _ in range(300):
        lattice = [
            [(symbol, rng.random()) for symbol in rng.sample(list(grammar.arcs[0]), 2)]
            for _ in range(6)
        ]
        weights = []
        for path in product(*lattice):
            candidates = [([symbol for symbol, _ in path], 1.0)]
            for transducer in transducers:
                candidates = [
                    (out, weight * factor)
                    for text, weight in candidates
                    for out, factor in outputs(transducer, text)
                ]
            for _, weight in candidates:
                for _, symbol_weight in path:
                    weight *= symbol_weight
                weights.append(weight)
        best = grammar.best_path(lattice)
        assert (best.value if best else None) == pytest.approx(
            max(weights, default=None)
        )


@pytest.mark.parametrize(
    ("text", "is_toxic"),
    [
        ("You are an IDIOT.", True),
        ("You are not an idiot.", False),
        ("It is not late, but you are an idiot.", True),
        ("The witness said that you are an idiot.", False),
        ('The sign read "Stop. You are an idiot."', False),
        ('The sign read "Stop". You are an idiot.', True),
        ("I’ll hurt you.", True),
        ("I will never hurt you.", False),
        ("I will kill the process.", False),
        ("The cold can hurt you.", False),
        ("An idiotype is a part of an antibody.", False),
    ],
)
def test_scoring_uses_clause_context(text, is_toxic):
    assert (ToxicityModel().score(text) >= THRESHOLD) == is_toxic


def test_targets_intensifiers_and_extra_clauses_increase_score():
    texts = [
        "What an idiot.",
        "You idiot.",
        "You total idiot.",
        "You total idiot! You moron!",
    ]
    scores = list(map(ToxicityModel().score, texts))
    assert scores == sorted(set(scores)) and scores[-1] < 1


def test_edge_case_docs_score_zero_and_long_text_is_not_truncated(
    spark, odd_docs, no_docs
):
    model = ToxicityModel()
    toxic_df = documents(spark, [(99, generate_text(50_000, 0) + ". You idiot")])
    assert_rows_equal(
        score_toxicity(odd_docs, model), [(row.doc_id, 0.0) for row in EDGE_CASE_DOCS]
    )
    assert_rows_equal(
        drop_toxic(odd_docs.union(toxic_df), model), collect_rows(odd_docs)
    )
    assert_rows_equal(
        extract_toxic_clauses(toxic_df, model),
        [(99, "you idiot", 0.72, ["insult"], ["idiot"])],
    )
    assert score_toxicity(no_docs, model).isEmpty()


def test_fit_returns_default_model_for_edge_case_or_empty_inputs(
    spark, odd_docs, no_docs
):
    labels_df = create_df(
        spark,
        [(7, 1), (7, 0), (3, None), (None, 1), (2**63 - 1, 1), (500, 1)],
        LABELS_SCHEMA,
    )
    for docs_df, train_labels_df in [
        (odd_docs, labels_df),
        (no_docs, labels_df),
        (odd_docs, labels_df.limit(0)),
    ]:
        assert ToxicityModel.fit(docs_df, train_labels_df) == ToxicityModel()


def test_fit_learns_stem_without_overfitting_to_duplicates(spark):
    clean = [(i, generate_text(30, i) + " zephyr" * (i < 25)) for i in range(200)]
    toxic = [
        (
            200 + i,
            f"{generate_text(30, 200 + i)} grumph{generate_text(1, i)} grumph{generate_text(1, -i)}",
        )
        for i in range(8)
    ]
    duplicates = [(300 + i, "quaint zephyr grumphy") for i in range(26)]
    labels_df = create_df(
        spark,
        [(doc_id, int(doc_id >= 200)) for doc_id, _ in clean + toxic + duplicates],
        LABELS_SCHEMA,
    )
    model = ToxicityModel.fit(documents(spark, clean + toxic + duplicates), labels_df)
    assert (
        model.score("a grumphkin") >= THRESHOLD and model.score("a quaint zephyr") == 0
    )


def test_held_out_precision_and_recall_meet_threshold(
    spark, large_dir, production_settings
):
    labels_df = queries.read_corpus_table(spark, large_dir, "labels")
    scored_df = (
        queries.compute_toxicity_scores(spark, large_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    true_positives, num_flagged, num_toxic = scored_df.agg(
        *map(F.sum, [expr("toxic * predicted"), "predicted", "toxic"])
    ).first()
    assert true_positives / num_toxic >= 0.93 and true_positives / num_flagged >= 0.93
