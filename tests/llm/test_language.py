from collections import Counter

import pytest
from pyspark.sql.functions import avg, col

from keystride.llm import queries
from keystride.llm.language import LanguageProfiles, identify_languages
from tests.llm.corpus import EDGE_CASE_DOCS, Doc, documents
from tests.support import assert_rows_equal


def build_ngram_profile(text, size):
    letters = "".join(
        character.lower()[0] if character.isalpha() else " " for character in text or ""
    )
    words = [f" {word} " for word in letters.split()]
    counts = Counter(
        word[i : i + n]
        for word in words
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    return sorted(
        counts.keys() - {" "}, key=lambda ngram: (-counts[ngram], len(ngram), ngram)
    )[:size]


def reference_detect_language(text, lang_profiles, lang_profile_size, doc_profile_size):
    if not (doc_profile := build_ngram_profile(text, doc_profile_size)):
        return "und", 0.0
    distance, lang = min(
        (
            sum(
                (
                    abs(lang_profile.index(ngram) - rank)
                    if ngram in lang_profile
                    else lang_profile_size
                )
                for rank, ngram in enumerate(doc_profile)
            ),
            lang,
        )
        for lang, lang_profile in lang_profiles.items()
    )
    return lang, 1 - distance / (lang_profile_size * len(doc_profile))


def test_edge_case_docs_and_tied_languages_match_brute_force(spark):
    rows = [
        *EDGE_CASE_DOCS,
        Doc(20, "Über die Straße", "de"),
        Doc(21, "Über die Straße", "at"),
        Doc(22, "42", "none"),
    ]
    texts = {
        lang: " ".join(row.text or "" for row in rows if row.lang == lang)
        for lang in ("at", "de", "en")
    }
    lang_profiles = {
        lang: build_ngram_profile(text, 200) for lang, text in texts.items()
    }
    docs = documents(spark, rows)
    actual = identify_languages(
        docs, LanguageProfiles.fit(docs, size=200, document_size=50)
    )
    assert_rows_equal(
        actual,
        [
            (row.doc_id, *reference_detect_language(row.text, lang_profiles, 200, 50))
            for row in rows
        ],
    )


def test_language_is_undetermined_with_empty_profiles(spark, no_docs):
    profiles = LanguageProfiles.fit(no_docs)
    assert_rows_equal(
        identify_languages(documents(spark, [(1, "words")]), profiles),
        [(1, "und", 0.0)],
    )
    assert identify_languages(no_docs, profiles).isEmpty()


def test_fit_rejects_too_many_distinct_languages(spark):
    with pytest.raises(ValueError, match="different values"):
        LanguageProfiles.fit(documents(spark, [(i, "a", str(i)) for i in range(1001)]))


def test_accuracy_on_held_out_documents(spark, large_dir, production_settings):
    docs = queries.read_corpus_table(spark, large_dir, "documents")
    predictions = (
        queries.predict_languages(spark, large_dir)
        .filter("held_out")
        .join(docs, "doc_id")
    )
    assert (
        predictions.agg(avg((col("lang") == col("lang_pred")).cast("int"))).first()[0]
        >= 0.99
    )
