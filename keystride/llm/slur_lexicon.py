"""Learn the abuse grammar's slur lexicon (its open class of words and stems) from labelled documents."""

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, explode

from keystride.llm.documents import apply_text_udf
from keystride.llm.staging import stage

# Common English insults and their prior weight, which training on labels adjusts.
SEED_SLURS = dict.fromkeys(
    "asshole bastard bitch cretin dumbass idiot idiots imbecile jerk loser losers moron morons scum stupid".split(),
    0.8,
)
WORD_PATTERN = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)*")

_STEM_LENGTHS = range(4, 9)
_MAX_CANDIDATES = 20_000
# Within a document, a stem is counted once per distinct word that shares it, up to this limit.
_MAX_TERMS_PER_WORD = 3
# Exceeds the per-document limit, so a single document cannot qualify a term.
_MIN_TOXIC_OCCURRENCES = _MAX_TERMS_PER_WORD + 1
# Pseudo-count: a prior weight is worth this many observations.
_PRIOR_COUNT = 2


def folded(text: str) -> str:
    """Lowercase the text and normalise apostrophes to match the lexicon."""
    return text.lower().replace("’", "'")


def expand_terms(word: str) -> list[str]:
    """Return the word followed by its stems, each stem suffixed with ``*``."""
    return [
        word,
        *[word[:length] + "*" for length in _STEM_LENGTHS if length < len(word)],
    ]


def smoothed_toxic_rate(prior: float, toxic: int, total: int) -> float:
    """Return the toxic rate smoothed toward ``prior``, whose influence shrinks with more observations."""
    return float((toxic + prior * _PRIOR_COUNT) / (total + _PRIOR_COUNT))


def learn_slurs(sample: DataFrame, folder: str) -> dict[str, float]:
    """Learn weights for the seed slurs and new terms from a bounded sample with ``text`` and ``toxic`` columns.

    All terms are counted in Spark. Only occurrences of the seeds and top candidates are collected to the driver.
    """
    spark = sample.sparkSession
    total = col("seen")
    toxic = col("toxic")
    terms = apply_text_udf(
        spark,
        lambda text: [term for term, _ in _extract_occurrences(text)],
        "array<string>",
    )
    counts = sample.select(explode(terms).alias("term"), toxic).groupBy("term")
    counts = counts.agg(F.count("*").alias("seen"), count_if(toxic).alias("toxic"))
    frequent = stage(counts.filter(total >= _MIN_TOXIC_OCCURRENCES), folder)
    eligible = frequent.filter(
        (toxic >= _MIN_TOXIC_OCCURRENCES)
        & (2 * toxic > total)
        & ~col("term").isin(*SEED_SLURS)
    )
    top = eligible.orderBy(desc(_conservative_toxic_rate(toxic, total)), "term").limit(
        _MAX_CANDIDATES
    )
    # Ties go to the first candidate, so sort the most specific terms first.
    candidates = sorted(
        (row.term for row in top.collect()),
        key=lambda term: (term.endswith("*"), -len(term), term),
    )
    term_ids = {
        term: term_id for term_id, term in enumerate([*SEED_SLURS, *candidates])
    }

    def find_candidates(text: bytes) -> list[tuple[int, int]]:
        matches = (
            (term, context)
            for term, context in _extract_occurrences(text)
            if term in term_ids
        )
        return [
            (term_ids[term], zlib.crc32(" ".join(context).encode()))
            for term, context in matches
        ]

    table = sample.select(
        toxic,
        apply_text_udf(spark, find_candidates, "array<struct<term int, context long>>"),
    ).toArrow()
    per_doc = table[1].combine_chunks()
    arrays = [
        values.to_numpy()
        for values in (
            *pc.list_flatten(per_doc).flatten(),
            pc.list_parent_indices(per_doc),
        )
    ]
    weights = _CandidateOccurrences(
        *arrays, table[0].to_numpy(), len(term_ids), math.log(frequent.count() + 1)
    ).choose()
    return {
        term: weights[term_id]
        for term, term_id in term_ids.items()
        if term_id in weights
    }


def _extract_occurrences(text: bytes) -> Iterator[tuple[str, tuple[str, str, str]]]:
    """Yield the terms of each distinct word, with the (previous, word, next) context of its last occurrence."""
    words = WORD_PATTERN.findall(folded(text.decode(errors="replace")))
    counts = Counter()
    for word, context in dict(
        zip(words, zip(["", *words], words, [*words[1:], ""]))
    ).items():
        for term in expand_terms(word):
            counts[term] = count = counts.get(term, 0) + 1
            if count <= _MAX_TERMS_PER_WORD:
                yield term, context


@dataclass
class _CandidateOccurrences:
    """Occurrences of the candidate terms. Seed slurs have the lowest term ids.

    Attributes:
        terms, contexts, docs: the term id, context hash and document index of each occurrence.
        is_toxic: the label of each document.
        chance: the highest log-likelihood ratio expected by chance across all tested terms.
    """

    terms: np.ndarray
    contexts: np.ndarray
    docs: np.ndarray
    is_toxic: np.ndarray
    term_count: int
    chance: float

    def choose(self) -> dict[int, float]:
        """Select and weight the seeds, then clearly toxic terms, then terms covering the remaining toxic documents.

        Harmless words in a heavily duplicated toxic text also look toxic. Their context never varies, which
        excludes them from the second group, and their documents are already covered before the third.
        """
        weights = {}
        for term, prior in enumerate(SEED_SLURS.values()):
            labels = self.is_toxic[self.docs[self.terms == term]]
            weights[term] = smoothed_toxic_rate(prior, labels.sum(), len(labels))
        toxic_pairs = (self.terms.astype(np.int64) << 32 | self.contexts)[
            self.is_toxic[self.docs]
        ]
        has_varied_contexts = 3 * self._count(
            np.unique(toxic_pairs) >> 32
        ) > 2 * self._count(toxic_pairs >> 32)
        self._cover(
            weights,
            self.docs.astype(np.int64) << 32 | self.contexts,
            has_varied_contexts,
            by_document=False,
        )
        self._cover(
            weights, self.docs, np.ones(self.term_count, bool), by_document=True
        )
        return weights

    def _cover(
        self,
        weights: dict[int, float],
        units: np.ndarray,
        is_allowed: np.ndarray,
        by_document: bool,
    ) -> None:
        """Add terms to ``weights`` by greedy set cover, scoring each on the words or documents not yet covered."""
        is_covered = np.zeros(len(units), bool)
        _, units = np.unique(units, return_inverse=True)
        is_covered[
            units[
                np.isin(
                    self.terms,
                    [term for term, weight in weights.items() if weight >= 0.5],
                )
            ]
        ] = True
        while True:
            uncovered = ~is_covered[units]
            labels = (
                np.delete(self.is_toxic, self.docs[~uncovered])
                if by_document
                else self.is_toxic
            )
            if labels.all() or not labels.any():
                return
            total = self._count(self.terms[uncovered])
            toxic = self._count(self.terms[uncovered & self.is_toxic[self.docs]])
            rate = (toxic + 0.05) / (total + 0.1)
            base_rate = labels.mean()
            llr = toxic * np.log(rate / base_rate) + (total - toxic) * np.log(
                (1 - rate) / (1 - base_rate)
            )
            # Require a higher log-likelihood ratio when a term is not needed to explain a document's label.
            is_significant = (toxic >= _MIN_TOXIC_OCCURRENCES) & (
                llr > self.chance * (1 if by_document else 1.5)
            )
            eligible = is_allowed & is_significant & (rate > max(base_rate, 0.5))
            if not eligible.any():
                return
            term = int(
                np.argmax(np.where(eligible, _conservative_toxic_rate(toxic, total), 0))
            )
            weights[term] = smoothed_toxic_rate(0.5, toxic[term], total[term])
            is_covered[units[self.terms == term]] = True

    def _count(self, terms: np.ndarray) -> np.ndarray:
        return np.bincount(terms, minlength=self.term_count)


def _conservative_toxic_rate(
    toxic: Column | np.ndarray, total: Column | np.ndarray
) -> Column | np.ndarray:
    """Return the toxic rate with non-toxic pseudo-counts added, which favours frequent terms."""
    return toxic / (total + _PRIOR_COUNT)
