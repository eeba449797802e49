"""Language identification by rank-order profiles of character n-grams (Cavnar and Trenkle, 1994).

Words are runs of letters, lowercased and padded with a space on each side. A profile lists the most
frequent 1-, 2- and 3-grams of the words; ties go to the shorter n-gram, then to the lower code points.
"""

import sys
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    row_number,
    sort_array,
    struct,
)

from keystride.llm.documents import map_batches, apply_text_udf, slice_batch_by_bytes

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_SPACE_CODE_POINT = ord(" ")
# Each n-gram is packed into one integer, with this many bits per character.
_CHARACTER_BITS = 21
_NGRAM_CHUNK_SIZE = 1 << 18


@dataclass(frozen=True)
class LanguageProfiles:
    """The n-gram profile of each language.

    Attributes:
        ngrams: the top n-grams for each language, in descending order of frequency.
        size: the maximum number of n-grams in a language profile, and the penalty for a missing n-gram.
        document_size: the maximum number of n-grams in a document profile.
    """

    ngrams: Mapping[str, np.ndarray]
    size: int
    document_size: int

    @classmethod
    def fit(
        cls, docs: DataFrame, size: int = 1000, document_size: int = 300
    ) -> "LanguageProfiles":
        """Fit profiles from the n-gram counts of all documents with non-null ``text`` and ``lang``.

        Counts are pre-aggregated before the shuffle. Raises ``ValueError`` above ``MAX_LANGUAGES`` languages.
        """
        labelled = docs.select("lang", col("text").cast("binary")).dropna()
        counts = map_batches(
            labelled, _count_ngrams_by_language, "lang string, ngram long, n long"
        )
        totals = counts.groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
        rank = row_number().over(Window.partitionBy("lang").orderBy(desc("n"), "ngram"))
        top_ngrams = totals.withColumn("rank", rank).filter(col("rank") <= size)
        sorted_ngrams = sort_array(collect_list(struct("rank", "ngram")))["ngram"]
        profiles = (
            top_ngrams.groupBy("lang")
            .agg(sorted_ngrams)
            .orderBy("lang")
            .limit(MAX_LANGUAGES + 1)
            .collect()
        )
        if len(profiles) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
        return cls(
            {lang: np.array(ngrams, np.int64) for lang, ngrams in profiles},
            size,
            document_size,
        )

    def identify(self, text: str) -> tuple[str, float]:
        """Return the language with the smallest out-of-place distance and its score, 1 - distance / max distance."""
        ngrams, counts = count_ngrams(text)
        if not len(ngrams) or not self.ngrams:
            return UNDETERMINED, 0.0
        profile = ngrams[np.argsort(-counts, kind="stable")[: self.document_size]]
        vocabulary, ranks = self._rank_table
        indices = np.searchsorted(vocabulary, profile).clip(max=len(vocabulary) - 1)
        language_ranks = np.where(
            (vocabulary[indices] == profile)[:, None], ranks[indices], -1
        )
        rank_differences = np.abs(
            language_ranks - np.arange(len(profile))[:, None]
        ).clip(max=self.size)
        distances = np.where(language_ranks < 0, self.size, rank_differences).sum(
            axis=0
        )
        nearest = int(distances.argmin())
        return list(self.ngrams)[nearest], 1 - int(distances[nearest]) / (
            self.size * len(profile)
        )

    @cached_property
    def _rank_table(self) -> tuple[np.ndarray, np.ndarray]:
        """The sorted n-gram vocabulary of all profiles, and each n-gram's rank per language (-1 if absent)."""
        vocabulary = np.unique(np.concatenate(list(self.ngrams.values())))
        ranks = np.full(
            (len(vocabulary), len(self.ngrams)), -1, np.min_scalar_type(-self.size)
        )
        for language_index, profile in enumerate(self.ngrams.values()):
            ranks[np.searchsorted(vocabulary, profile), language_index] = np.arange(
                len(profile)
            )
        return vocabulary, ranks


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and a ``score`` from 0 to 1 for each input row, without a shuffle.

    The result is ``und`` with score 0 if the text is null or has no letters, or if no languages were
    fitted. Ties go to the first language by name. Ids are passed through unchanged.
    """
    prediction = apply_text_udf(
        docs.sparkSession,
        lambda text: profiles.identify(text.decode(errors="replace")),
        "struct<lang_pred string, score double>",
    )
    return docs.select("doc_id", prediction.alias("found")).select("doc_id", "found.*")


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct n-grams in ascending order, and their counts. Long texts are processed in chunks."""
    padded = f" {text}  "
    chunks = (
        padded[start : start + _NGRAM_CHUNK_SIZE + 2]
        for start in range(0, len(text) + 1, _NGRAM_CHUNK_SIZE)
    )
    ngrams, counts = _count_chunk_ngrams(next(chunks))
    for chunk_ngrams, chunk_counts in map(_count_chunk_ngrams, chunks):
        ngrams, inverse_indices = np.unique(
            np.concatenate([ngrams, chunk_ngrams]), return_inverse=True
        )
        counts = np.bincount(
            inverse_indices, np.concatenate([counts, chunk_counts])
        ).astype(np.int64)
    return ngrams, counts


def _count_chunk_ngrams(piece: str) -> tuple[np.ndarray, np.ndarray]:
    """Count the n-grams that start before the last two characters."""
    codes = _build_lowercase_table()[
        np.frombuffer(piece.encode("utf-32-le"), "<u4")
    ].astype(np.int64)
    is_letter = codes != _SPACE_CODE_POINT
    bigrams = codes[:-2] << _CHARACTER_BITS | codes[1:-1]
    trigrams = bigrams << _CHARACTER_BITS | codes[2:]
    word_ngrams = [
        codes[:-2][is_letter[:-2]],
        bigrams[is_letter[:-2] | is_letter[1:-1]],
        trigrams[is_letter[1:-1]],
    ]
    return np.unique(np.concatenate(word_ngrams), return_counts=True)


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and everything else to a space."""
    table = np.full(sys.maxunicode + 1, _SPACE_CODE_POINT, np.int32)
    for letter in filter(str.isalpha, map(chr, range(len(table)))):
        table[ord(letter)] = ord(letter.lower()[0])
    return table


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_batch_by_bytes(batch, "text", 1 << 23):
            for lang in pc.unique(chunk["lang"]):
                texts = chunk["text"].filter(pc.equal(chunk["lang"], lang))
                ngrams, counts = count_ngrams(
                    b" ".join(texts.to_pylist()).decode(errors="replace")
                )
                yield pa.record_batch(
                    {"lang": pa.repeat(lang, len(ngrams)), "ngram": ngrams, "n": counts}
                )
