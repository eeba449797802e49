"""Finding and removing passages of benchmark items in training documents, with built-in functions only.

Texts are compared as words: A to Z are lowered, and ASCII characters other than letters and digits
separate. A window is a run of ``window`` consecutive words of an item; a shorter item is one window
and an item without words is none. A document's word is hit if it lies in an occurrence of a window.
"""

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    array_prepend,
    broadcast,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from keystride.llm.documents import document_key, to_keyed_rows, text_or_empty
from keystride.llm.joins import MAX_BROADCAST_BYTES
from keystride.llm.staging import stage
from keystride.plans.joins import estimate_broadcast_bytes

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The separators of a text as it is written, where A to Z are still upper case.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_MAX_PREFIX_WORDS = 4
# A long text is scanned in overlapping pieces, so that no position carries all its words along.
_WINDOW_STARTS_PER_CHUNK = 256
# Every document is scanned from this position before its first word, so that one without hits is reported too.
_PRESENCE_SENTINEL = -1


class BenchmarkIndex:
    """The windows of a table of ``item_id`` and ``text``, ready to be looked for in documents.

    The windows are broadcast, and documents are scanned where they lie: only hits are shuffled. Windows
    that measure more than ``max_broadcast_bytes`` are dealt into as many sets as it takes, with one scan
    for each. An item without id hits words like any other, but is not listed.
    """

    def __init__(
        self,
        items: DataFrame,
        window: int = 10,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ):
        if window < 1:
            raise ValueError("a window has at least one word")
        words = items.select("item_id", _words().alias("words")).filter(
            size("words") > 0
        )
        starts = explode(sequence(lit(1), greatest(size("words") - window + 1, lit(1))))
        windows = words.withColumn("start", starts).select(
            "item_id", F.slice("words", "start", window).alias("wanted")
        )
        self._window = window
        self._windows = stage(
            windows.groupBy("wanted").agg(collect_set("item_id").alias("item_ids"))
        )
        self._shortest = self._windows.agg(F.min(size("wanted"))).first()[0] or window
        self._set_count = max(
            -(-estimate_broadcast_bytes(self._windows) // max_broadcast_bytes), 1
        )

    def find(self, docs: DataFrame) -> DataFrame:
        """One row per input row: ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``spans``.

        ``item_ids`` are the items with a window in the document, in order. ``spans`` are the longest runs
        of hit words, as ``start`` (from 0) and ``end`` (excluded). A null text has no words. Rows with
        null or equal ids are each judged by their own text.
        """
        each_row = self._findings(docs).withColumn(
            "copy", explode(sequence(lit(1), "copies"))
        )
        return each_row.select("key.doc_id", "n_words", "n_hit", "item_ids", "spans")

    def drop_documents(self, docs: DataFrame) -> DataFrame:
        """The rows, with all their columns, in which no word is hit."""
        return (
            to_keyed_rows(docs)
            .join(self._contaminated(docs, "key"), "key", "left_anti")
            .select("row.*")
        )

    def remove_spans(self, docs: DataFrame) -> DataFrame:
        """All rows and columns, with each hit word and the separators after it cut out of ``text``."""
        rows = to_keyed_rows(docs).join(
            self._contaminated(docs, "key", "spans"), "key", "left"
        )
        text, spans = col("row.text"), col("spans")
        pieces = regexp_extract_all(text, lit(f"[^{_SEPARATORS}]+[{_SEPARATORS}]*"), 0)
        # As the argument of a lambda, the pieces are cut once and not once per span.
        kept = transform(
            array(pieces), lambda all_pieces: _exclude_spans(all_pieces, spans)
        )[0]
        cleaned = concat(
            regexp_extract(text, f"^[{_SEPARATORS}]*", 0), array_join(kept, "")
        )
        row = col("row").withField(
            "text", when(spans.isNull(), text).otherwise(cleaned)
        )
        return rows.select(row.alias("row")).select("row.*")

    def _contaminated(self, docs: DataFrame, *names: str) -> DataFrame:
        found = stage(self._findings(docs).filter(col("n_hit") > 0).select(*names))
        return (
            broadcast(found)
            if estimate_broadcast_bytes(found) <= MAX_BROADCAST_BYTES
            else found
        )

    def _findings(self, docs: DataFrame) -> DataFrame:
        """One row per distinct document, with its number of ``copies``."""
        scans = [self._scan(docs, number) for number in range(self._set_count)]
        # Staged scans run one after the other, so that executors hold one set of windows at a time.
        hits = (
            scans[0] if len(scans) == 1 else reduce(DataFrame.union, map(stage, scans))
        )
        occurrence = when(col("item_ids").isNotNull(), struct("start", "length"))
        per_document = hits.groupBy("key", "n_words").agg(
            (count_if(col("start") == _PRESENCE_SENTINEL) / len(scans))
            .cast("long")
            .alias("copies"),
            collect_set(occurrence).alias("occurrences"),
            sort_array(array_distinct(flatten(collect_set("item_ids")))).alias(
                "item_ids"
            ),
        )
        covered = transform(
            "occurrences", lambda hit: sequence(hit.start, hit.start + hit.length - 1)
        )
        hit_words = per_document.withColumn(
            "hit", sort_array(array_distinct(flatten(covered)))
        )
        successors = transform("hit", lambda position: position + 1)
        starts = array_except("hit", successors)
        ends = array_except(successors, "hit")
        spans = zip_with(
            starts,
            ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )
        return hit_words.withColumns(
            {"n_hit": size("hit").cast("long"), "spans": spans}
        )

    def _scan(self, docs: DataFrame, set_number: int) -> DataFrame:
        """The verified occurrences of one set of windows, and one more row for each document.

        A position is first looked up by the hash of its opening words, which rules out nearly all and
        gives the lengths worth trying. What is then found by its whole hash is compared word by word.
        """
        windows = self._windows.withColumn("hash", xxhash64("wanted"))
        windows = windows.filter(pmod("hash", lit(self._set_count)) == set_number)
        openings = windows.select(
            self._opening("wanted", lit(0)).alias("opening"),
            size("wanted").alias("length"),
        )

        at = col("at")
        is_roll_call = col("at") == _PRESENCE_SENTINEL
        first = when(col("offset") == 0, _PRESENCE_SENTINEL).otherwise(0)
        tried = when(~is_roll_call, F.slice("piece", at + 1, "length"))
        is_equal = (tried == col("wanted")) & (size("wanted") == col("length"))
        return (
            self._pieces(docs)
            .withColumn(
                "at",
                explode(
                    sequence(
                        first, least(size("piece"), lit(_WINDOW_STARTS_PER_CHUNK)) - 1
                    )
                ),
            )
            .withColumn("opening", when(~is_roll_call, self._opening("piece", at)))
            .join(broadcast(openings.distinct()), "opening", "left")
            .filter(is_roll_call | col("length").isNotNull())
            .withColumn("hash", when(~is_roll_call, xxhash64(tried)))
            .join(broadcast(windows), "hash", "left")
            .filter(is_roll_call | is_equal)
            .select(
                "key",
                "n_words",
                (col("offset") + at).alias("start"),
                "length",
                "item_ids",
            )
        )

    def _pieces(self, docs: DataFrame) -> DataFrame:
        """Each document's words in one or more pieces, which hold whole every window that starts in them."""

        def piece(offset: Column) -> Column:
            words = F.slice(
                "words", offset + 1, _WINDOW_STARTS_PER_CHUNK + self._window - 1
            )
            return struct(offset.alias("offset"), words.alias("piece"))

        offsets = sequence(
            lit(0), greatest(size("words") - 1, lit(0)), lit(_WINDOW_STARTS_PER_CHUNK)
        )
        words = docs.select(document_key().alias("key"), _words().alias("words"))
        return words.select(
            "key",
            size("words").cast("long").alias("n_words"),
            inline(transform(offsets, piece)),
        )

    def _opening(self, words: str, start: Column) -> Column:
        return xxhash64(
            *[
                get(words, start + at)
                for at in range(min(self._shortest, _MAX_PREFIX_WORDS))
            ]
        )


def _words() -> Column:
    lowered = translate(text_or_empty(), string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowered, lit(_WORD_PATTERN), 0)


def _exclude_spans(pieces: Column, spans: Column) -> Column:
    """The pieces before, between and after the spans."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], size(pieces))
    return flatten(
        zip_with(
            starts, ends, lambda start, end: F.slice(pieces, start + 1, end - start)
        )
    )
