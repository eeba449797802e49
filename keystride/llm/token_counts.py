"""Token counts computed once per distinct content and tokenizer version, and cached across runs."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, sha2, unhex

from keystride.llm.documents import apply_text_udf, text_or_empty
from keystride.llm.joins import salted_join
from keystride.llm.staging import stage
from keystride.llm.tokenizer import SharedTokenizer
from keystride.session import eager_shuffle_cleanup
from keystride.sources.scratch import glob_paths

_CACHE_SCHEMA = "content_digest binary, n_tokens long"
_MAX_BROADCAST_MISSES = 500_000


class TokenCountCache:
    """A Parquet table of token counts keyed by content digest and partitioned by ``tokenizer_digest``.

    The content digest is the SHA-256 of the text after the tokenizer's own normalisation. Texts that
    normalise to the same form share an entry, and every count is exact. The table is append-only;
    duplicate entries from reruns or concurrent runs are harmless.
    """

    def __init__(self, spark: SparkSession, folder: str, tokenizer_path: str):
        self._spark = spark
        self._tokenizer = SharedTokenizer.load(spark, tokenizer_path)
        self._partition = f"{folder}/tokenizer_digest={self._tokenizer.version}"

    def count(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for the full text of each input row.

        Cache misses are deduplicated, tokenized and stored before this returns. When there are few misses,
        only their texts are shuffled. Null text is treated as empty; null and duplicate ids are passed through.
        """
        tokenizer = self._tokenizer

        def hash_content(text: bytes) -> bytes:
            return hashlib.sha256(tokenizer.encoder.normal_form(text)).digest()

        texts = docs.select(
            "doc_id", "text", unhex(sha2(text_or_empty(), 256)).alias("text_digest")
        )
        digests = stage(
            texts.select(
                "doc_id",
                octet_length(text_or_empty()).cast("long").alias("n_bytes"),
                "text_digest",
                apply_text_udf(self._spark, hash_content, "binary").alias(
                    "content_digest"
                ),
            )
        )
        distinct_digests = digests.groupBy("content_digest").agg(
            F.min("text_digest").alias("text_digest")
        )
        misses = stage(
            distinct_digests.join(self.entries(), "content_digest", "left_anti")
        )
        if miss_count := misses.count():
            if miss_count <= min(_MAX_BROADCAST_MISSES, digests.count() // 2):
                texts = texts.join(
                    broadcast(misses.select("text_digest")), "text_digest", "left_semi"
                )
            self._append(
                texts.drop("doc_id")
                .dropDuplicates(["text_digest"])
                .join(misses, "text_digest")
            )
        token_counts = salted_join(
            digests.drop("text_digest"), self.entries(), "content_digest"
        )
        return token_counts.select("doc_id", "n_bytes", "n_tokens")

    def entries(self) -> DataFrame:
        """Return the deduplicated ``content_digest`` and ``n_tokens`` entries for this tokenizer version."""
        paths = [self._partition] if glob_paths(self._spark, self._partition) else []
        return (
            self._spark.read.schema(_CACHE_SCHEMA)
            .parquet(*paths)
            .dropDuplicates(["content_digest"])
        )

    def _append(self, texts: DataFrame) -> None:
        tokenizer = self._tokenizer
        n_tokens = apply_text_udf(
            self._spark, lambda text: len(tokenizer.encoder.encode(text)), "long"
        )
        with eager_shuffle_cleanup(self._spark):
            texts.select("content_digest", n_tokens.alias("n_tokens")).write.parquet(
                self._partition, mode="append"
            )
