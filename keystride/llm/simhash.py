"""Near-duplicate detection using SimHash fingerprints indexed in BK-trees.

Random fingerprints are so uniformly distributed that a search of one global tree would visit almost every
node. They are therefore bucketed by bit blocks first, such that any two within the Hamming radius share
a bucket (Manku et al., 2007). Each bucket gets its own tree, and no matching pair is missed.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from keystride.functions.numbers import ceil_div, long_array
from keystride.llm.bk_forest import BkForest
from keystride.llm.components import find_component_roots, find_spanning_edges
from keystride.llm.documents import (
    document_key,
    to_keyed_rows,
    map_batches,
    apply_text_udf,
)
from keystride.llm.joins import salted_join, broadcast_or_salted_join
from keystride.llm.staging import stage
from keystride.session import get_shuffle_partitions

SEED = 42
_HASH_BATCH_SIZE = 1 << 15
_FINGERPRINTS_PER_BUCKET = 128
_MAX_KEY_BLOCKS = 4
_FOREST_SCHEMA = "struct<buckets array<long>, prints array<long>, edges array<long>>"


def simhash(text: bytes, shingle_words: int = 4) -> int:
    """Compute the SimHash fingerprint of UTF-8 text as a signed 64-bit integer.

    The text is ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in the XXH64 of more
    than half of the shingles. Fewer than ``shingle_words`` words form a single shingle; text with no words returns 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *[
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            ]
        ),
    )
    bit_counts = np.zeros(64, np.int64)
    shingle_count = 0
    while hashes := [
        xxh64_intdigest(shingle, SEED) for shingle in islice(shingles, _HASH_BATCH_SIZE)
    ]:
        bit_counts += (
            np.unpackbits(np.array(hashes, ">u8").view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        shingle_count += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > shingle_count).tobytes(), signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4, shard_prints: int = 2048
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``keeper`` for each input row.

    Documents are connected if their fingerprints differ in at most ``radius`` bits. ``component_id`` is the
    minimum id in the document's connected component, or null if all of the component's ids are null.
    ``keeper`` is the ``document_key`` of the document with that id. Null and empty texts have fingerprint 0
    and are matched like any other. Rows with duplicate ids are fingerprinted independently.

    Texts are read once. Fingerprints are deduplicated before the search, so exact duplicates add no search cost.
    """
    fingerprint = apply_text_udf(
        docs.sparkSession, partial(simhash, shingle_words=shingle_words), "long"
    )
    rows = stage(
        docs.select(document_key().alias("key"), fingerprint.alias("fingerprint"))
    )
    nulls_last_key = struct(col("key.doc_id").isNull().alias("lacks_id"), "key")
    fingerprints = stage(
        rows.groupBy("fingerprint").agg(F.min(nulls_last_key).alias("first"))
    )

    roots = find_component_roots(
        find_near_duplicate_edges(fingerprints, radius, shard_prints)
    ).withColumnRenamed("node", "fingerprint")
    with_roots = stage(
        fingerprints.join(roots, "fingerprint", "left").withColumn(
            "root", coalesce("root", "fingerprint")
        )
    )
    canonical_keys = with_roots.groupBy("root").agg(
        F.min("first")["key"].alias("keeper")
    )
    canonical_by_fingerprint = salted_join(
        with_roots.drop("first"), canonical_keys, "root"
    ).drop("root")
    grouped = salted_join(
        rows.select("key.doc_id", "fingerprint"),
        canonical_by_fingerprint,
        "fingerprint",
    )
    return grouped.select(
        "doc_id", "fingerprint", col("keeper.doc_id").alias("component_id"), "keeper"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the minimum id, with all its columns."""
    groups = find_near_duplicate_groups(docs, shingle_words, radius)
    canonical_keys = groups.select(col("keeper").alias("key")).distinct()
    return (
        to_keyed_rows(docs)
        .dropDuplicates(["key"])
        .join(canonical_keys, "key")
        .select("row.*")
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int, shard_prints: int = 2048
) -> DataFrame:
    """Return edges (``high``, ``low``) spanning the components of distinct ``fingerprint`` values within ``radius``.

    Buckets are hashed into shards, whose trees are built and searched on the executors. A shard with more than
    ``shard_prints`` entries, caused by a large cluster of near duplicates, is split into parts of about that size.
    Their trees are broadcast to the other parts, with a salted join as the fallback if they are too large.
    """
    count = fingerprints.count()
    masks = build_bucket_masks(radius, count)
    shard_count = max(2 * count * len(masks) // shard_prints, 1)
    entries = (
        fingerprints.select("fingerprint", explode(long_array(masks)).alias("mask"))
        .select(
            "fingerprint",
            xxhash64("mask", col("fingerprint").bitwiseAND(col("mask"))).alias(
                "bucket"
            ),
        )
        .withColumn("shard", pmod("bucket", lit(shard_count)))
    )
    part_counts = entries.groupBy("shard").agg(
        ceil_div(F.count("*"), shard_prints).alias("parts")
    )
    parts = (
        broadcast_or_salted_join(
            entries, stage(part_counts.filter(col("parts") > 1)), "shard", "left"
        )
        .groupBy("shard", pmod(xxhash64("fingerprint"), "parts").alias("part"))
        .agg(collect_list(struct("bucket", "fingerprint")).alias("entries"))
    )
    forests = stage(
        map_batches(
            parts, _build_forests, f"shard long, part long, forest {_FOREST_SCHEMA}"
        )
    )

    skewed_forests = forests.filter(col("part").isNotNull())
    probes = skewed_forests.select(
        "shard", col("part").alias("probing_part"), col("forest").alias("probes")
    )
    # Each part is small but joins to every other part of its shard, so distribute parts by count rather than size.
    probes = probes.repartition(
        get_shuffle_partitions(fingerprints.sparkSession), "shard", "probing_part"
    )
    part_pairs = broadcast_or_salted_join(probes, skewed_forests, "shard").filter(
        col("probing_part") < col("part")
    )
    searches = forests.select("forest", col("forest").alias("probes")).union(
        part_pairs.select("forest", "probes")
    )
    return map_batches(
        searches, partial(_search_forests, radius), "high long, low long"
    )


def build_bucket_masks(radius: int, count: int) -> list[int]:
    """Build bit masks such that any two fingerprints within ``radius`` are equal under at least one mask.

    The bits are split into ``radius`` + m blocks, of which m must match. A larger m needs more masks but
    gives smaller buckets; it is chosen from the fingerprint ``count`` and does not affect which pairs match.
    """
    if not 0 <= radius < 32:
        raise ValueError("the radius must be from 0 to 31 bits")
    target_bits = math.log2(max(count / _FINGERPRINTS_PER_BUCKET, 1))
    key_block_count = next(
        (m for m in range(1, _MAX_KEY_BLOCKS) if 64 * m / (radius + m) >= target_bits),
        _MAX_KEY_BLOCKS,
    )
    blocks = [
        sum(1 << int(bit) for bit in block)
        for block in np.array_split(np.arange(64), radius + key_block_count)
    ]
    return (
        np.array(
            [sum(key_blocks) for key_blocks in combinations(blocks, key_block_count)],
            np.uint64,
        )
        .view(np.int64)
        .tolist()
    )


def _build_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        entries = (
            [values.to_numpy() for values in part.values.flatten()]
            for part in batch["entries"]
        )
        fields = [
            pa.array(values)
            for values in zip(*[BkForest.build(*columns) for columns in entries])
        ]
        forests = pa.StructArray.from_arrays(fields, BkForest._fields)
        yield batch.select(["shard", "part"]).append_column("forest", forests)


def _search_forests(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search each forest for its probes and reduce the matches to spanning edges with the same connectivity."""
    for batch in batches:
        edges = []
        for pair in zip(batch["forest"], batch["probes"]):
            forest, probes = (
                BkForest(*[side[name].values.to_numpy() for name in BkForest._fields])
                for side in pair
            )
            matching_probes, matching_nodes = forest.search(
                probes.buckets, probes.prints, radius
            )
            fingerprints, vertex_ids = np.unique(
                np.concatenate([probes.prints, forest.prints]), return_inverse=True
            )
            endpoints = (
                vertex_ids[matching_probes],
                vertex_ids[len(probes.prints) + matching_nodes],
            )
            edges.append(
                fingerprints[
                    np.stack(find_spanning_edges(*endpoints, len(fingerprints)))
                ]
            )
        yield pa.record_batch(
            list(np.concatenate(edges, axis=1)), names=["high", "low"]
        )
