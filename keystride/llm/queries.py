"""Predefined jobs over a corpus: Parquet tables ``documents``, ``labels``, ``benchmark``, ``embeddings``, ``pages``.

Each job takes a Spark session and the directory of the tables. Any files it writes go under ``spark.checkpoint.dir``.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
)

from keystride.functions.numbers import div
from keystride.llm import warc
from keystride.llm.content_archive import ContentArchive
from keystride.llm.decontamination import BenchmarkIndex
from keystride.llm.documents import text_or_empty
from keystride.llm.graph_index import GraphIndex
from keystride.llm.language import LanguageProfiles, identify_languages
from keystride.llm.mixing import build_cyclic_weights, length_quality, plan_mix
from keystride.llm.sharding import assign_shards
from keystride.llm.simhash import find_near_duplicate_groups
from keystride.llm.token_counts import TokenCountCache
from keystride.llm.token_files import read_token_files, write_token_files
from keystride.llm.toxicity import THRESHOLD, ToxicityModel, score_toxicity
from keystride.sources.scratch import generate_scratch_path
from keystride.sources.tables import get_table_path

TRAINING_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
COUNTING_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
QUERY_EVERY, NEIGHBOURS = 20, 20
WINDOW_WORDS = 10
SOURCE_WEIGHTS, MAX_EPOCHS = (1, 2, 3), 3
SHARD_COUNT = 40
SHINGLE_WORDS, RADIUS_BITS = 4, 4


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table with all the columns in its Parquet files."""
    return spark.read.parquet(get_table_path(data_dir, table_name))


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out from training, selected by a checksum of the id."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def fit_toxicity(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the corpus labels that are not held out."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return ToxicityModel.fit(
        read_corpus_table(spark, data_dir, "documents"), train_labels
    )


def plan_standard_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix the same size as the input, with cyclic source weights 1, 2, 3 and short documents downweighted."""
    return plan_mix(
        docs,
        build_cyclic_weights(docs, SOURCE_WEIGHTS),
        length_quality(),
        share=1.0,
        max_epochs=MAX_EPOCHS,
    )


def compute_token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, read them back, and return each document's offset, length and checksum."""
    output_dir = generate_scratch_path(spark, "token-files")
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"),
        output_dir,
        TRAINING_TOKENIZER,
        END_ID,
    )
    return read_token_files(spark, output_dir).select(
        "doc_id",
        "start",
        div(length("ids"), 4).alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def compute_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and predicted label, and whether it was held out from training."""
    scores = score_toxicity(
        read_corpus_table(spark, data_dir, "documents"), fit_toxicity(spark, data_dir)
    )
    predicted = (col("score") >= THRESHOLD).cast("int")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over the context length. The cache starts empty."""
    cache = TokenCountCache(
        spark, generate_scratch_path(spark, "token-counts"), COUNTING_TOKENIZER
    )
    counts = cache.count(read_corpus_table(spark, data_dir, "documents"))
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def find_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the top 20 by inner product for each vector whose id is divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return GraphIndex.build(embeddings).search(
        embeddings.filter(col("vec_id") % QUERY_EVERY == 0), NEIGHBOURS
    )


def compute_benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and contaminated word counts, and a count and digest of matched benchmark items."""
    benchmark = BenchmarkIndex(
        read_corpus_table(spark, data_dir, "benchmark"), WINDOW_WORDS
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return benchmark.find(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def compute_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, its source's word count and budget, and its share of the standard mix."""
    plan = plan_standard_mix(read_corpus_table(spark, data_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "copies")


def compute_shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 40 shards of roughly equal byte size.

    ``law`` names the balancing metric. ``grown_shard`` is null because a different shard count requires a new tree.
    """
    keep_cols = ["doc_id", crc32(text_or_empty()).alias("text_crc32")]
    return assign_shards(
        read_corpus_table(spark, data_dir, "documents"), SHARD_COUNT, keep=keep_cols
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles fitted on the documents that are not held out."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, LanguageProfiles.fit(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def compute_simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), SHINGLE_WORDS, RADIUS_BITS
    )
    return groups.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def archive_and_export_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages by content, export them as WARC files, and read back each record's metadata.

    Among pages with identical HTML, the one with the highest id is exported as a response and the rest as revisits.
    """
    responses = warc.build_response_records(
        read_corpus_table(spark, data_dir, "pages"), captured=datetime.now(UTC)
    )
    archive = ContentArchive.create(responses, generate_scratch_path(spark, "archive"))
    export_dir = generate_scratch_path(spark, "warc")
    warc.write_warc(
        archive.deduplicated_records(
            warc.extract_header_field(warc.PAGE_ID_FIELD).cast("long")
        ),
        export_dir,
    )
    return warc.extract_page_metadata(warc.read_warc(spark, export_dir))
