"""Build training shards from raw documents: filter toxicity, deduplicate, decontaminate, mix and shard.

Each stage takes a Spark session, the previous stage's output and the corpus data directory. All stages
except the last preserve the input columns. Null text is treated as empty, null ids and sources are
allowed, and empty input produces empty output.
"""

import argparse
import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from keystride.llm import queries
from keystride.llm.decontamination import BenchmarkIndex
from keystride.llm.mixing import apply_mix
from keystride.llm.sharding import assign_shards, write_shards
from keystride.llm.simhash import drop_near_duplicates
from keystride.llm.staging import stage_once
from keystride.llm.toxicity import drop_toxic
from keystride.session import build_session
from keystride.sources.scratch import generate_scratch_path

logger = logging.getLogger(__name__)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the corpus labels. Each row is classified by its text only."""
    return drop_toxic(docs, queries.fit_toxicity(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate group. Texts with no words form a single group."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.RADIUS_BITS)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from a benchmark item. Each row is checked by its text only."""
    benchmark_df = queries.read_corpus_table(spark, sf_dir, "benchmark")
    return BenchmarkIndex(benchmark_df, queries.WINDOW_WORDS).drop_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the standard source mix. Each row appears zero to three times and keeps its id."""
    return apply_mix(docs, queries.plan_standard_mix(docs))


def shard_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace the ``size``, ``shard`` and ``slot`` columns. Each copy of a repeated row gets its own slot."""
    return assign_shards(docs, queries.SHARD_COUNT)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("sharding", shard_documents),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Apply all stages to ``documents``, checkpointing each result as Parquet on shared storage.

    Reusing an earlier run's ``work_dir`` resumes after its last completed stage and assumes the input
    tables are unchanged. By default, each run uses a new directory under ``spark.checkpoint.dir``.
    """
    work_dir = work_dir or generate_scratch_path(spark, "pipeline")
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        docs = stage_once(
            spark, f"{work_dir}/{name}", partial(stage_fn, spark, docs, sf_dir)
        )
        if logger.isEnabledFor(logging.INFO):
            logger.info("%d rows after %s", docs.count(), name)
    return docs


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run the pipeline from the command line, log the row count after each stage, and write the shards."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "data_dir",
        help="the folder of the Parquet tables documents, labels and benchmark",
    )
    parser.add_argument(
        "output_dir", help="a new folder, which gets one subfolder per shard"
    )
    parser.add_argument(
        "--work-dir",
        help="a shared folder for the stages; name it again to resume a failed run",
    )
    args = parser.parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logger.setLevel(logging.INFO)
    write_shards(
        run(spark or build_session(), args.data_dir, args.work_dir), args.output_dir
    )


if __name__ == "__main__":
    main()
