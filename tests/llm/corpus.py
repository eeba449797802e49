"""Small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from keystride.sources.tables import get_table_path
from tests.support import create_df, get_query_plan

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "key row size shard slot score words ids tie values node count fingerprint copies _salt a.b".split()


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "en"
    source: str | None = "web"


def generate_text(word_count: int, seed: int) -> str:
    """Generate a text of random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioulmnrst", k=rng.randint(2, 7)))
        for _ in range(word_count)
    )


EDGE_CASE_DOCS = [
    Doc(7, generate_text(40, 1)),
    Doc(7, generate_text(40, 1)),
    Doc(7, generate_text(30, 2), source="books"),
    Doc(3, generate_text(40, 1), source=None),
    Doc(None, generate_text(25, 3), None, None),
    Doc(None, None, None, None),
    Doc(-(2**63), ""),
    Doc(2**63 - 1, None, source="books"),
    Doc(11, " \t\r\n\x0b\x0c", source="blank"),
    Doc(12, "One"),
    Doc(
        13,
        "ÉCOLE Straße İ ΟΔΟΣ, naïve é ́x y z\x1fw\x85v 漢字 🙂 don't 3.14 <|endoftext|> <s>\x00.",
    ),
    Doc(14, "1234 !? ...", source="Zürich"),
    Doc(15, generate_text(60_000, 4), source="books"),
    Doc(16, "x" * 20_000),
]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a three-partition DataFrame with extra columns that collide with the operators' internal names."""
    docs = create_df(
        spark,
        [Doc(*row) for row in rows],
        "doc_id long, text string, lang string, source string",
    )
    return docs.select(
        "*", *[lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    ).repartition(3)


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as row tuples, without using Spark."""
    return list(
        zip(
            *pq.read_table(get_table_path(data_dir, table_name), columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def assert_no_python_or_cross_join(df: DataFrame) -> None:
    """Assert that the query plan has no Python UDFs, Cartesian products or nested loop joins."""
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_query_plan(df, "simple")
    )
