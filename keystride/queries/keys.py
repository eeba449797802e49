"""Queries that select, compare, sort and paginate the rows and keys of work_items."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, max_by, struct

from keystride.functions import tuple_text, tuples
from keystride.functions.names import columns
from keystride.operators import keys
from keystride.operators.projection import apply_aliases, existing_columns
from keystride.operators.sequences import gaps
from keystride.plans.joins import lookup_join
from keystride.plans.ranking import RANK_COL, Ranking
from keystride.plans.scan import OrderedScan, preceding_max
from keystride.queries.shared import CHUNK_SIZE, END, KEY, START, key_columns
from keystride.sources.published import publish
from keystride.sources.scratch import materialize
from keystride.sources.tables import read_table_with_inferred_schema, read_table


def select_existing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the requested columns that exist in the table, in the requested order."""
    items = read_table_with_inferred_schema(spark, data_dir, "work_items")
    return items.select(
        existing_columns(
            items, '["amount", "region_code", "ORDINAL1", "item_id", "amount"]'
        )
    )


def select_affixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join source and target and select the requested columns, prefixed for the source and suffixed for the target."""
    col_names = ["item_id", "amount", "written_ts"]
    items, targets = (
        read_table_with_inferred_schema(spark, data_dir, table)
        for table in ("work_items", "work_targets")
    )
    source = items.filter(tuples.has_non_null_key(KEY)).select(
        *KEY, *existing_columns(items, col_names, prefix="src_")
    )
    return lookup_join(
        source,
        targets.select(*KEY, *existing_columns(targets, col_names, postfix="_tgt")),
        KEY,
    )


def select_self_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Self-join each version of an entry to its previous version and select the requested columns from both."""
    col_names = '["item_id", "region_code", "AMOUNT", "category"]'
    items = read_table_with_inferred_schema(spark, data_dir, "work_items")
    order_cols = ["arrived_ts", "item_id"]
    valid_items = items.filter(tuples.has_non_null_key(KEY))
    required_cols = dict.fromkeys(
        [*KEY, *order_cols, *items.select(existing_columns(items, col_names)).columns]
    )
    versions = valid_items.select(*columns(required_cols)).distinct()
    versions = materialize(
        OrderedScan(valid_items, order_cols, KEY).run(
            versions, {"_before": preceding_max(struct(*order_cols))}
        )
    )
    pairs = versions.alias("cur").join(
        versions.alias("prev"), col("cur._before.item_id") == col("prev.item_id")
    )
    return pairs.select(
        *existing_columns(versions, KEY, alias="cur"),
        *existing_columns(versions, col_names, prefix="cur_", alias="cur"),
        *existing_columns(versions, col_names, prefix="prev_", alias="prev"),
    )


def materialize_work_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest row per key as a named table, rebuild the table, and read it back by name."""
    items = read_table(spark, data_dir, "work_items")
    table_name = f"newest_entries_{uuid4().hex}"
    latest_rows = keys.get_latest_rows(
        items,
        KEY,
        ["arrived_ts", "item_id"],
        [c for c in items.columns if c not in KEY],
    )
    publish(latest_rows, table_name, KEY)
    publish(latest_rows, table_name, KEY)
    return spark.table(table_name)


def select_aliased(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select expressions with optional aliases, using an alias list shorter than the expression list."""
    expressions = ["amount / 100", "arrived_ts > event_ts", "category", "item_id"]
    items = read_table(spark, data_dir, "work_items")
    return items.select(
        apply_aliases(expressions, ["amount_units", "arrived_later", None])
    )


def row_tuple(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's key as a typed struct and in the JSON format used by the log."""
    items = _item_keys(spark, data_dir)
    key = tuples.key_tuple(KEY)
    key_json = tuple_text.to_text(key, keys.key_type(items, KEY))
    return items.select("item_id", key.alias("key_tuple"), key_json.alias("key_json"))


def tuple_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each item's key to a boundary using >, >=, < and <=, with SQL null semantics."""
    comparisons = {
        "gt": tuples.tuple_gt,
        "ge": tuples.tuple_ge,
        "lt": tuples.tuple_lt,
        "le": tuples.tuple_le,
    }
    key_cols = [col(name) for name in KEY]
    result_cols = [
        compare(key_cols, START).alias(f"is_{name}")
        for name, compare in comparisons.items()
    ]
    return _item_keys(spark, data_dir).select("item_id", *result_cols)


def key_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows whose key is between the start (exclusive) and end (inclusive) boundaries."""
    rows_in_range = read_table(spark, data_dir, "work_items").filter(
        tuples.in_key_range(KEY, START, END)
    )
    return rows_in_range.select("item_id", *KEY, "category", "amount")


def order_by_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank items by a sort specification of columns, direction flags and a default direction."""
    sort_keys = tuples.build_sort_keys(
        ["category", "amount", "event_ts", "item_id"], [1, 0, None], default="desc"
    )
    items = read_table(spark, data_dir, "work_items").select(
        "item_id", "category", "amount", "event_ts"
    )
    return (
        Ranking(items.distinct(), sort_keys)
        .rows()
        .withColumnRenamed(RANK_COL, "row_pos")
    )


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct key with its row and item counts and whether it is crawlable (has no null columns)."""
    items = read_table(spark, data_dir, "work_items")
    counts = items.groupBy(*KEY).agg(
        count("*").alias("row_count"), count_distinct("item_id").alias("item_count")
    )
    return counts.withColumn("is_crawlable", tuples.has_non_null_key(KEY))


def next_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one page of keys after a cursor, flagging the last key as the cursor for the next page."""
    return keys.next_page(
        read_table(spark, data_dir, "work_items"), KEY, CHUNK_SIZE, START, END
    )


def missed_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source rows with no matching row in work_targets."""
    items = read_table(spark, data_dir, "work_items")
    targets = read_table(spark, data_dir, "work_targets")
    return keys.find_missing_rows(items, targets, KEY).select(
        "item_id", *KEY, "amount", "arrived_ts"
    )


def chunk_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the crawl and return each chunk's first and last key, key count and row count."""
    chunks = keys.chunk_bounds(
        read_table(spark, data_dir, "work_items"), KEY, CHUNK_SIZE
    )
    return chunks.select(
        "chunk_num", *key_columns("first", "last"), "key_count", "row_count"
    )


def target_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare work_targets with the latest source rows and count missing, stale and orphaned keys per chunk."""
    items = read_table(spark, data_dir, "work_items")
    targets = read_table(spark, data_dir, "work_targets")
    latest_rows = items.groupBy(*KEY).agg(
        max_by("amount", struct("arrived_ts", "item_id")).alias("amount")
    )
    return keys.drift_by_chunk(latest_rows, targets, KEY, CHUNK_SIZE).select(
        "chunk_num",
        *key_columns("first", "last"),
        "key_count",
        "missing_keys",
        "stale_keys",
        "orphaned_keys",
    )


def key_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of missing entry numbers within each account."""
    return gaps(read_table(spark, data_dir, "work_items"), ["ordinal1"], "ordinal2")


def _item_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "work_items").select("item_id", *KEY).distinct()
