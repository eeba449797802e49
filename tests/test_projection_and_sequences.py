from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    lit,
    spark_partition_id,
)

from keystride.operators import sequences
from keystride.operators.projection import apply_aliases, existing_columns
from keystride.queries import keys
from keystride.sources.tables import read_table
from keystride.views import create_sequence_views
from tests.support import assert_rows_equal, create_df, get_query_plan


@pytest.fixture
def table(spark):
    return create_df(spark, [(1, 2, 3)], "Id int, `unit.price` int, `due date` int")


def test_existing_columns_preserves_requested_order_and_schema_case(table):
    column_names = '["DUE DATE", "gone", null, "unit.price", "id", "ID", "Id"]'
    selected_df = table.select(existing_columns(table, column_names, "a_", "_z"))
    assert selected_df.columns == [
        "a_due date_z",
        "a_unit.price_z",
        "a_Id_z",
        "a_Id_z__2",
        "a_Id_z__3",
    ]
    assert_rows_equal(selected_df, [(3, 2, 1, 1, 1)])


def test_aliases_are_applied_by_position_and_allow_spaces(table):
    selected_df = table.select(
        apply_aliases(["Id + 1", col("Id"), "`due date`"], '["next id", null]')
    )
    assert selected_df.columns == ["next id", "Id", "due date"]
    assert table.select(apply_aliases('["Id"]')).columns == ["Id"]


def test_rejects_backticks_in_aliases_and_affixes(table):
    for invalid_call in (
        lambda: apply_aliases(["Id"], ["a`b"]),
        lambda: existing_columns(table, ["Id"], prefix="`"),
        lambda: existing_columns(table, ["Id"], postfix="`"),
    ):
        with pytest.raises(ValueError, match="backtick"):
            invalid_call()


def test_read_table_raises_for_unknown_table(spark, sample_dir):
    with pytest.raises(LookupError, match="no table 'ledger'"):
        read_table(spark, sample_dir, "ledger")


@pytest.mark.parametrize(
    ("name", "size"), [("bool", 2), ("nibble", 16), ("tiny", 256), ("small", 65536)]
)
def test_sequence_view_contains_each_value_once(spark, name, size):
    create_sequence_views(spark)
    summary_df = spark.sql(
        f"SELECT min(v), max(v), count(*), count(DISTINCT v) FROM {name}_sequence"
    )
    assert_rows_equal(summary_df, [(0, size - 1, size, size)])


def test_key_grid_builds_cartesian_product_without_join(spark):
    grid_df = sequences.key_grid(spark, 5, 3)
    assert_rows_equal(grid_df, product(range(5), range(3)))
    assert "Join" not in get_query_plan(grid_df)


def test_expand_ranges_splits_large_range_across_partitions(spark):
    ranges_df = create_df(
        spark, [(-5, 99_994), (3, 3), (4, 3), (None, 3)], "low long, high long"
    )
    expanded_df = sequences.expand_ranges(ranges_df, col("low"), col("high"), "n")
    by_range = expanded_df.withColumn("task", spark_partition_id()).groupBy("low")
    summary_df = by_range.agg(
        F.min("n"), F.max("n"), count("n"), count_distinct("n"), count_distinct("task")
    )
    assert_rows_equal(
        summary_df, [(-5, -5, 99_994, 100_000, 100_000, 2), (3, 3, 3, 1, 1, 1)]
    )


def test_table_alias_disambiguates_self_join_columns(table):
    joined_df = table.alias("left side").join(
        table.withColumn("due date", lit(9)).alias("right"), "Id"
    )
    selected_cols = [
        existing_columns(table, '["DUE DATE", "gone"]', alias=alias)[0]
        for alias in ("left side", "right")
    ]
    assert_rows_equal(joined_df.select(array(*selected_cols)), [([3, 9],)])
    with pytest.raises(ValueError, match="backtick"):
        existing_columns(table, ["id"], alias="a`b")


def test_jobs_resolve_column_names_against_file_schema(spark, sample_dir, tmp_path):
    for name in ("work_items", "work_targets"):
        modified_df = (
            read_table(spark, sample_dir, name)
            .drop("amount")
            .withColumn("Region_Code", lit("n"))
        )
        modified_df.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert keys.select_existing(spark, str(tmp_path)).columns == [
        "Region_Code",
        "ordinal1",
        "item_id",
    ]
    assert keys.select_affixed(spark, str(tmp_path)).columns[2:] == [
        "src_item_id",
        "written_ts_tgt",
    ]
    with pytest.raises(LookupError, match="no table"):
        keys.select_existing(spark, str(tmp_path / "elsewhere"))
