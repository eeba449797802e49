from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, upper, when

from keystride.sources.published import publish
from keystride.sources.scratch import (
    generate_scratch_path,
    get_scratch_root,
    temporary_directory,
)
from keystride.sources.stored import StoredTable, quarantine
from tests.support import assert_rows_equal, create_df, get_query_plan, override_conf

SCHEMA = "k int, v string"


@pytest.fixture
def table(spark, tmp_path) -> StoredTable:
    return StoredTable(spark, str(tmp_path / "a table"), SCHEMA, ["k"])


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_df(spark, pairs, SCHEMA)


@pytest.fixture
def many_rows(spark):
    """Yield a DataFrame whose keys are below the broadcast threshold on disk but above it in memory."""
    with override_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "256k"}):
        yield spark.range(20_000).select(
            col("id").cast("int").alias("k"), lit("old").alias("v")
        )


def test_changes_apply_in_order_and_persist_across_instances(spark, table, rows):
    assert not table.exists() and table.read().isEmpty()
    table.append(rows((1, "a"), (1, "a"), (2, "b"), (3, "c"), (None, "n")))
    table.upsert(rows((2, "B"), (4, "D")))
    table.delete(rows((3, None), (4, None), (None, None)))
    table.insert_new(rows((1, "ignored"), (3, "back")))
    expected = [(1, "a"), (1, "a"), (2, "B"), (3, "back"), (None, "n")]
    assert_rows_equal(StoredTable(spark, table.path, key=["k"]).read(), expected)
    assert_rows_equal(table.read(col("v") == "b"), [])
    assert_rows_equal(table.read(key_filter=col("k") > 1), [(2, "B"), (3, "back")])

    table.compact()
    assert_rows_equal(table.read(), expected)
    assert len(table.superseded_folders()) == 4 and all(
        Path(folder).exists() for folder in table.superseded_folders()
    )


def test_failed_write_leaves_table_unchanged(spark, table, rows):
    table.append(rows((1, "a")))
    failing_df = spark.range(9).select(
        col("id").alias("k"), when(col("id") == 8, raise_error("lost")).alias("v")
    )
    with pytest.raises(PySparkException, match="lost"):
        table.replace(failing_df)
    assert_rows_equal(table.read(), [(1, "a")])
    table.append(rows((2, "b")))
    assert_rows_equal(table.read(), [(1, "a"), (2, "b")])


def test_read_snapshot_is_isolated_from_later_writes(table, rows):
    table.append(rows((1, "a")))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("v", upper("v")))
    assert_rows_equal(snapshot_df, [(1, "a")])
    assert_rows_equal(table.read(), [(1, "A")])


def test_tagged_append_is_idempotent(table, rows):
    table.append(rows((1, "a")), tag="load-1")
    table.append(rows((2, "b")), tag="load-1")
    assert_rows_equal(table.read(), [(1, "a")])
    with pytest.raises(ValueError, match="tag"):
        table.append(rows(), tag="../elsewhere")


def test_upsert_requires_key_columns(spark, tmp_path, rows):
    with pytest.raises(ValueError, match="needs a key"):
        StoredTable(spark, str(tmp_path)).upsert(rows())


def test_quarantine_appends_rows_and_logs_new_row_count(table, rows, caplog):
    quarantine(rows((1, "a")), table, "rows are odd")
    assert quarantine(rows((2, "b"), (3, "c")), table, "rows are odd") == 2
    assert table.read().count() == 3 and "2 rows are odd" in caplog.text


def test_temporary_directory_is_deleted_without_affecting_siblings(spark):
    sibling_dir = generate_scratch_path(spark, "kept")
    spark.range(1).write.parquet(sibling_dir)
    with temporary_directory(spark, "gone") as temp_dir:
        assert temp_dir.startswith(get_scratch_root(spark))
        spark.range(1).write.parquet(f"{temp_dir}/rows")
    assert spark.read.parquet(sibling_dir).count() == 1
    with pytest.raises(PySparkException, match="PATH_NOT_FOUND"):
        spark.read.parquet(f"{temp_dir}/rows")


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_scratch_root(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///x"}
            )
        )
        == "hdfs:///x"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_purge_deletes_only_files_from_current_run_and_preserves_tags(
    spark, table, rows
):
    table.append(rows((1, "a"), (2, "b")), tag="load-1")
    reopened_table = StoredTable(spark, table.path, SCHEMA, ["k"])
    reopened_table.delete(rows((2, None)))
    (remaining_dir,) = reopened_table.purge()
    assert remaining_dir.endswith("load-1") and Path(remaining_dir).exists()

    assert table.purge() == []
    assert_rows_equal(spark.read.parquet(table.path).select("k", "v"), [(1, "a")])
    table.replace(table.read())
    table.append(rows((1, "a"), (2, "b")), tag="load-1")
    assert_rows_equal(table.read(), [(1, "a")])


@pytest.mark.parametrize("change", [StoredTable.delete, StoredTable.upsert])
def test_changed_keys_are_broadcast_only_below_size_threshold(
    table, rows, many_rows, change
):
    table.append(many_rows.union(rows((1, "old"), (2, "old"), (None, "old"))))
    change(table, rows((0, "new")))
    assert "BroadcastExchange" in get_query_plan(table.read())

    change(table, many_rows.filter("k > 1").withColumn("v", lit("new")))
    assert "BroadcastExchange" not in get_query_plan(table.read())
    assert_rows_equal(
        table.read(col("v") == "old"), [(1, "old"), (1, "old"), (None, "old")]
    )


def test_insert_new_does_not_broadcast_large_existing_key_set(
    table, rows, many_rows, monkeypatch
):
    table.append(many_rows)
    appended_dfs = []
    monkeypatch.setattr(table, "append", appended_dfs.append)
    table.insert_new(rows((-1, "new"), (1, "ignored"), (None, "new")))
    assert "BroadcastExchange" not in get_query_plan(*appended_dfs)
    assert_rows_equal(*appended_dfs, [(-1, "new"), (None, "new")])


def test_multi_pass_purge_does_not_drop_or_duplicate_rows(spark, table, rows):
    retained_rows = [(k, "a") for k in range(20)] + [(1, "a"), (None, "n"), (None, "n")]
    table.append(
        rows(*retained_rows, *[(k, "gone") for k in range(20, 40)]), tag="load-1"
    )
    table.delete(rows(*[(k, None) for k in [*range(21, 40), None]]))
    table.upsert(rows((20, "new"), (21, "back")))
    with pytest.raises(ValueError, match="at least one pass"):
        table.purge(passes=0)

    assert table.purge(passes=3) == []
    assert len(table.changes()) == 1 and table.has("load-1")
    assert_rows_equal(
        spark.read.parquet(table.path).select("k", "v"),
        [*retained_rows, (20, "new"), (21, "back")],
    )


def test_purge_failure_in_last_pass_leaves_table_unchanged(
    spark, table, rows, monkeypatch
):
    table.append(rows((1, "a"), (2, "b"), (3, "c")))
    table.delete(rows((3, None)))
    pass_dfs = iter(
        [
            rows((1, "a")),
            spark.range(1).select(col("id").alias("k"), raise_error("lost").alias("v")),
        ]
    )
    monkeypatch.setattr(table, "read", lambda key_filter: next(pass_dfs))
    with pytest.raises(PySparkException, match="lost"):
        table.purge(passes=2)
    assert_rows_equal(
        StoredTable(spark, table.path, SCHEMA, ["k"]).read(), [(1, "a"), (2, "b")]
    )


def test_publish_replaces_table_only_when_validation_passes(spark, tmp_path, rows):
    publish(rows((1, "old"), (2, "old")), "entries", ["k"], str(tmp_path / "a folder"))
    published_dir = publish(
        rows((2, "new")), "entries", ["k"], str(tmp_path / "a folder")
    )
    for invalid_df in (rows((1, "a"), (1, "b")), rows((None, "a"))):
        with pytest.raises(ValueError, match="null or repeated"):
            publish(invalid_df, "entries", ["k"], str(tmp_path / "a folder"))
    assert_rows_equal(spark.table("entries"), [(2, "new")])
    assert_rows_equal(spark.read.parquet(published_dir), [(2, "new")])
    assert (
        "1 rows"
        in spark.sql("DESCRIBE EXTENDED entries")
        .filter("col_name = 'Statistics'")
        .first()
        .data_type
    )

    rows().createOrReplaceTempView("entries_view")
    with pytest.raises(ValueError, match="cannot be replaced"):
        publish(rows(), "entries_view")
