"""Crawl queries that run a single job or group of thread jobs, from registration to stored output."""

import hashlib
import logging
from contextlib import suppress
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct

from keystride.crawl import handlers
from keystride.crawl.clock import ManualClock
from keystride.crawl.crawler import Crawler, Source
from keystride.crawl.forward import run_periods
from keystride.crawl.jobs import Job, set_boundaries, register, register_threads
from keystride.crawl.plan import Wave
from keystride.crawl.repairs import RepairJob
from keystride.crawl.store import CrawlStore
from keystride.crawl.watch import StaleRunError
from keystride.crawl.waves import Handler, WaveRunner
from keystride.functions import tuple_text
from keystride.functions.numbers import exact_sum
from keystride.functions.times import utc_date
from keystride.functions.tuples import has_non_null_key
from keystride.operators.keys import distinct_keys, key_type, get_latest_rows
from keystride.operators.splits import EvenSplit, balanced_splits
from keystride.plans.joins import lookup_join
from keystride.queries.shared import (
    AS_OF,
    CHUNK_SIZE,
    END,
    KEY,
    START,
    THREAD_CHUNK_SIZE,
    THREADS,
    WORK_SOURCE,
    key_columns,
    create_store,
    with_product,
)
from keystride.sources.published import publish
from keystride.sources.scratch import materialize
from keystride.sources.stored import StoredTable, quarantine
from keystride.sources.tables import SCHEMAS, read_table

logger = logging.getLogger(__name__)

PRODUCT_JOB = Job(
    "multiply ordinals",
    WORK_SOURCE,
    KEY,
    "app.write_product",
    CHUNK_SIZE,
    throttle_secs=1e-6,
)
ARCHIVE_BEFORE = datetime(2025, 3, 15, tzinfo=UTC)
ACCOUNTS_PER_CHUNK = 80
# Shuffle data is about twice the size of the stored data, so purge in multiple passes to limit each shuffle.
PURGE_PASSES = 3

_CHUNK_COLUMNS = "job_id bigint, iteration_num bigint"


class InjectedCrash(RuntimeError):
    """Raised by ``crawl_crash_recovery`` to simulate a crash."""


def crawl_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a job, crawl all keys, and return each key's product and chunk number from the target."""
    store = create_store(spark, "crawl")
    target, handler = _create_product_target(store)
    register(store, PRODUCT_JOB)
    _build_crawler(
        store, PRODUCT_JOB, read_table(spark, data_dir, "work_items"), handler
    ).run(PRODUCT_JOB.name)
    return target.read().select(*KEY, "product", "iteration_num")


def crawl_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl a bounded key range and return the log, whose first row records the start boundary."""
    items = read_table(spark, data_dir, "work_items")
    store = create_store(spark, "bounded")
    job = replace(PRODUCT_JOB, start=START, end=END)
    register(store, job)
    _build_crawler(store, job, items, _create_product_target(store)[1]).run(job.name)
    return _typed_log(store, job, items).select(
        "iteration_num",
        "resume_iteration_num",
        "last_ordinal1",
        "last_ordinal2",
        "key_count",
    )


def crawl_deadline_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a job with an expired deadline, then a short deadline, then no deadline, and return the log.

    The log matches that of an uninterrupted run, except for ``run_num``, which is logged as the worker ID.
    """
    items = read_table(spark, data_dir, "work_items")
    store = create_store(spark, "deadline")
    _, handler = _create_product_target(store)
    register(store, PRODUCT_JOB)
    late_crawler = _build_crawler(
        store, PRODUCT_JOB, items, handler, worker=1, clock=ManualClock(AS_OF)
    )
    late_crawler.run(PRODUCT_JOB.name, deadline=AS_OF - timedelta(seconds=1))
    _run_first_wave(store, PRODUCT_JOB, items, handler, worker=2)
    _build_crawler(store, PRODUCT_JOB, items, handler, worker=3).run(PRODUCT_JOB.name)
    return _typed_log(store, PRODUCT_JOB, items).select(
        "iteration_num",
        "resume_iteration_num",
        "last_ordinal1",
        "last_ordinal2",
        "key_count",
        col("process_id").cast("int").alias("run_num"),
    )


def crawl_crash_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash after the middle chunk is written but before it is logged, then rerun the job.

    Returns each chunk's key range and its target and log row counts, showing that recovery adds no duplicates.
    """
    items = read_table(spark, data_dir, "work_items")
    store = create_store(spark, "recovery")
    target, handler = _create_product_target(store)
    middle_chunk = -(-distinct_keys(items, KEY).count() // (2 * CHUNK_SIZE))

    def write_then_crash(wave: Wave) -> None:
        handler(wave)
        if not wave.keys.filter(col("iteration_num") == middle_chunk).isEmpty():
            raise InjectedCrash(f"chunk {middle_chunk} is stored but not logged")

    register(store, PRODUCT_JOB)
    with suppress(InjectedCrash):
        wave_keys = max(middle_chunk - 1, 1) * CHUNK_SIZE
        _build_crawler(
            store, PRODUCT_JOB, items, write_then_crash, wave_keys=wave_keys
        ).run(PRODUCT_JOB.name)
    _build_crawler(store, PRODUCT_JOB, items, handler).run(PRODUCT_JOB.name)

    key = struct(*KEY)
    target_stats = target.read().groupBy("iteration_num")
    target_stats = target_stats.agg(
        F.min(key).alias("first"),
        F.max(key).alias("last"),
        count("*").alias("target_rows"),
    )
    log_counts = (
        store.log.read().groupBy("iteration_num").agg(count("*").alias("log_rows"))
    )
    chunks = target_stats.join(log_counts, "iteration_num", "full")
    return chunks.select(
        "iteration_num", *key_columns("first", "last"), "target_rows", "log_rows"
    )


def crawl_boundary_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a job over two successive key ranges, then unbounded, and return the run that processed each key.

    Crawls are forward-only, so keys before the first range and between the ranges are never processed.
    """
    items = read_table(spark, data_dir, "work_items")
    store = create_store(spark, "boundaries")
    target, handler = _create_product_target(store)
    job = replace(PRODUCT_JOB, start=START, end=END)
    register(store, job)
    _build_crawler(store, job, items, handler, worker=1).run(job.name)
    for run_num, (start, end) in {
        2: ((10100, 400), (16000, 0)),
        3: (None, None),
    }.items():
        set_boundaries(store, job.name, start, end)
        _build_crawler(store, job, items, handler, worker=run_num).run(job.name)

    processed_keys = target.read().join(store.log.read(), "iteration_num")
    return (
        distinct_keys(items, KEY)
        .join(processed_keys, list(KEY), "left")
        .select(*KEY, col("process_id").cast("int").alias("run_num"), "iteration_num")
    )


def crawl_parallel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the accounts evenly across eight thread jobs and run them in parallel against a shared target."""
    items = read_table(spark, data_dir, "work_items")
    store = create_store(spark, "parallel")
    target, handler = _create_product_target(store)
    job = replace(PRODUCT_JOB, chunk_size=THREAD_CHUNK_SIZE)
    job_ids = register_threads(
        store, job, EvenSplit.covering(items, KEY, THREADS).borders()
    )
    _build_crawler(store, job, items, handler).run_threads(job.name)
    thread_num = (col("job_id") - job_ids[0]).cast("int").alias("thread_num")
    return target.read().select(*KEY, "product", thread_num, "iteration_num")


def crawl_balanced_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl with up to eight threads balanced by key count, and return each thread's key and chunk counts.

    The first and last ranges are open-ended so that later runs also pick up keys above the current maximum.
    """
    items = read_table(spark, data_dir, "work_items")
    store = create_store(spark, "balanced")
    job = replace(PRODUCT_JOB, chunk_size=THREAD_CHUNK_SIZE)
    upper_bounds = sorted(
        tuple(split.end) for split in balanced_splits(items, KEY, THREADS).collect()
    )
    job_ids = register_threads(store, job, [None, *upper_bounds[:-1], None])
    _build_crawler(store, job, items, _create_product_target(store)[1]).run_threads(
        job.name
    )
    return (
        store.log.read(col("key_count") > 0)
        .groupBy((col("job_id") - job_ids[0]).cast("int").alias("thread_num"))
        .agg(F.sum("key_count").alias("key_count"), count("*").alias("chunk_count"))
    )


def crawl_daily_forward_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl by event time once per arrival date, and count the late-arriving rows that each run skips."""
    ordinals = ("event_ts", "item_id")
    job = Job("nightly entries", WORK_SOURCE, ordinals, "app.record_keys", CHUNK_SIZE)
    items = read_table(spark, data_dir, "work_items").withColumn(
        "run_date", utc_date("arrived_ts")
    )
    store = create_store(spark, "nightly")
    (job_id,) = register(store, job)
    handler = handlers.make_insert_handler(store.table("target", key=ordinals))
    runs = run_periods(
        items,
        ordinals,
        "run_date",
        job_id,
        job.chunk_size,
        WaveRunner(store.log),
        handler,
    )
    last_key_cols = [col("after")[name].alias(f"last_{name}") for name in ordinals]
    return runs.select(
        "run_date",
        "key_count",
        "chunk_count",
        "last_iteration_num",
        "skipped_count",
        *last_key_cols,
    )


def crawl_text_time_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl by category and event time, stop, resume from the serialized key in the log, and return the log."""
    job = Job(
        "entries by kind and time",
        WORK_SOURCE,
        ("category", "event_ts"),
        "app.record_keys",
        CHUNK_SIZE,
        1e-6,
    )
    items = read_table(spark, data_dir, "work_items")
    store = create_store(spark, "text-time")
    handler = handlers.make_insert_handler(store.table("target", key=job.ordinals))
    register(store, job)
    _run_first_wave(store, job, items, handler)
    _build_crawler(store, job, items, handler).run(job.name)
    return _typed_log(store, job, items).select(
        "iteration_num", "last_category", "last_event_ts", "key_count"
    )


def crawl_chunk_handler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a SHA-256 of each chunk's keys with a Python handler that needs the complete, sorted chunk."""

    def compute_checksum(keys: pa.Table) -> pa.Table:
        accounts, entries = (column.to_numpy().tolist() for column in keys.columns)
        text = ",".join(
            f"{account}:{entry}" for account, entry in zip(accounts, entries)
        )
        return pa.table(
            {
                "key_count": [keys.num_rows],
                "checksum": [hashlib.sha256(text.encode()).hexdigest()],
            }
        )

    job = Job("checksum keys", WORK_SOURCE, KEY, "app.checksum_keys", CHUNK_SIZE)
    store = create_store(spark, "checksums")
    result_schema = "key_count bigint, checksum string"
    target = store.table(
        "target", f"{_CHUNK_COLUMNS}, {result_schema}", ["job_id", "iteration_num"]
    )
    register(store, job)
    handler = handlers.make_chunk_handler(target, compute_checksum, result_schema)
    _build_crawler(store, job, read_table(spark, data_dir, "work_items"), handler).run(
        job.name
    )
    return target.read().drop("job_id")


def crawl_prefix_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl by the account key prefix so that no account spans chunks, and write per-account totals."""
    job = Job(
        "recount totals",
        WORK_SOURCE,
        ("ordinal1",),
        "app.recount_totals",
        ACCOUNTS_PER_CHUNK,
    )
    store = create_store(spark, "totals")
    schema = "ordinal1 bigint, iteration_num bigint, item_count bigint, entry_count bigint, amount_sum decimal(38,0)"
    totals = store.table("totals", schema, job.ordinals)

    def compute_totals(wave: Wave) -> DataFrame:
        entry_totals = (
            wave.rows("item_id", "ordinal2", "amount")
            .distinct()
            .groupBy("ordinal1", "iteration_num", "ordinal2")
            .agg(count("*").alias("items"), exact_sum(col("amount")).alias("amount"))
        )
        return entry_totals.groupBy("ordinal1", "iteration_num").agg(
            F.sum("items").alias("item_count"),
            count("ordinal2").alias("entry_count"),
            F.sum("amount").alias("amount_sum"),
        )

    register(store, job)
    _build_crawler(
        store,
        job,
        read_table(spark, data_dir, "work_items"),
        handlers.make_insert_handler(totals, compute_totals),
    ).run(job.name)
    return totals.read()


def crawl_joined_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl a view joining orders and lineitem by a composite key from both tables, and count rows per chunk."""
    orders = read_table(spark, data_dir, "orders").withColumnRenamed(
        "o_orderkey", "l_orderkey"
    )
    order_lines = lookup_join(
        read_table(spark, data_dir, "lineitem"), orders, ["l_orderkey"]
    )
    ordinals = ("o_custkey", "l_orderkey", "l_linenumber")
    job = Job(
        "count order lines",
        f"order_lines_{uuid4().hex}",
        ordinals,
        "sales.count_rows",
        CHUNK_SIZE,
    )
    store = create_store(spark, "joined-view")
    row_counts = store.table(
        "row_counts", "iteration_num bigint, row_count bigint", ["iteration_num"]
    )

    def count_rows(wave: Wave) -> None:
        row_counts.upsert(
            wave.rows().groupBy("iteration_num").agg(count("*").alias("row_count"))
        )

    register(store, job)
    order_lines.createTempView(job.source)
    try:
        Crawler(store, {job.handler: count_rows}).run(job.name)
    finally:
        spark.catalog.dropTempView(job.source)
    last_key_cols = [col(f"last_{name}").alias(f"last_{name[2:]}") for name in ordinals]
    chunks = _typed_log(store, job, order_lines).join(
        row_counts.read(), "iteration_num"
    )
    return chunks.select("iteration_num", *last_key_cols, "key_count", "row_count")


def crawl_upsert_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest row per key into a copy of work_targets, marking rows 'inserted', 'updated' or 'kept'."""
    job = Job("copy entries", WORK_SOURCE, KEY, "app.copy_entries", CHUNK_SIZE)
    store = create_store(spark, "upsert")
    target = store.table("target", key=KEY)
    target.append(
        read_table(spark, data_dir, "work_targets").withColumn(
            "merge_result", lit("kept")
        )
    )
    handler = handlers.make_upsert_handler(
        target,
        ["amount"],
        version="arrived_ts",
        tie_break="item_id",
        written="written_ts",
    )
    register(store, job)
    _build_crawler(store, job, read_table(spark, data_dir, "work_items"), handler).run(
        job.name
    )
    return target.read()


def crawl_backfill_missed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of work_targets by crawling only its missing keys, and return the inserted rows."""
    items = read_table(spark, data_dir, "work_items")
    store = create_store(spark, "backfill")
    target = store.table(
        "target", SCHEMAS["work_targets"] + ", iteration_num bigint", KEY
    )
    target.append(read_table(spark, data_dir, "work_targets"))
    RepairJob(store, "backfill entries", CHUNK_SIZE).backfill(
        _expected_target_rows(items), target
    )
    return target.read(col("iteration_num").isNotNull())


def crawl_sync_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync a copy of work_targets with work_items by crawling the keys where they differ.

    The copy is then purged and published as a regular table. Returns every key from either side with
    its sync result, its chunk number, and its values in the published table.
    """
    items = read_table(spark, data_dir, "work_items")
    store = create_store(spark, "sync")
    target = store.table("target", SCHEMAS["work_targets"], KEY)
    table_name = f"synced_entries_{uuid4().hex}"
    target.append(read_table(spark, data_dir, "work_targets"))
    null_key_rows = items.filter(~has_non_null_key(KEY)).select("item_id", *KEY)
    quarantine(
        null_key_rows,
        store.table("keyless"),
        "rows have a null ordinal and cannot be synced",
    )
    repair_job = RepairJob(store, "sync entries", CHUNK_SIZE)
    sync_results = repair_job.sync(
        materialize(_expected_target_rows(items)), target, ["amount"], compact=True
    )
    target.purge()
    publish(target.read(), table_name)
    synced_rows = (
        spark.table(table_name)
        .join(sync_results, list(KEY), "full")
        .fillna({"sync_result": "kept"})
    )
    return synced_rows.select(
        *KEY, "sync_result", "iteration_num", "amount", "written_ts"
    )


def crawl_double_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate two runs starting from the same position; the stale run is rejected and a third finishes the job.

    Returns the log with each chunk's target row count and run number, showing that the stale run added no rows.
    """
    items = read_table(spark, data_dir, "work_items")
    store = create_store(spark, "double-start")
    target, handler = _create_product_target(store)
    register(store, PRODUCT_JOB)
    stale_run = _build_crawler(store, PRODUCT_JOB, items, handler, worker=2).start(
        PRODUCT_JOB.name
    )
    _run_first_wave(store, PRODUCT_JOB, items, handler, worker=1)
    try:
        stale_run.finish()
    except StaleRunError as exc:
        logger.warning("the second start was refused: %s", exc)
    _build_crawler(store, PRODUCT_JOB, items, handler, worker=3).run(PRODUCT_JOB.name)

    target_counts = (
        target.read().groupBy("iteration_num").agg(count("*").alias("target_rows"))
    )
    run_num = col("process_id").cast("int").alias("run_num")
    chunks = _typed_log(store, PRODUCT_JOB, items).join(
        target_counts, "iteration_num", "left"
    )
    return chunks.select(
        "iteration_num",
        "resume_iteration_num",
        *key_columns("last"),
        "target_rows",
        run_num,
    )


def crawl_archive_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move old rows from a live copy of work_items to an archive; return live and archived row counts per item."""
    job = Job(
        "archive old entries",
        "app.old_entries",
        ("item_id",),
        "app.archive_rows",
        CHUNK_SIZE,
    )
    store = create_store(spark, "archive")
    live = store.table("live", SCHEMAS["work_items"], job.ordinals)
    archive = store.table(
        "archive", SCHEMAS["work_items"] + ", iteration_num bigint", job.ordinals
    )
    live.append(read_table(spark, data_dir, "work_items"))

    def read_old_entries() -> DataFrame:
        return live.read(col("event_ts") < lit(ARCHIVE_BEFORE)).unionByName(
            archive.read().drop("iteration_num")
        )

    register(store, job)
    _build_crawler(
        store, job, read_old_entries, handlers.make_archive_handler(live, archive)
    ).run(job.name)
    live.purge(PURGE_PASSES)
    is_archived = col("iteration_num").isNotNull()
    return (
        live.read()
        .unionByName(archive.read(), allowMissingColumns=True)
        .groupBy("item_id")
        .agg(
            count_if(~is_archived).alias("live_rows"),
            count_if(is_archived).alias("archived_rows"),
            F.max("iteration_num").alias("iteration_num"),
        )
    )


def _build_crawler(
    store: CrawlStore, job: Job, source: Source, handler: Handler, **options
) -> Crawler:
    """Build a crawler with the job's source and handler. All other state comes from the store."""
    return Crawler(store, {job.handler: handler}, {job.source: source}, **options)


def _create_product_target(store: CrawlStore) -> tuple[StoredTable, Handler]:
    target = store.table(
        "target",
        f"{_CHUNK_COLUMNS}, ordinal1 bigint, ordinal2 bigint, product decimal(38,0)",
        KEY,
    )
    return target, handlers.make_insert_handler(
        target, lambda wave: with_product(wave.keys)
    )


def _expected_target_rows(items: DataFrame) -> DataFrame:
    """Return the expected work_targets rows: the latest amount per key, with its arrival time as ``written_ts``."""
    latest_rows = get_latest_rows(
        items, KEY, ["arrived_ts", "item_id"], ["amount", "arrived_ts"]
    )
    return latest_rows.withColumnRenamed("arrived_ts", "written_ts")


def _run_first_wave(
    store: CrawlStore, job: Job, source: DataFrame, handler: Handler, **options
) -> None:
    """Run a throttled job with a deadline that expires during the throttle delay after its first wave."""
    _build_crawler(
        store, job, source, handler, clock=ManualClock(AS_OF), **options
    ).run(job.name, deadline=AS_OF)


def _typed_log(store: CrawlStore, job: Job, source: DataFrame) -> DataFrame:
    """Return the store's log with each chunk's last key parsed into typed ``last_<ordinal>`` columns."""
    last_key = tuple_text.to_struct(
        col("chunk_last_tuple"), key_type(source, job.ordinals)
    )
    return (
        store.log.read()
        .withColumn("last", last_key)
        .select("*", *key_columns("last", ordinals=job.ordinals))
    )
