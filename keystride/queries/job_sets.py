"""Queries that operate on all registered crawl jobs for work_items at once."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from keystride.crawl.clock import ManualClock
from keystride.crawl.handlers import make_insert_handler
from keystride.crawl.job_set import JobSet
from keystride.crawl.repairs import LoggedChunks, RepairJob
from keystride.crawl.store import CrawlStore
from keystride.crawl.tasks import Workload, run_due_tasks
from keystride.crawl.waves import Handler, WaveRunner
from keystride.functions import tuple_text
from keystride.monitor.activity import resumed_chunks
from keystride.monitor.duration_model import DurationModel, deadline_risk
from keystride.operators.keys import key_type
from keystride.queries.shared import (
    AS_OF,
    CHUNK_SIZE,
    KEY,
    WORK_SOURCE,
    create_seeded_store,
    key_columns,
    create_store,
    create_table,
)
from keystride.sources.stored import StoredTable, quarantine
from keystride.sources.tables import read_table

COPY_HANDLER = "copy_entries"


def crawl_registered_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume every runnable job from a copy of the log, run it to completion, and return the new log rows."""
    items = read_table(spark, data_dir, "work_items")
    store = create_seeded_store(spark, data_dir, "registered", "crawl_iterations")
    job_set = JobSet.on(
        items,
        WORK_SOURCE,
        KEY,
        read_table(spark, data_dir, "crawl_jobs"),
        store.log.read(),
    )
    quarantine(
        job_set.not_runnable(),
        store.table("not_runnable"),
        f"jobs cannot run on {WORK_SOURCE}",
    )
    job_set.run(WaveRunner(store.log), _insert_keys_handler(store), throttle=False)
    return (
        store.log.read(col("key_count").isNotNull())
        .withColumn(
            "last", tuple_text.to_struct(col("chunk_last_tuple"), key_type(items, KEY))
        )
        .select(
            "job_id",
            "iteration_num",
            "resume_iteration_num",
            *key_columns("last"),
            "key_count",
        )
    )


def crawl_queued_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every due task in a copy of the queue, and return each task's outcome, key count and chunk count."""
    items = read_table(spark, data_dir, "work_items")
    store = create_seeded_store(
        spark, data_dir, "queued", "crawl_jobs", "crawl_iterations", "crawl_tasks"
    )
    workload = Workload(items, WORK_SOURCE, KEY, _insert_keys_handler(store))
    return run_due_tasks(
        store, [workload], WaveRunner(store.log, ManualClock(AS_OF)), throttle=False
    )


def next_page_per_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys in each runnable job's next chunk."""
    return _load_job_set(spark, data_dir).next_pages()


def exact_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each runnable job's progress, based on exact key counts."""
    return _load_job_set(spark, data_dir).progress()


def task_deadline_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which queued tasks will miss their deadlines, using pending chunks and logged chunk durations."""
    jobs, log, tasks = (
        read_table(spark, data_dir, name)
        for name in ("crawl_jobs", "crawl_iterations", "crawl_tasks")
    )
    model = DurationModel.fit(
        resumed_chunks(jobs, log).filter(col("secs") > 0),
        create_table(spark, "duration-model"),
    )
    queued_jobs = jobs.join(
        tasks.select(col("crawler_job_id").alias("job_id")).distinct(),
        "job_id",
        "left_semi",
    )
    job_set = JobSet.on(
        read_table(spark, data_dir, "work_items"), WORK_SOURCE, KEY, queued_jobs, log
    )
    job_progress = job_set.progress().unionByName(
        job_set.not_runnable(), allowMissingColumns=True
    )
    return deadline_risk(
        tasks, model.score(queued_jobs).join(job_progress, "job_id"), AS_OF
    )


def crawl_retrace_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each job, reprocess the keys that were added or changed after the job last fetched their chunk.

    Reprocessing runs as a separate job in a separate store, so the original logs are not modified.
    """
    items, jobs, log = (
        read_table(spark, data_dir, name)
        for name in ("work_items", "crawl_jobs", "crawl_iterations")
    )
    store = create_store(spark, "retrace")
    chunks = LoggedChunks(items, WORK_SOURCE, KEY, jobs, log)
    quarantine(
        chunks.unusable(),
        store.table("unusable_log_rows"),
        "log rows cover no key range",
    )
    outdated_keys = chunks.outdated_keys("arrived_ts").withColumnRenamed(
        "job_id", "retraced_job"
    )
    target = StoredTable(
        spark,
        f"{store.root}/target",
        outdated_keys.schema.toNullable(),
        ["retraced_job", *KEY],
    )
    handler = make_insert_handler(
        target, lambda wave: wave.rows(*outdated_keys.columns)
    )
    RepairJob(store, "retrace logged chunks", CHUNK_SIZE).crawl(
        outdated_keys, target.key, handler
    )
    return target.read().withColumnRenamed("retraced_job", "job_id")


def missed_work_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each key missing from work_targets as pending, already passed, or not covered by any copy job."""
    copy_jobs = _load_job_set(spark, data_dir, col("sproc_name") == COPY_HANDLER)
    return copy_jobs.explain_missing(read_table(spark, data_dir, "work_targets"))


def _load_job_set(
    spark: SparkSession, data_dir: str, job_filter: Column | None = None
) -> JobSet:
    items, jobs, log = (
        read_table(spark, data_dir, name)
        for name in ("work_items", "crawl_jobs", "crawl_iterations")
    )
    return JobSet.on(
        items,
        WORK_SOURCE,
        KEY,
        jobs if job_filter is None else jobs.filter(job_filter),
        log,
    )


def _insert_keys_handler(store: CrawlStore) -> Handler:
    return make_insert_handler(store.table("target", key=["job_id", *KEY]))
