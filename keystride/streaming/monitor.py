"""Incrementally maintain a job progress table from the crawl log stream."""

from pyspark.sql import DataFrame

from keystride.monitor.progress import WORKER_KEY, job_progress, worker_spans
from keystride.sources.stored import StoredTable
from keystride.streaming.runner import StreamRunConfig, drain_batch, upsert_batch


def monitor_progress(
    log_stream: DataFrame, jobs: DataFrame, output_dir: str, config: StreamRunConfig
) -> StoredTable:
    """Consume a log stream, which may be out of order, and return the updated ``job_progress`` table.

    Spark's state store holds each worker's first and last row. After each micro-batch, progress is
    recomputed for the affected jobs.
    """
    spans_table = StoredTable(
        log_stream.sparkSession, f"{output_dir}/worker_spans", key=WORKER_KEY
    )
    progress_table = StoredTable(
        log_stream.sparkSession, f"{output_dir}/progress", key=["job_id"]
    )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        if spans_table.has(tag):
            drain_batch(batch_df)
        upsert_batch(spans_table, batch_df, tag)
        affected_job_ids = spans_table.read_change(tag).select("job_id").distinct()
        upsert_batch(
            progress_table,
            job_progress(jobs, spans_table.read(among=affected_job_ids)),
            tag,
        )

    config.drain(worker_spans(log_stream), process_batch, mode="update")
    return progress_table
