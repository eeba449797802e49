"""Retention pruning for the iteration log."""

from datetime import datetime

from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    lit,
    max_by,
    when,
)

from keystride.plans.joins import lookup_join
from keystride.sources.scratch import materialize, temporary_directory
from keystride.sources.stored import StoredTable


def prune_log(log: StoredTable, before: datetime) -> list[str]:
    """Delete log rows older than ``before``, preserving each job's resume point and progress estimate.

    Each job retains its latest iteration and the earliest iteration logged by the same worker. References to
    deleted rows are set to null. The operation is atomic and idempotent. Returns the result of ``StoredTable.purge``.
    """
    log_df = log.read()
    iteration_num = col("iteration_num")
    resume_num = col("resume_iteration_num")
    worker_ranges = log_df.groupBy("job_id", "process_id").agg(
        F.max(iteration_num).alias("latest"), F.min(iteration_num).alias("earliest")
    )
    required_iterations = worker_ranges.groupBy("job_id").agg(
        array(F.max("latest"), max_by("earliest", "latest")).alias("needed")
    )
    should_prune = coalesce(
        col("logged_ts") < lit(before), lit(False)
    ) & ~array_contains("needed", iteration_num)
    with temporary_directory(log.spark, "prune") as temp_dir:
        flagged_df = materialize(
            lookup_join(log_df, required_iterations, ["job_id"]).withColumn(
                "goes", should_prune
            ),
            f"{temp_dir}/judged",
        )
        pruned_df = flagged_df.filter("goes").select(
            "job_id", iteration_num.alias("linked"), lit(True).alias("link_is_gone")
        )
        # Rows with no resume reference join on their own iteration number to avoid skew on a null join key.
        retained_df = flagged_df.filter(~col("goes")).withColumn(
            "linked", coalesce(resume_num, iteration_num)
        )
        joined_df = lookup_join(retained_df, pruned_df, ["job_id", "linked"], "left")
        log.replace(
            joined_df.withColumn(
                "resume_iteration_num", when(col("link_is_gone").isNull(), resume_num)
            )
        )
    return log.purge()
