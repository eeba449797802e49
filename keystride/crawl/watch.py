"""Conflict detection for concurrent runs of the same job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from keystride.sources.stored import StoredTable


class StaleRunError(RuntimeError):
    """Raised when another run has already logged the iteration that this run was about to log."""


class LogConflictDetector:
    """Detects conflicting log writes made after its creation. Create it before a run reads its resume points.

    This is an optimistic check, not a lock: two runs that check concurrently can both proceed to write.
    """

    def __init__(self, log: StoredTable):
        self._log = log
        self._known = log.changes()
        self._own_changes = 0

    def note_own_change(self) -> None:
        """Record an append by the current run so that it does not trigger a log scan."""
        self._own_changes += 1

    def refuse_if_overtaken(
        self, iterations: DataFrame, job_filter: Column | None = None
    ) -> None:
        """Like ``refuse_if_logged``, but skip the scan unless another writer has modified the log."""
        changes = self._log.changes()
        if len(changes - self._known) > self._own_changes:
            self.refuse_if_logged(iterations, job_filter)
        self._known, self._own_changes = changes, 0

    def refuse_if_logged(
        self, iterations: DataFrame, job_filter: Column | None = None
    ) -> None:
        """Raise if a ``job_id`` has a log row at or beyond its ``iteration_num``. ``job_filter`` prunes the scan."""
        max_iterations = (
            self._log.read(key_filter=job_filter)
            .groupBy("job_id")
            .agg(F.max("iteration_num").alias("highest"))
        )
        if (
            stale := iterations.join(max_iterations, "job_id")
            .filter(col("highest") >= col("iteration_num"))
            .first()
        ):
            raise StaleRunError(
                f"job {stale.job_id} already has iteration {stale.iteration_num}; another run is ahead"
            )
