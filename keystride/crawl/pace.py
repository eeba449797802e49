"""Adaptive batch sizing: the number of keys per job in the next wave."""

import math

from keystride.crawl.plan import Wave

# Maximum growth factor of a wave relative to the one whose throughput was measured.
_MAX_GROWTH = 64
# With many deadlines, one is always imminent. Only the latest may shorten a wave below this duration.
_MIN_SHARED_SECS = 60


class WaveSizer:
    """Chooses the wave sizes for one run.

    With ``fixed_keys``, every wave has about that many keys per job. Otherwise ``total_keys`` is split evenly
    across the jobs until all their remaining keys fit within it. In that mode, a deadline limits the first wave
    to a single chunk, and each later wave to what fits in the remaining time at the previous wave's throughput.
    """

    def __init__(self, total_keys: int, fixed_keys: int | None = None):
        self._total_keys = total_keys
        self._fixed_keys = fixed_keys
        self._affordable_keys = 1.0

    def wave_keys(
        self, job_count: int, has_deadline: bool, remaining_keys: float = math.inf
    ) -> int:
        """Return the keys per job for the next wave. Adaptive sizes are powers of two, to keep distinct sizes few."""
        if self._fixed_keys:
            return self._fixed_keys
        keys_per_job = (
            self._total_keys
            if remaining_keys <= self._total_keys
            else self._total_keys // max(job_count, 1)
        )
        if has_deadline:
            keys_per_job = int(min(keys_per_job, self._affordable_keys))
        return 1 << max(keys_per_job.bit_length() - 1, 0)

    def note(self, wave: Wave, elapsed_secs: float) -> None:
        """Update the size limit from a wave that took ``elapsed_secs``, including its throttle pause."""
        budget_secs = max(
            wave.least_secs_left - elapsed_secs,
            min(wave.secs_left - elapsed_secs, _MIN_SHARED_SECS),
        )
        self._affordable_keys = (
            wave.most_keys * min(budget_secs / elapsed_secs, _MAX_GROWTH)
            if elapsed_secs > 0
            else float("inf")
        )
