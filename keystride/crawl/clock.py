"""The time source for deadlines, throttles and log timestamps."""

import time
from datetime import UTC, datetime, timedelta


class Clock:
    """The system wall clock."""

    def now(self) -> datetime:
        """Return the current time as a timezone-aware UTC datetime."""
        return datetime.now(UTC)

    def sleep(self, seconds: float) -> None:
        """Sleep for the given number of seconds."""
        time.sleep(seconds)

    def is_past(self, deadline: datetime | None) -> bool:
        """Return whether the deadline is set and has passed."""
        return deadline is not None and self.now() > deadline.astimezone(UTC)


class ManualClock(Clock):
    """A clock that advances only when ``sleep`` is called, making runs with deadlines deterministic."""

    def __init__(self, start: datetime):
        self._now = start.astimezone(UTC)

    def now(self) -> datetime:
        return self._now

    def sleep(self, seconds: float) -> None:
        self._now += timedelta(seconds=seconds)
