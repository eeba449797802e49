"""Registration of individual jobs, and the naming convention that links thread jobs to their title."""

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    regexp_extract,
    regexp_replace,
    size,
    split,
    transform,
    when,
)

from keystride.crawl.store import CrawlStore, get_max_id
from keystride.functions import tuple_text
from keystride.functions.names import validate_alias
from keystride.sources.tables import SCHEMAS, create_literal_df

# Thread n of a title is the job named "<title> --- thread #<n>".
THREAD_SEPARATOR = " --- thread #"
MAX_THREADS = 255
# The registry stores these settings, but only one mode is supported: forward-only, with a fixed key count per chunk.
FIXED_SETTINGS = {"chunk_mode": "limit", "is_forward_only": 1, "skip_gaps": 1}


@dataclass(frozen=True)
class Job:
    """Configuration of a crawl job.

    Attributes:
        name: the job name, unique in the registry.
        source: the source to crawl, as ``schema.table`` or an unqualified view name.
        ordinals: the key columns, most significant first. Their values need not be unique.
        handler: the handler that processes the chunks, as ``schema.name``.
        chunk_size: the number of distinct keys per chunk.
        throttle_secs: the pause per processed chunk.
        start: the exclusive lower bound of the keys to crawl.
        end: the inclusive upper bound of the keys to crawl.
    """

    name: str
    source: str
    ordinals: Sequence[str]
    handler: str
    chunk_size: int
    throttle_secs: float | None = None
    start: Sequence[Any] | None = None
    end: Sequence[Any] | None = None

    def __post_init__(self) -> None:
        validate_alias(self.handler)
        if not self.ordinals or len({name.lower() for name in self.ordinals}) < len(
            self.ordinals
        ):
            raise ValueError(
                f"job {self.name!r} needs one or more distinct ordinals, not {self.ordinals}"
            )
        if self.chunk_size < 1 or (self.throttle_secs or 0) < 0:
            raise ValueError(
                f"job {self.name!r} needs a positive chunk size and no negative throttle"
            )
        _serialize_boundaries(self.ordinals, self.start, self.end)

    def registration(self, job_id: int) -> dict[str, Any]:
        """Return the job as a registry row."""
        workset_schema, _, workset_table = self.source.rpartition(".")
        sproc_schema, _, sproc_name = self.handler.rpartition(".")
        return {
            "job_id": job_id,
            "job_name": self.name,
            "workset_schema": workset_schema,
            "workset_table": workset_table,
            "sproc_schema": sproc_schema,
            "sproc_name": sproc_name,
            "ordinal_columns": json.dumps(list(self.ordinals), ensure_ascii=False),
            "chunk_min": self.chunk_size,
            "chunk_max": self.chunk_size,
            "throttle_secs": self.throttle_secs,
            **_serialize_boundaries(self.ordinals, self.start, self.end),
            **FIXED_SETTINGS,
        }


def register(store: CrawlStore, *jobs: Job) -> list[int]:
    """Register jobs atomically and return their ids. Raises ValueError on a duplicate name."""
    names = [job.name for job in jobs]
    name_exists = (
        store.jobs.exists()
        and not store.jobs.read(col("job_name").isin(names)).isEmpty()
    )
    if name_exists or len(set(names)) < len(names):
        raise ValueError(f"a job name is already in use among {names}")
    first_id = get_max_job_id(store) + 1
    rows = [job.registration(job_id) for job_id, job in enumerate(jobs, first_id)]
    store.jobs.append(
        create_literal_df(store.spark, rows, SCHEMAS["crawl_jobs"]).coalesce(1)
    )
    return [row["job_id"] for row in rows]


def register_threads(
    store: CrawlStore, job: Job, boundaries: Sequence[Sequence[Any] | None]
) -> list[int]:
    """Register one thread job per pair of consecutive boundaries, using the name of ``job`` as the title.

    ``EvenSplit.borders`` provides suitable boundaries. The first and last may be None, meaning unbounded.
    """
    if not 1 <= len(boundaries) - 1 <= MAX_THREADS:
        raise ValueError(
            f"a title has 1 to {MAX_THREADS} threads, not {len(boundaries) - 1}"
        )
    threads = [
        replace(
            job, name=f"{job.name}{THREAD_SEPARATOR}{thread_num}", start=start, end=end
        )
        for thread_num, (start, end) in enumerate(pairwise(boundaries))
    ]
    return register(store, *threads)


def set_boundaries(
    store: CrawlStore,
    job_name: str,
    start: Sequence[Any] | None,
    end: Sequence[Any] | None,
) -> None:
    """Replace both boundaries of a job; None means unbounded. The log is preserved, so the job never rewinds."""
    job = store.jobs.read(col("job_name") == job_name).first()
    if job is None:
        raise LookupError(f"job {job_name!r} is not registered")
    updated_job = job.asDict() | _serialize_boundaries(
        json.loads(job.ordinal_columns), start, end
    )
    store.jobs.upsert(
        create_literal_df(store.spark, [updated_job], SCHEMAS["crawl_jobs"])
    )


def _serialize_boundaries(
    ordinals: Sequence[str], start: Sequence[Any] | None, end: Sequence[Any] | None
) -> dict[str, Any]:
    for boundary in (start, end):
        if boundary is not None and (
            len(boundary) != len(ordinals) or None in boundary
        ):
            raise ValueError(
                f"{boundary} does not have one value for each of the ordinals {ordinals}"
            )
    return {
        "boundary_start_tuple": tuple_text.serialize(start),
        "boundary_end_tuple": tuple_text.serialize(end),
    }


def get_max_job_id(store: CrawlStore) -> int:
    """Return the maximum job id across all tables, so that a new job cannot inherit an orphaned log or task."""
    return max(
        get_max_id(store.jobs, "job_id"),
        get_max_id(store.log, "job_id"),
        get_max_id(store.tasks, "crawler_job_id"),
    )


def qualify_name(schema: str, name: str) -> str:
    """Return ``schema.name``, or just the name if the schema is empty."""
    return f"{schema}.{name}" if schema else name


def extract_thread_title(job_name: Column) -> Column:
    """Extract a thread job's title, or null if the name does not end in ``THREAD_SEPARATOR`` and digits."""
    suffix_pattern = re.escape(THREAD_SEPARATOR) + r"[0-9]+\z"
    return when(
        job_name.rlike(suffix_pattern), regexp_replace(job_name, suffix_pattern, "")
    )


def extract_thread_number(job_name: Column) -> Column:
    """Extract a thread job's number. Only the format used at registration, without leading zeros, matches."""
    return regexp_extract(
        job_name, re.escape(THREAD_SEPARATOR) + r"(0|[1-9][0-9]*)\z", 1
    ).try_cast("int")


def extract_title_prefixes(job_name: Column) -> Column:
    """Extract every name prefix followed by ``THREAD_SEPARATOR``. A title may itself contain the separator."""
    parts = split(job_name, re.escape(THREAD_SEPARATOR))
    leading_parts = F.slice(parts, 1, size(parts) - 1)
    return transform(
        leading_parts,
        lambda _, i: array_join(F.slice(parts, 1, i + 1), THREAD_SEPARATOR),
    )
