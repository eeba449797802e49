"""Validate job registrations against the column catalog and against each other."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    collect_list,
    concat,
    count,
    inline,
    lit,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from keystride.functions import json_values as J
from keystride.functions import tuple_text
from keystride.plans.joins import lookup_join
from keystride.plans.scan import Fold, OrderedScan, preceding_max, running_count
from keystride.sources.scratch import materialize

_SOURCE_KEY = ["workset_schema", "workset_table"]
_WORKLOAD_KEY = [*_SOURCE_KEY, "sproc_schema", "sproc_name", "ordinal_columns"]
# For equal keys, end edges sort before start edges so adjacent ranges do not count as overlapping.
_EDGE_ORDER = ["key", "is_start", "job_id"]


def resolve_columns(jobs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``source_exists``, ``found_columns`` (using the catalog's casing) and ``missing_columns``.

    Matching is ASCII case-insensitive, and both lists preserve the requested order and duplicates.
    Jobs that share a source and a column list are resolved once.
    """
    catalog_columns = catalog.select(
        col("table_schema").alias("workset_schema"),
        col("table_name").alias("workset_table"),
        "column_name",
    )
    name_lookup = catalog_columns.groupBy(
        *_SOURCE_KEY, _ascii_lower(col("column_name")).alias("folded")
    ).agg(F.min("column_name").alias("spelling"))
    request_key = [*_SOURCE_KEY, "ordinal_columns"]
    names = array_compact(
        transform(J.native_array_elements(col("ordinal_columns")), J.string_value)
    )
    requested = (
        jobs.select(*request_key)
        .distinct()
        .select(*request_key, posexplode_outer(names).alias("at", "name"))
    )
    name = col("name")
    catalog_name = col("spelling")

    def collect_ordered(value: Column) -> Column:
        pairs = collect_list(
            when(value.isNotNull(), struct("at", value.alias("value")))
        )
        return sort_array(pairs)["value"]

    resolved = (
        lookup_join(
            requested.withColumn("folded", _ascii_lower(name)),
            name_lookup,
            [*_SOURCE_KEY, "folded"],
            "left",
        )
        .groupBy(*request_key)
        .agg(
            collect_ordered(catalog_name).alias("found_columns"),
            collect_ordered(when(catalog_name.isNull(), name)).alias("missing_columns"),
        )
    )
    sources = catalog_columns.select(
        *_SOURCE_KEY, lit(True).alias("source_exists")
    ).distinct()
    flagged_jobs = lookup_join(jobs, sources, _SOURCE_KEY, "left").fillna(
        {"source_exists": False}
    )
    return lookup_join(flagged_jobs, resolved, request_key, like=jobs)


def validate_registrations(jobs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add each job's ``verdict``: 'ok', or the first error that would cause a failed or incorrect crawl."""
    start = col("boundary_start_tuple")
    end = col("boundary_end_tuple")
    ordinal_count = size("ordinals")

    def is_invalid_boundary(boundary: Column) -> Column:
        return boundary.isNotNull() & ~tuple_text.length(boundary).eqNullSafe(
            ordinal_count
        )

    has_duplicates = (
        size(array_distinct(transform("ordinals", _ascii_lower))) < ordinal_count
    )
    verdict = (
        when(~col("source_exists"), "unknown_source")
        .when(col("ordinals").isNull() | has_duplicates, "bad_ordinals")
        .when(size("missing_columns") > 0, "unknown_column")
        .when(concat("sproc_schema", "sproc_name").contains("`"), "bad_handler")
        .when(col("chunk_min") < 1, "bad_chunk")
        .when(is_invalid_boundary(start) | is_invalid_boundary(end), "bad_boundary")
        .when(tuple_text.sort_key(start) >= tuple_text.sort_key(end), "empty_range")
        .otherwise("ok")
    )
    resolved = resolve_columns(jobs, catalog).withColumn(
        "ordinals", tuple_text.parse_strings(col("ordinal_columns"))
    )
    return resolved.select(*jobs.columns, verdict.alias("verdict"))


def range_overlaps(jobs: DataFrame) -> DataFrame:
    """Return ``peer_count`` (other jobs with the same workload) and ``overlap_count`` per job with a valid range.

    The overlap count is the number of peers that start before the job ends, minus those that end before
    it starts. Both are running counts over the sorted boundaries, which avoids a pairwise self-join.
    """
    ranges = _valid_ranges(jobs)
    overlap_count = (
        F.sum(when(col("is_start"), -col("ends")).otherwise(col("starts"))) - 1
    )
    overlaps = (
        _sweep_edges(ranges)
        .groupBy("job_id", *_WORKLOAD_KEY)
        .agg(overlap_count.alias("overlap_count"))
    )
    peers = ranges.groupBy(*_WORKLOAD_KEY).agg((count("*") - 1).alias("peer_count"))
    return lookup_join(overlaps, peers, _WORKLOAD_KEY, like=ranges).select(
        "job_id", "peer_count", "overlap_count"
    )


def range_gaps(jobs: DataFrame) -> DataFrame:
    """Find uncovered key ranges between jobs with the same workload.

    A gap runs from the end boundary of ``after_job_id`` (exclusive) to the start boundary of
    ``before_job_id`` (inclusive), so its two tuples can be registered unchanged to close it.
    """
    edge = struct(*_EDGE_ORDER, "boundary")
    edges = _sweep_edges(_valid_ranges(jobs), previous=preceding_max(edge))
    is_coverage_start = col("is_start") & (col("starts") == col("ends") + 1)
    return edges.filter(is_coverage_start & (col("previous.key") < col("key"))).select(
        col("previous.job_id").alias("after_job_id"),
        col("job_id").alias("before_job_id"),
        col("previous.boundary").alias("gap_start_tuple"),
        col("boundary").alias("gap_end_tuple"),
    )


def _valid_ranges(jobs: DataFrame) -> DataFrame:
    """Return start and end edges for jobs whose boundaries are null or valid tuples, with start < end."""

    def build_edge(name: str, unbounded_key: str, is_start: bool) -> Column:
        key = when(col(name).isNull(), unbounded_key).otherwise(
            tuple_text.sort_key(col(name))
        )
        return struct(
            key.alias("key"),
            lit(is_start).alias("is_start"),
            col(name).alias("boundary"),
        )

    start = build_edge(
        "boundary_start_tuple", tuple_text.MIN_SORT_KEY, is_start=True
    ).alias("start")
    end = build_edge(
        "boundary_end_tuple", tuple_text.MAX_SORT_KEY, is_start=False
    ).alias("end")
    return materialize(jobs.select("job_id", *_WORKLOAD_KEY, start, end)).filter(
        col("start.key") < col("end.key")
    )


def _sweep_edges(ranges: DataFrame, **extra_folds: Fold) -> DataFrame:
    """Explode each range into two edges and add running ``starts`` and ``ends`` counts per workload."""
    edges = ranges.select("job_id", *_WORKLOAD_KEY, inline(array("start", "end")))
    counts = {
        "starts": running_count(col("is_start")),
        "ends": running_count(~col("is_start")),
    }
    return OrderedScan(edges, _EDGE_ORDER, _WORKLOAD_KEY).run(
        edges, counts | extra_folds
    )


def _ascii_lower(name: Column) -> Column:
    return translate(name, ascii_uppercase, ascii_lowercase)
