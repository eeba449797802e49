"""DuckDB reference queries that define the expected results for ``job_sets``, using brute-force range joins."""

from keystride.queries.shared_sql import (
    AS_OF,
    KEYS_CTE,
    LATEST_ITERATIONS_CTE,
    integers,
    strings,
)

_SHIFT = 2**64
_UNLIMITED = 2**127 - 1


def _place(first: str, second: str) -> str:
    """Return SQL that packs two 64-bit integers into one 128-bit integer, preserving sort order.

    The high-order term is added in two halves to avoid overflow.
    """
    half = f"{first}::HUGEINT * {_SHIFT // 2}"
    return f"({half} + ({second}::HUGEINT + {_SHIFT // 2}) + {half})"


def _pair(json_expr: str) -> str:
    return f"CASE WHEN len({integers(json_expr)}) = 2 THEN {integers(json_expr)} END"


_RANGES_CTE = f"""{KEYS_CTE}, {LATEST_ITERATIONS_CTE},
    parsed AS (
        SELECT *, {_pair("boundary_start_tuple")} AS s, {_pair("boundary_end_tuple")} AS e,
            {_pair("chunk_last_tuple")} AS l
        FROM crawl_jobs LEFT JOIN latest USING (job_id)
        WHERE workset_schema = 'app' AND workset_table = 'work_items' AND chunk_min > 0
            AND {strings("ordinal_columns")} = ['ordinal1', 'ordinal2']),
    runnable AS MATERIALIZED (
        SELECT job_id, chunk_min, sproc_name, iteration_num AS logged, s, {_place("s[1]", "s[2]")} AS low,
            {_place("e[1]", "e[2]")} AS high, {_place("l[1]", "l[2]")} AS reached
        FROM parsed
        WHERE (s IS NULL) = (boundary_start_tuple IS NULL) AND (e IS NULL) = (boundary_end_tuple IS NULL)
            AND (l IS NULL) = (chunk_last_tuple IS NULL)),
    placed AS MATERIALIZED (SELECT *, {_place("ordinal1", "ordinal2")} AS place FROM keys),
    covered AS (
        SELECT *, coalesce(place > reached, true) AS is_pending FROM runnable
        JOIN placed ON place >= coalesce(low, -{_UNLIMITED} - 1) AND place <= coalesce(high, {_UNLIMITED})
        WHERE place IS DISTINCT FROM low),
    pending AS (
        SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY place) AS pos FROM covered WHERE is_pending)"""

CRAWL_REGISTERED_JOBS = f"""
WITH {_RANGES_CTE}, chunks AS (
    SELECT job_id, coalesce(logged, CASE WHEN s IS NOT NULL THEN 1 END) AS base, (pos - 1) // chunk_min AS chunk,
        arg_max(ordinal1, pos) AS last_ordinal1, arg_max(ordinal2, pos) AS last_ordinal2, count(*) AS key_count
    FROM pending GROUP BY ALL)
SELECT job_id, coalesce(base, 0) + chunk + 1 AS iteration_num,
    coalesce(base + chunk, nullif(chunk, 0)) AS resume_iteration_num, last_ordinal1, last_ordinal2, key_count
FROM chunks
UNION ALL SELECT job_id, 1, NULL, s[1], s[2], 0 FROM runnable WHERE logged IS NULL AND s IS NOT NULL"""

CRAWL_QUEUED_TASKS = f"""
WITH {_RANGES_CTE}, work AS (
    SELECT job_id, count(*) AS key_count, count(DISTINCT (pos - 1) // chunk_min) AS chunk_count
    FROM pending GROUP BY ALL)
SELECT task_id, crawler_job_id,
    CASE WHEN crawler_job_id IS NULL THEN 'no_job' WHEN r.job_id IS NULL THEN 'failed' ELSE 'done' END AS outcome,
    coalesce(key_count, 0) AS key_count, coalesce(chunk_count, 0) AS chunk_count
FROM crawl_tasks LEFT JOIN runnable r ON r.job_id = crawler_job_id LEFT JOIN work w ON w.job_id = crawler_job_id
WHERE started_ts IS NULL AND wait_until_ts <= {AS_OF} AND deadline_ts > {AS_OF}"""

NEXT_PAGE_PER_JOB = f"""
WITH {_RANGES_CTE} SELECT job_id, pos AS page_pos, ordinal1, ordinal2 FROM pending WHERE pos <= chunk_min"""

EXACT_PROGRESS = f"""
WITH {_RANGES_CTE}, counts AS (
    SELECT job_id, r.chunk_min, count(place) AS total_keys, count(*) FILTER (is_pending) AS pending_keys
    FROM runnable r LEFT JOIN covered USING (job_id) GROUP BY ALL)
SELECT job_id, total_keys, pending_keys,
    ((pending_keys::HUGEINT + chunk_min - 1) // chunk_min)::BIGINT AS pending_chunks,
    100 * (total_keys - pending_keys) / nullif(total_keys, 0) AS pct_done
FROM counts"""

MISSED_WORK_CAUSES = f"""
WITH {_RANGES_CTE}, missing AS (SELECT * FROM keys ANTI JOIN work_targets USING (ordinal1, ordinal2))
SELECT ordinal1, ordinal2, count(job_id) AS covering_jobs,
    CASE WHEN bool_or(is_pending) THEN 'pending' WHEN count(job_id) > 0 THEN 'passed' ELSE 'uncovered' END AS cause
FROM missing LEFT JOIN (SELECT * FROM covered WHERE sproc_name = 'copy_entries') USING (ordinal1, ordinal2)
GROUP BY ALL"""

CRAWL_RETRACE_LOG = f"""
WITH arrivals AS MATERIALIZED (
    SELECT ordinal1, ordinal2, {_place("ordinal1", "ordinal2")} AS place,
        min(arrived_ts) AS first_ts, max(arrived_ts) AS last_ts
    FROM work_items WHERE ordinal1 IS NOT NULL AND ordinal2 IS NOT NULL GROUP BY ALL),
linked AS (
    SELECT i.*, if(i.resume_iteration_num IS NULL, boundary_start_tuple, earlier.chunk_last_tuple) AS opening
    FROM crawl_iterations i JOIN crawl_jobs USING (job_id)
    LEFT JOIN crawl_iterations earlier ON earlier.job_id = i.job_id AND earlier.iteration_num = i.resume_iteration_num
    WHERE workset_schema = 'app' AND workset_table = 'work_items'
        AND {strings("ordinal_columns")} = ['ordinal1', 'ordinal2']
        AND (i.resume_iteration_num IS NULL OR earlier.job_id IS NOT NULL)),
chunks AS MATERIALIZED (
    SELECT job_id, iteration_num, fetched_ts,
        coalesce({_place("s[1]", "s[2]")}, -{_UNLIMITED}) AS low, {_place("e[1]", "e[2]")} AS high
    FROM (SELECT *, {_pair("opening")} AS s, {_pair("chunk_last_tuple")} AS e FROM linked)
    WHERE e IS NOT NULL AND (s IS NULL) = (opening IS NULL)),
visits AS (
    FROM chunks JOIN arrivals ON place > low AND place <= high
    QUALIFY row_number() OVER (PARTITION BY job_id, place ORDER BY fetched_ts DESC, iteration_num DESC) = 1)
SELECT job_id, ordinal1, ordinal2, iteration_num AS visit_iteration_num,
    if(first_ts > fetched_ts, 'new', 'changed') AS reason
FROM visits WHERE last_ts > fetched_ts"""
