"""DuckDB reference queries for the jobs in ``control``."""

from keystride.queries.shared_sql import (
    LATEST_ITERATIONS_CTE,
    THREAD_SEPARATOR,
    tuple_sort_key,
    elements,
    folded,
    integers,
    strings,
)


def _requested_jobs_cte(job_kind: str, title_kind: str) -> str:
    return f"""addressed AS (
        SELECT r.*, job_id FROM job_requests r JOIN crawl_jobs
        ON (request_kind = '{job_kind}' AND job_name = target_name)
            OR (request_kind = '{title_kind}' AND starts_with(job_name, target_name || {THREAD_SEPARATOR})))"""


_LATEST_PER_JOB = "QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY requested_ts DESC, request_id DESC) = 1"

# Expected output of register_thread_jobs, excluding job IDs because any unused ID is valid.
THREADS_OF_SPLIT_REQUESTS = f"""
WITH sized AS (
    SELECT *, {integers("min_col_vals")} AS least_values,
        (boundary_high::HUGEINT - boundary_low + thread_count - 1) // nullif(thread_count, 0) AS width
    FROM split_requests WHERE COLUMNS(* EXCLUDE (throttle_secs)) IS NOT NULL),
valid AS (
    SELECT * FROM sized
    WHERE thread_count BETWEEN 1 AND 255 AND boundary_low < boundary_high AND least_values IS NOT NULL
        AND boundary_low + thread_count * width <= 9223372036854775807),
threads AS (
    SELECT *, title || {THREAD_SEPARATOR} || thread_num AS job_name
    FROM (SELECT *, unnest(range(thread_count))::INT AS thread_num FROM valid)),
accepted AS (
    SELECT request_id FROM valid
    WHERE request_id NOT IN (SELECT request_id FROM threads SEMI JOIN crawl_jobs USING (job_name))
    QUALIFY row_number() OVER (PARTITION BY title ORDER BY requested_ts, request_id) = 1)
SELECT job_name, request_id, thread_num, chunk_min::BIGINT AS chunk_min,
    [(boundary_low + thread_num * width)::BIGINT] || least_values[2:] AS start_tuple,
    [(boundary_low + (thread_num + 1) * width)::BIGINT] || least_values[2:] AS end_tuple
FROM threads SEMI JOIN accepted USING (request_id)"""

UPDATE_JOB_BOUNDARIES = f"""
WITH winners AS (
    SELECT job_id, r.* FROM job_requests r JOIN crawl_jobs ON job_name = target_name
    WHERE request_kind = 'set_boundaries'
        AND (r.boundary_start_tuple IS NULL OR {elements("r.boundary_start_tuple")} IS NOT NULL)
        AND (r.boundary_end_tuple IS NULL OR {elements("r.boundary_end_tuple")} IS NOT NULL)
    {_LATEST_PER_JOB})
SELECT job_id, job_name,
    if(request_id IS NULL, j.boundary_start_tuple, w.boundary_start_tuple) AS boundary_start_tuple,
    if(request_id IS NULL, j.boundary_end_tuple, w.boundary_end_tuple) AS boundary_end_tuple, request_id
FROM crawl_jobs j LEFT JOIN winners w USING (job_id)"""

ENQUEUE_TASKS = f"""
WITH {_requested_jobs_cte("enqueue_job", "enqueue_threads")},
blocked AS (
    SELECT request_id FROM addressed JOIN crawl_tasks ON crawler_job_id = job_id
    WHERE started_ts IS NOT NULL AND ended_ts IS NULL),
winners AS (SELECT * FROM addressed ANTI JOIN blocked USING (request_id)
    WHERE deadline_ts IS NOT NULL {_LATEST_PER_JOB})
SELECT task_id AS kept_task_id, NULL::BIGINT AS request_id, crawler_job_id, created_ts, wait_until_ts, deadline_ts,
    started_ts, ended_ts
FROM crawl_tasks ANTI JOIN winners ON crawler_job_id = job_id
UNION ALL SELECT NULL, request_id, job_id, requested_ts, requested_ts, deadline_ts, NULL, NULL FROM winners"""

RESET_JOB_LOGS = f"""
WITH {_requested_jobs_cte("reset_job", "reset_threads")}
SELECT job_id, iteration_num, resume_iteration_num, chunk_last_tuple, process_id, logged_ts
FROM crawl_iterations ANTI JOIN addressed USING (job_id)"""

DELETE_THREAD_JOBS = f"""
WITH doomed AS (
    SELECT job_id FROM crawl_jobs JOIN job_requests
    ON request_kind = 'delete_threads' AND starts_with(job_name, target_name || {THREAD_SEPARATOR})),
traces AS (
    SELECT job_id, job_name FROM crawl_jobs
    UNION ALL BY NAME SELECT job_id, iteration_num FROM crawl_iterations
    UNION ALL BY NAME SELECT crawler_job_id AS job_id, task_id FROM crawl_tasks WHERE crawler_job_id IS NOT NULL)
SELECT job_id, max(job_name) AS job_name, count(iteration_num) AS log_rows, count(task_id) AS task_rows
FROM traces ANTI JOIN doomed USING (job_id) GROUP BY job_id"""

VALIDATE_JOBS = f"""
WITH sources AS (
    SELECT table_schema AS workset_schema, table_name AS workset_table, list({folded("column_name")}) AS known
    FROM catalog_columns GROUP BY ALL),
parsed AS (
    SELECT *, list_transform({strings("ordinal_columns")}, lambda n: {folded("n")}) AS names,
        {tuple_sort_key("boundary_start_tuple")} AS s, {tuple_sort_key("boundary_end_tuple")} AS e
    FROM crawl_jobs LEFT JOIN sources USING (workset_schema, workset_table))
SELECT job_id, job_name, CASE
    WHEN known IS NULL THEN 'unknown_source'
    WHEN names IS NULL OR list_unique(names) < len(names) THEN 'bad_ordinals'
    WHEN NOT list_has_all(known, names) THEN 'unknown_column'
    WHEN contains(sproc_schema, '`') OR contains(sproc_name, '`') THEN 'bad_handler'
    WHEN chunk_min < 1 THEN 'bad_chunk'
    WHEN boundary_start_tuple IS NOT NULL AND len(s) IS DISTINCT FROM len(names) THEN 'bad_boundary'
    WHEN boundary_end_tuple IS NOT NULL AND len(e) IS DISTINCT FROM len(names) THEN 'bad_boundary'
    WHEN s >= e THEN 'empty_range'
    ELSE 'ok' END AS verdict
FROM parsed"""

LOAD_ITERATION_LOG = f"""
SELECT i.job_id, i.iteration_num, CASE
    WHEN j.job_id IS NULL THEN 'unknown_job'
    WHEN (len({tuple_sort_key("i.chunk_last_tuple")}) = len({elements("ordinal_columns")})) IS NOT TRUE THEN 'bad_tuple'
    WHEN i.resume_iteration_num IS NOT NULL AND p.job_id IS NULL THEN 'dangling_link'
    WHEN i.started_ts > i.fetched_ts OR i.fetched_ts > i.logged_ts THEN 'bad_times'
    ELSE 'ok' END AS verdict
FROM crawl_iterations i LEFT JOIN crawl_jobs j ON j.job_id = i.job_id
LEFT JOIN crawl_iterations p ON p.job_id = i.job_id AND p.iteration_num = i.resume_iteration_num"""

PRUNE_ITERATION_LOG = f"""
WITH {LATEST_ITERATIONS_CTE},
needed AS (
    SELECT job_id, unnest([min(i.iteration_num), max(i.iteration_num)]) AS iteration_num
    FROM crawl_iterations i JOIN latest USING (job_id, process_id) GROUP BY job_id),
gone AS (
    FROM crawl_iterations ANTI JOIN needed USING (job_id, iteration_num)
    WHERE logged_ts < TIMESTAMPTZ '2025-03-15 00:00:00+00')
SELECT kept.* REPLACE (if(gone.job_id IS NULL, kept.resume_iteration_num, NULL) AS resume_iteration_num)
FROM (FROM crawl_iterations ANTI JOIN gone USING (job_id, iteration_num)) kept
LEFT JOIN gone ON gone.job_id = kept.job_id AND gone.iteration_num = kept.resume_iteration_num"""
