"""DuckDB reference queries that define the expected results of the jobs in ``monitoring``."""

from keystride.queries.shared_sql import (
    AS_OF,
    LATEST_ITERATIONS_CTE,
    tuple_sort_key,
    elements,
    folded,
    lead,
    seconds,
    string,
)

JOB_PROGRESS_CTE = f"""{LATEST_ITERATIONS_CTE},
    earliest AS (
        SELECT i.* FROM crawl_iterations i JOIN latest l USING (job_id, process_id)
        WHERE i.iteration_num < l.iteration_num
        QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY i.iteration_num) = 1),
    progress AS (
        SELECT job_id, l.iteration_num, job_name, chunk_min AS chunk_size, boundary_start_tuple, boundary_end_tuple,
            l.chunk_last_tuple, l.process_id,
            {seconds("l.started_ts", "l.fetched_ts")} AS fetch_chunk_secs,
            {seconds("l.fetched_ts", "l.logged_ts")} AS exec_chunk_secs,
            {seconds("l.logged_ts", AS_OF)} AS lastdone_chunk_secs,
            {seconds("e.logged_ts", "l.logged_ts")} AS est_sample_secs,
            ({lead("l.chunk_last_tuple")} - {lead("e.chunk_last_tuple")})::DOUBLE AS est_sample_size,
            ({lead("boundary_end_tuple")} - {lead("l.chunk_last_tuple")})::DOUBLE AS prefix_remaining_size,
            100 * ({lead("l.chunk_last_tuple")} - {lead("boundary_start_tuple")})::DOUBLE
                / nullif({lead("boundary_end_tuple")} - {lead("boundary_start_tuple")}, 0) AS approx_pct_progress,
            prefix_remaining_size / nullif(est_sample_size, 0) * est_sample_secs AS approx_remaining_secs
        FROM crawl_jobs JOIN latest l USING (job_id) LEFT JOIN earliest e USING (job_id))"""

PROGRESS_REPORT = (
    f"WITH {JOB_PROGRESS_CTE} SELECT * EXCLUDE (job_id, iteration_num) FROM progress"
)

RESUME_POINTS = f"""
WITH {LATEST_ITERATIONS_CTE}, candidates AS (
    SELECT *, {tuple_sort_key("boundary_start_tuple")} AS s, {tuple_sort_key("chunk_last_tuple")} AS l,
        CASE WHEN s IS NULL AND l IS NULL THEN 'none' WHEN l IS NULL OR s > l THEN 'boundary' ELSE 'log' END AS origin
    FROM crawl_jobs LEFT JOIN latest USING (job_id))
SELECT job_id,
    CASE origin WHEN 'log' THEN chunk_last_tuple WHEN 'boundary' THEN boundary_start_tuple END AS resume_tuple,
    origin AS resume_from, iteration_num AS resume_iteration_num, coalesce(iteration_num, 0) + 1 AS next_iteration_num,
    iteration_num IS NULL AND origin = 'boundary' AS logs_boundary
FROM candidates"""

THREAD_FAMILY_PROGRESS = f"""
WITH {LATEST_ITERATIONS_CTE}, threads AS (
    SELECT job_id, regexp_extract(job_name, '(?s)^(.*) --- thread #[0-9]+$', 1) AS title,
        {lead("boundary_end_tuple")} - {lead("boundary_start_tuple")} AS width,
        least(greatest(coalesce({lead("chunk_last_tuple")} - {lead("boundary_start_tuple")}, 0), 0), width) AS done,
        (SELECT max(logged_ts) FROM crawl_iterations i WHERE i.job_id = j.job_id) AS logged_at
    FROM crawl_jobs j LEFT JOIN latest USING (job_id) WHERE regexp_matches(job_name, ' --- thread #[0-9]+$'))
SELECT title, count(*) AS thread_count, count(logged_at) AS logged_threads,
    100 * sum(done)::DOUBLE / sum(width)::DOUBLE AS pct_progress,
    first(job_id ORDER BY width - done DESC, job_id) AS slowest_job_id, max(logged_at) AS last_logged_ts
FROM threads WHERE width > 0 GROUP BY title"""

PROGRESS_TREND_FIT = f"""
WITH {LATEST_ITERATIONS_CTE}, points AS (
    SELECT job_id, {lead("i.chunk_last_tuple")} AS y, (epoch_us(i.logged_ts) - epoch_us(l.logged_ts))::HUGEINT AS x,
        {lead("boundary_end_tuple")} - {lead("l.chunk_last_tuple")} AS remaining
    FROM crawl_iterations i JOIN latest l USING (job_id, process_id) JOIN crawl_jobs USING (job_id)),
fits AS (
    SELECT job_id, remaining, count(*) AS n,
        1e6 * (n * sum(x * y) - sum(x) * sum(y)) / (n * sum(x * x) - sum(x) * sum(x)) AS lead_per_sec
    FROM points WHERE y IS NOT NULL GROUP BY job_id, remaining HAVING count(DISTINCT x) >= 3)
SELECT job_id, n AS point_count, lead_per_sec,
    CASE WHEN lead_per_sec > 0 THEN remaining / lead_per_sec END AS remaining_secs
FROM fits"""

REMAINING_TIME_BACKTEST = f"""
WITH points AS (SELECT *, {lead("chunk_last_tuple")} AS y FROM crawl_iterations)
SELECT job_id, iteration_num,
    (last(y) OVER span - y) / nullif(y - first(y) OVER span, 0) * {seconds("first(logged_ts) OVER span", "logged_ts")}
        AS estimated_secs,
    {seconds("logged_ts", "last(logged_ts) OVER span")} AS actual_secs
FROM points WHERE y IS NOT NULL
WINDOW span AS (
    PARTITION BY job_id, process_id ORDER BY iteration_num ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY iteration_num NOT IN (first(iteration_num) OVER span, last(iteration_num) OVER span)"""

LOG_CHECK_ENUMERATED = """
SELECT job_id, iteration_num,
    coalesce(resume_iteration_num = iteration_num - 1, iteration_num = 1) AS is_consecutively_enumerated,
    EXISTS (SELECT 1 FROM crawl_iterations p WHERE p.job_id = i.job_id AND p.iteration_num = i.iteration_num - 1)
        AS has_previous
FROM crawl_iterations i"""

LOG_CHECK_EXECUTED = f"""
WITH log AS MATERIALIZED (SELECT job_id, iteration_num, {tuple_sort_key("chunk_last_tuple")} AS t FROM crawl_iterations)
SELECT i.job_id, i.iteration_num, count(o.job_id) AS between_count, count(o.job_id) = 0 AS is_consecutively_executed
FROM log i LEFT JOIN log p ON p.job_id = i.job_id AND p.iteration_num = i.iteration_num - 1
LEFT JOIN log o ON o.job_id = i.job_id AND o.t >= p.t AND o.t <= i.t
    AND o.iteration_num <> i.iteration_num AND o.iteration_num <> p.iteration_num
GROUP BY ALL"""

RESUME_CHAINS = f"""
WITH RECURSIVE {LATEST_ITERATIONS_CTE},
links AS (
    SELECT i.job_id, i.iteration_num, i.resume_iteration_num, p.iteration_num AS parent
    FROM crawl_iterations i LEFT JOIN crawl_iterations p
    ON p.job_id = i.job_id AND p.iteration_num = i.resume_iteration_num AND p.iteration_num < i.iteration_num),
down AS (
    SELECT job_id, iteration_num, iteration_num AS root_iteration_num, 0::BIGINT AS chain_depth,
        resume_iteration_num IS NOT NULL AS is_broken
    FROM links WHERE parent IS NULL
    UNION ALL
    SELECT l.job_id, l.iteration_num, root_iteration_num, chain_depth + 1, is_broken
    FROM down d JOIN links l ON l.job_id = d.job_id AND l.parent = d.iteration_num),
live AS (
    SELECT job_id, iteration_num FROM latest
    UNION ALL SELECT job_id, parent FROM live JOIN links USING (job_id, iteration_num) WHERE parent IS NOT NULL)
SELECT d.*, l.job_id IS NOT NULL AS on_live_chain
FROM down d LEFT JOIN live l ON l.job_id = d.job_id AND l.iteration_num = d.iteration_num"""

LOG_RUNS = f"""
WITH paired AS (
    SELECT *, process_id IS DISTINCT FROM lag(process_id) OVER job AS begins,
        {seconds("lag(logged_ts) OVER job", "started_ts")} AS pause
    FROM crawl_iterations WINDOW job AS (PARTITION BY job_id ORDER BY iteration_num)),
runs AS (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY job_id ORDER BY iteration_num) AS run_num FROM paired)
SELECT job_id, run_num, process_id, min(iteration_num) AS first_iteration_num, max(iteration_num) AS last_iteration_num,
    count(*) AS log_rows, sum(epoch_us(fetched_ts) - epoch_us(started_ts)) / 1e6 AS fetch_secs,
    sum(epoch_us(logged_ts) - epoch_us(fetched_ts)) / 1e6 AS exec_secs, max(pause) FILTER (begins) AS pause_secs
FROM runs GROUP BY job_id, run_num, process_id"""

TASK_STATUS = f"""
WITH tasks AS (
    SELECT task_id, job_name, CASE
        WHEN started_ts IS NULL AND deadline_ts <= {AS_OF} THEN 'expired'
        WHEN started_ts IS NULL AND wait_until_ts > {AS_OF} THEN 'waiting'
        WHEN started_ts IS NULL THEN 'available'
        WHEN error_occurred <> 0 THEN 'failed'
        WHEN ended_ts IS NOT NULL THEN 'done'
        WHEN deadline_ts < {AS_OF} THEN 'overdue'
        ELSE 'running' END AS status,
        greatest(t.started_ts, (SELECT max(logged_ts) FROM crawl_iterations i WHERE i.job_id = crawler_job_id)) AS alive
    FROM crawl_tasks t LEFT JOIN crawl_jobs ON job_id = crawler_job_id)
SELECT task_id, job_name, status,
    CASE WHEN status IN ('running', 'overdue') THEN {seconds("alive", AS_OF)} END AS silent_secs
FROM tasks"""

LOAD_BY_HOUR_OF_WEEK = """
WITH hours AS (
    SELECT workset_schema, unnest(range(168))::INT AS week_hour FROM (SELECT DISTINCT workset_schema FROM crawl_jobs)),
log AS (
    SELECT workset_schema, job_id, make_timestamp(epoch_us(logged_ts)) AS utc,
        (isodow(utc) - 1) * 24 + hour(utc) AS week_hour, greatest(epoch_us(logged_ts) - epoch_us(started_ts), 0) AS busy
    FROM crawl_iterations JOIN crawl_jobs USING (job_id))
SELECT workset_schema, hours.week_hour, count(job_id) AS log_rows, count(DISTINCT job_id) AS job_count,
    coalesce(sum(busy), 0) / 1e6 AS busy_secs
FROM hours LEFT JOIN log USING (workset_schema, week_hour) GROUP BY ALL"""

RESOLVE_JOB_COLUMNS = f"""
WITH sources AS (
    SELECT table_schema AS workset_schema, table_name AS workset_table, list(column_name) AS known
    FROM catalog_columns GROUP BY ALL),
matched AS (
    SELECT job_id, known, list_transform(
        list_filter(list_transform({elements("ordinal_columns")}, lambda e: {string("e")}), lambda n: n IS NOT NULL),
        lambda n: {{'name': n,
            'found': list_min(list_filter(known, lambda k: {folded("k")} = {folded("n")}))}}) AS names
    FROM crawl_jobs LEFT JOIN sources USING (workset_schema, workset_table))
SELECT job_id, known IS NOT NULL AS source_exists,
    coalesce([n.found FOR n IN names IF n.found IS NOT NULL], []) AS found_columns,
    coalesce([n.name FOR n IN names IF n.found IS NULL], []) AS missing_columns
FROM matched"""

_RANGES_CTE = f"""ranges AS MATERIALIZED (
    SELECT *, [workset_schema, workset_table, sproc_schema, sproc_name, ordinal_columns] AS work,
        if(boundary_start_tuple IS NULL, [''], {tuple_sort_key("boundary_start_tuple")}) AS s,
        if(boundary_end_tuple IS NULL, ['2'], {tuple_sort_key("boundary_end_tuple")}) AS e
    FROM crawl_jobs)"""

JOB_RANGE_GAPS = f"""
WITH {_RANGES_CTE}, proper AS (SELECT * FROM ranges WHERE s < e)
SELECT DISTINCT ON (work, b.s) a.job_id AS after_job_id, b.job_id AS before_job_id,
    a.boundary_end_tuple AS gap_start_tuple, b.boundary_start_tuple AS gap_end_tuple
FROM proper a JOIN proper b USING (work)
WHERE a.e < b.s AND NOT EXISTS (SELECT 1 FROM proper c WHERE c.work = b.work AND c.s < b.s AND c.e >= b.s)
ORDER BY b.job_id, a.e DESC, a.job_id DESC"""

JOB_RANGE_OVERLAPS = f"""
WITH {_RANGES_CTE}
SELECT a.job_id, count(*) - 1 AS peer_count, count(*) FILTER (a.s < b.e AND b.s < a.e) - 1 AS overlap_count
FROM ranges a JOIN ranges b USING (work) WHERE a.s < a.e AND b.s < b.e GROUP BY a.job_id"""

DOUBLE_RUN_CHUNKS = """
WITH shared AS (
    SELECT a.job_id, a.iteration_num, a.process_id,
        epoch_us(greatest(a.started_ts, b.started_ts)) AS low, epoch_us(least(a.logged_ts, b.logged_ts)) AS high
    FROM crawl_iterations a JOIN crawl_iterations b ON a.job_id = b.job_id AND a.process_id <> b.process_id
    WHERE low < high),
pieces AS (
    SELECT *, max(high) OVER (
        PARTITION BY job_id, iteration_num ORDER BY low, high ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM shared)
SELECT job_id, iteration_num, process_id, sum(greatest(high - greatest(low, reach), 0)) / 1e6 AS overlap_secs
FROM pieces GROUP BY ALL"""

PEAK_CONCURRENCY = """
WITH chunks AS MATERIALIZED (
    SELECT workset_schema, started_ts, logged_ts FROM crawl_iterations JOIN crawl_jobs USING (job_id)),
levels AS (
    SELECT workset_schema, moment, count(*) AS under_way
    FROM (SELECT DISTINCT workset_schema, started_ts AS moment FROM chunks) JOIN chunks USING (workset_schema)
    WHERE started_ts <= moment AND moment < logged_ts GROUP BY ALL)
SELECT workset_schema, max(under_way) AS peak_chunks, first(moment ORDER BY under_way DESC, moment) AS peak_ts
FROM levels GROUP BY workset_schema"""
