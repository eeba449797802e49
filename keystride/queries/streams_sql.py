"""DuckDB reference queries over the full tables that define the expected final results of the jobs in ``streams``."""

from keystride.queries.arrays_sql import VALUE_ELEMENTS_CTE, is_number
from keystride.queries.monitoring_sql import JOB_PROGRESS_CTE
from keystride.queries.running_sql import running_calls_cte
from keystride.queries.shared_sql import KEYS_CTE, LATEST_ITEMS_CTE, PRODUCT

_ON_TIME_CALLS_CTE = running_calls_cte(
    "dbl_value", only="epoch_us(arrived_ts) - epoch_us(called_ts) <= 3600000000"
)

STREAM_CRAWL = f"WITH {KEYS_CTE} SELECT *, {PRODUCT} AS product FROM keys"

STREAM_DEADLINE_RESTART = f"WITH {LATEST_ITEMS_CTE} SELECT ordinal1, ordinal2, item_id, amount, row_count FROM newest"

STREAM_BEHIND_POSITION = """
WITH items AS (
    SELECT DISTINCT item_id, event_ts, date_trunc('hour', make_timestamp(epoch_us(arrived_ts))) AS arrival_hour,
        CASE WHEN event_ts IS NOT NULL THEN [epoch_us(event_ts), item_id] END AS key
    FROM work_items),
hours AS (
    SELECT arrival_hour,
        max(max(key)) OVER (ORDER BY arrival_hour ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
    FROM items GROUP BY arrival_hour)
SELECT item_id, event_ts,
    CASE WHEN key IS NULL THEN 'no_key' WHEN key <= reached THEN 'late' ELSE 'processed' END AS route
FROM items JOIN hours USING (arrival_hour)"""

STREAM_COUNTER = (
    f"WITH {_ON_TIME_CALLS_CTE} SELECT call_id, session_id, counter FROM running"
)

STREAM_ASSOC_MAX = f"""
WITH {_ON_TIME_CALLS_CTE}
SELECT DISTINCT ON (session_id) session_id, row_num AS call_count, holder.call_id AS holder_call_id,
    holder.dbl_value AS max_value, holder.assoc_int AS max_assoc_int, holder.assoc_json AS max_assoc_json
FROM running ORDER BY row_num DESC"""

STREAM_PROGRESS_MONITOR = f"""
WITH {JOB_PROGRESS_CTE}
SELECT job_id, log_rows, iteration_num, chunk_last_tuple, approx_pct_progress, approx_remaining_secs
FROM progress JOIN (SELECT job_id, count(*) AS log_rows FROM crawl_iterations GROUP BY job_id) USING (job_id)"""

STREAM_ARRAY_NORMALIZE = f"""
WITH {VALUE_ELEMENTS_CTE}
SELECT array_id, CASE WHEN value_array IS NULL THEN 'missing' WHEN list IS NULL THEN 'invalid' ELSE 'ok' END AS status,
    coalesce(len(list), 0) AS element_count,
    coalesce(len(list_filter(list, lambda e: {is_number("e")})), 0) AS number_count,
    (nullif(len(list), 0) - 1)::INT AS last_element_ord
FROM lists"""
