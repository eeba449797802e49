"""DuckDB reference queries that define the expected results for ``crawls``."""

from keystride.queries.shared_sql import (
    KEYS_CTE,
    LATEST_ITEMS_CTE,
    PRODUCT,
    THREAD_KEYS_CTE,
    after,
    chunk_number,
)
from keystride.queries.splits_sql import BALANCED_SPLITS

_KEY = "ordinal1, ordinal2"
_CHUNKED_CTE = f"{KEYS_CTE}, chunked AS (SELECT *, {chunk_number(_KEY)} AS iteration_num FROM keys)"
_LAST_KEY = f"last(ordinal1 ORDER BY {_KEY}) AS last_ordinal1, last(ordinal2 ORDER BY {_KEY}) AS last_ordinal2"
_IN_FIRST_RANGE = f"{after(10000, 200)} AND NOT {after(10100, 100)}"

CRAWL_RUN = f"WITH {_CHUNKED_CTE} SELECT {_KEY}, {PRODUCT} AS product, iteration_num FROM chunked"

CRAWL_BOUNDED = f"""
WITH {KEYS_CTE}, chunked AS (SELECT *, {chunk_number(_KEY)} + 1 AS iteration_num FROM keys WHERE {_IN_FIRST_RANGE})
SELECT iteration_num, iteration_num - 1 AS resume_iteration_num, {_LAST_KEY}, count(*) AS key_count
FROM chunked GROUP BY iteration_num
UNION ALL SELECT 1, NULL, 10000, 200, 0"""

UNINTERRUPTED_CRAWL_LOG = f"""
WITH {_CHUNKED_CTE}
SELECT iteration_num, nullif(iteration_num - 1, 0) AS resume_iteration_num, {_LAST_KEY}, count(*) AS key_count
FROM chunked GROUP BY iteration_num"""

CRAWL_CRASH_RECOVERY = f"""
WITH {_CHUNKED_CTE}
SELECT iteration_num, first(ordinal1 ORDER BY {_KEY}) AS first_ordinal1,
    first(ordinal2 ORDER BY {_KEY}) AS first_ordinal2, {_LAST_KEY}, count(*) AS target_rows, 1::BIGINT AS log_rows
FROM chunked GROUP BY iteration_num"""

CRAWL_BOUNDARY_CHANGES = f"""
WITH {KEYS_CTE},
bounded AS (
    SELECT *, CASE WHEN {_IN_FIRST_RANGE} THEN 1 WHEN {after(10100, 400)} AND NOT {after(16000, 0)} THEN 2 END AS run
    FROM keys),
runs AS (
    SELECT {_KEY}, coalesce(run, CASE WHEN [{_KEY}] > (
        SELECT coalesce(max([{_KEY}]), [10000, 200]) FROM bounded WHERE run IS NOT NULL) THEN 3 END) AS run_num
    FROM bounded),
chunked AS (SELECT *, {chunk_number(_KEY, partition="PARTITION BY run_num")} AS chunk FROM runs)
SELECT {_KEY}, run_num,
    CASE WHEN run_num IS NOT NULL THEN dense_rank() OVER (ORDER BY run_num NULLS LAST, chunk) + 1 END AS iteration_num
FROM chunked"""

CRAWL_PARALLEL = f"""
WITH {THREAD_KEYS_CTE}
SELECT {_KEY}, {PRODUCT} AS product, thread_num, {chunk_number(_KEY, 80, "PARTITION BY thread_num")} + 1 AS iteration_num
FROM thread_keys"""

CRAWL_BALANCED_THREADS = f"SELECT thread_num, key_count, (key_count + 79) // 80 AS chunk_count FROM ({BALANCED_SPLITS})"

CRAWL_DAILY_FORWARD_ONLY = """
WITH arrivals AS (
    SELECT DISTINCT make_timestamp(epoch_us(arrived_ts))::DATE AS run_date, {'ts': event_ts, 'id': item_id} AS key
    FROM work_items WHERE event_ts IS NOT NULL),
days AS (
    SELECT run_date, max(max(key)) OVER (ORDER BY run_date) AS reached,
        max(max(key)) OVER (ORDER BY run_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
    FROM arrivals GROUP BY run_date),
runs AS (
    SELECT run_date, reached, count(*) FILTER (earlier IS NULL OR key > earlier) AS key_count, count(*) AS arrived
    FROM arrivals JOIN days USING (run_date) GROUP BY ALL)
SELECT run_date, key_count, (key_count + 299) // 300 AS chunk_count,
    (sum((key_count + 299) // 300) OVER (ORDER BY run_date))::BIGINT AS last_iteration_num,
    arrived - key_count AS skipped_count, reached.ts AS last_event_ts, reached.id AS last_item_id
FROM runs"""

CRAWL_TEXT_TIME_KEYS = f"""
WITH keys AS (SELECT DISTINCT category, event_ts FROM work_items WHERE category IS NOT NULL AND event_ts IS NOT NULL),
chunked AS (SELECT *, {chunk_number("category, event_ts")} AS iteration_num FROM keys)
SELECT iteration_num, max(category) AS last_category, last(event_ts ORDER BY category, event_ts) AS last_event_ts,
    count(*) AS key_count
FROM chunked GROUP BY iteration_num"""

CRAWL_CHUNK_HANDLER = f"""
WITH {_CHUNKED_CTE}
SELECT iteration_num, count(*) AS key_count,
    sha256(string_agg(ordinal1 || ':' || ordinal2, ',' ORDER BY {_KEY})) AS checksum
FROM chunked GROUP BY iteration_num"""

CRAWL_PREFIX_KEY = f"""
SELECT ordinal1, {chunk_number("ordinal1", 80)} AS iteration_num, count(*) AS item_count,
    count(DISTINCT ordinal2) AS entry_count, sum(amount)::DECIMAL(38, 0) AS amount_sum
FROM (SELECT DISTINCT item_id, {_KEY}, amount FROM work_items) WHERE ordinal1 IS NOT NULL GROUP BY ordinal1"""

_LINE_KEY = "o_custkey, l_orderkey, l_linenumber"
CRAWL_JOINED_VIEW = f"""
WITH chunked AS (
    SELECT {_LINE_KEY}, count(*) AS lines, {chunk_number(_LINE_KEY)} AS iteration_num
    FROM lineitem JOIN orders ON o_orderkey = l_orderkey
    WHERE o_custkey IS NOT NULL AND l_linenumber IS NOT NULL GROUP BY {_LINE_KEY})
SELECT iteration_num, max(o_custkey) AS last_custkey, last(l_orderkey ORDER BY {_LINE_KEY}) AS last_orderkey,
    last(l_linenumber ORDER BY {_LINE_KEY}) AS last_linenumber, count(*) AS key_count, sum(lines)::BIGINT AS row_count
FROM chunked GROUP BY iteration_num"""

CRAWL_UPSERT_TARGET = f"""
WITH {LATEST_ITEMS_CTE}, merged AS (
    SELECT {_KEY}, n.amount AS new_amount, t.amount AS old_amount, arrived_ts, written_ts,
        CASE WHEN written_ts IS NULL THEN 'inserted' WHEN arrived_ts > written_ts THEN 'updated'
            ELSE 'kept' END AS result
    FROM newest n FULL JOIN work_targets t USING ({_KEY}))
SELECT {_KEY}, if(result = 'kept', old_amount, new_amount) AS amount,
    if(result = 'kept', written_ts, arrived_ts) AS written_ts, result AS merge_result
FROM merged"""

CRAWL_BACKFILL_MISSED = f"""
WITH {LATEST_ITEMS_CTE}
SELECT {_KEY}, amount, arrived_ts AS written_ts, {chunk_number(_KEY)} AS iteration_num
FROM newest ANTI JOIN work_targets USING ({_KEY})"""

CRAWL_ARCHIVE_PURGE = f"""
WITH items AS (
    SELECT item_id, coalesce(event_ts < TIMESTAMPTZ '2025-03-15 00:00:00+00', false) AS is_old, count(*) AS copies
    FROM work_items GROUP BY ALL)
SELECT item_id, if(is_old, 0, copies) AS live_rows, if(is_old, copies, 0) AS archived_rows,
    CASE WHEN is_old THEN {chunk_number("item_id", partition="PARTITION BY is_old")} END AS iteration_num
FROM items"""

CRAWL_SYNC_TARGET = f"""
WITH {LATEST_ITEMS_CTE}, compared AS (
    SELECT {_KEY}, n.amount, arrived_ts, written_ts,
        CASE WHEN written_ts IS NULL THEN 'inserted' WHEN arrived_ts IS NULL THEN 'deleted'
            WHEN n.amount IS DISTINCT FROM t.amount THEN 'updated' ELSE 'kept' END AS sync_result
    FROM newest n FULL JOIN work_targets t USING ({_KEY}))
SELECT {_KEY}, sync_result,
    if(sync_result = 'kept', NULL, {chunk_number(_KEY, partition="PARTITION BY sync_result = 'kept'")}) AS iteration_num,
    amount, if(sync_result = 'kept', written_ts, arrived_ts) AS written_ts
FROM compared"""
