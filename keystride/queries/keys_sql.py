"""DuckDB reference queries that define the expected results for ``keys``."""

from keystride.queries.shared_sql import KEYS_CTE, LATEST_ITEMS_CTE, after, chunk_number

_IN_RANGE = f"{after(10000, 200)} AND NOT {after(10100, 100)}"

SELECT_EXISTING = (
    "SELECT amount, ordinal1, item_id, amount AS amount__2 FROM work_items"
)

SELECT_AFFIXED = """
SELECT ordinal1, ordinal2, item_id AS src_item_id, i.amount AS src_amount, t.amount AS amount_tgt,
    written_ts AS written_ts_tgt
FROM work_items i JOIN work_targets t USING (ordinal1, ordinal2)"""

SELECT_ALIASED = """
SELECT amount / 100 AS amount_units, arrived_ts > event_ts AS arrived_later, category, item_id FROM work_items"""

ROW_TUPLE = """
SELECT DISTINCT item_id, struct_pack(ordinal1, ordinal2) AS key_tuple,
    json_array(ordinal1, ordinal2)::VARCHAR AS key_json
FROM work_items"""

TUPLE_COMPARE = """
WITH signs AS (
    SELECT DISTINCT item_id, if(ordinal1 = 10000, ordinal2::HUGEINT - 200, ordinal1::HUGEINT - 10000) AS d
    FROM work_items)
SELECT item_id, d > 0 AS is_gt, d >= 0 AS is_ge, d < 0 AS is_lt, d <= 0 AS is_le FROM signs"""

KEY_RANGE = f"SELECT item_id, ordinal1, ordinal2, category, amount FROM work_items WHERE {_IN_RANGE}"

ORDER_BY_SPEC = """
SELECT *, row_number() OVER (
    ORDER BY category DESC NULLS LAST, amount NULLS FIRST, event_ts DESC NULLS LAST, item_id DESC) AS row_pos
FROM (SELECT DISTINCT item_id, category, amount, event_ts FROM work_items)"""

DISTINCT_KEYS = """
SELECT ordinal1, ordinal2, count(*) AS row_count, count(DISTINCT item_id) AS item_count,
    ordinal1 IS NOT NULL AND ordinal2 IS NOT NULL AS is_crawlable
FROM work_items GROUP BY ordinal1, ordinal2"""

NEXT_PAGE = f"""
WITH {KEYS_CTE}, page AS (SELECT * FROM keys WHERE {_IN_RANGE} ORDER BY ordinal1, ordinal2 LIMIT 300)
SELECT (row_number() OVER (ORDER BY ordinal1, ordinal2))::INT AS page_pos, *, page_pos = count(*) OVER () AS is_last
FROM page"""

MISSED_WORK = """
SELECT item_id, ordinal1, ordinal2, amount, arrived_ts
FROM work_items ANTI JOIN work_targets USING (ordinal1, ordinal2)"""

_CHUNK_BOUND_COLUMNS = """chunk_num,
    min([ordinal1, ordinal2])[1] AS first_ordinal1, min([ordinal1, ordinal2])[2] AS first_ordinal2,
    max([ordinal1, ordinal2])[1] AS last_ordinal1, max([ordinal1, ordinal2])[2] AS last_ordinal2,
    count(*) AS key_count"""

CHUNK_BOUNDARIES = f"""
WITH {LATEST_ITEMS_CTE}, chunked AS (SELECT *, {chunk_number("ordinal1, ordinal2")} AS chunk_num FROM newest)
SELECT {_CHUNK_BOUND_COLUMNS}, sum(row_count)::BIGINT AS row_count FROM chunked GROUP BY chunk_num"""

TARGET_DRIFT = f"""
WITH {LATEST_ITEMS_CTE}, chunked AS (
    SELECT ordinal1, ordinal2, item_id, written_ts, n.amount IS DISTINCT FROM t.amount AS differs,
        {chunk_number("ordinal1, ordinal2")} AS chunk_num
    FROM newest n FULL JOIN work_targets t USING (ordinal1, ordinal2))
SELECT {_CHUNK_BOUND_COLUMNS}, count(*) FILTER (written_ts IS NULL) AS missing_keys,
    count(item_id) FILTER (written_ts IS NOT NULL AND differs) AS stale_keys,
    count(*) FILTER (item_id IS NULL) AS orphaned_keys
FROM chunked GROUP BY chunk_num"""

KEY_GAPS = f"""
WITH {KEYS_CTE},
paired AS (SELECT *, lag(ordinal2::HUGEINT) OVER (PARTITION BY ordinal1 ORDER BY ordinal2) AS below FROM keys)
SELECT ordinal1, (below + 1)::BIGINT AS gap_first, ordinal2 - 1 AS gap_last,
    (ordinal2 - below - 1)::DECIMAL(20, 0) AS missing_count
FROM paired WHERE ordinal2 - below > 1"""

SELECT_SELF_JOINED = """
SELECT ordinal1, ordinal2, item_id AS cur_item_id, amount AS cur_amount, category AS cur_category,
    lag(item_id) OVER entry AS prev_item_id, lag(amount) OVER entry AS prev_amount,
    lag(category) OVER entry AS prev_category
FROM (SELECT DISTINCT * FROM work_items WHERE ordinal1 IS NOT NULL AND ordinal2 IS NOT NULL)
WINDOW entry AS (PARTITION BY ordinal1, ordinal2 ORDER BY arrived_ts, item_id)
QUALIFY prev_item_id IS NOT NULL"""

MATERIALIZE_WORK_TABLE = f"""
WITH {LATEST_ITEMS_CTE} SELECT ordinal1, ordinal2, item_id, category, amount, event_ts, arrived_ts, note FROM newest"""
