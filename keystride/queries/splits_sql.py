"""DuckDB reference queries that define the expected results of the exact jobs in ``splits``."""

from keystride.queries.shared_sql import KEYS_CTE, THREAD_KEYS_CTE

SPLIT_BALANCE = f"""
WITH {THREAD_KEYS_CTE}, weighted AS (
    SELECT thread_num, count(*) AS copies FROM thread_keys JOIN work_items USING (ordinal1, ordinal2)
    GROUP BY thread_num, ordinal1, ordinal2)
SELECT thread_num, count(copies) AS key_count, coalesce(sum(copies), 0)::BIGINT AS row_count,
    (count(copies) + 79) // 80 AS chunk_count, 8 * count(copies) / (SELECT count(*) FROM keys) AS load_ratio
FROM threads LEFT JOIN weighted USING (thread_num) GROUP BY thread_num"""

BALANCED_SPLITS = f"""
WITH {KEYS_CTE}, shared AS (
    SELECT *, (8 * (row_number() OVER (ORDER BY ordinal1, ordinal2) - 1) // count(*) OVER ())::INT AS thread_num
    FROM keys),
ends AS (SELECT thread_num, max([ordinal1, ordinal2]) AS e, count(*) AS key_count FROM shared GROUP BY thread_num)
SELECT thread_num, lag(e[1]) OVER (ORDER BY thread_num) AS start_ordinal1,
    lag(e[2]) OVER (ORDER BY thread_num) AS start_ordinal2, e[1] AS end_ordinal1, e[2] AS end_ordinal2, key_count
FROM ends"""

SPLIT_UNTIL_EVEN = f"""
WITH RECURSIVE {KEYS_CTE}, ranges AS (
    SELECT min(ordinal1)::HUGEINT AS low, max(ordinal1)::HUGEINT AS high, 0 AS depth, count(*) AS n,
        (count(*) + 63) // 64 AS share
    FROM keys HAVING count(*) > 0
    UNION ALL
    SELECT half[1], half[2], depth + 1, (SELECT count(*) FROM keys WHERE ordinal1 BETWEEN half[1] AND half[2]), share
    FROM (
        SELECT depth, share, unnest([[low, low + (high - low) // 2], [low + (high - low) // 2 + 1, high]]) AS half
        FROM ranges WHERE n > share AND low < high))
SELECT low::BIGINT AS range_low, high::BIGINT AS range_high, depth AS split_depth, n AS key_count,
    n > share AS is_oversized
FROM ranges WHERE n <= share OR low = high"""
