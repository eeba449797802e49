"""DuckDB reference queries for the jobs in ``arrays`` whose output has only one valid representation."""

from keystride.queries.shared_sql import KEYS_CTE, elements, string

_JSON = "try_cast(value_array AS JSON)"

VALUE_ELEMENTS_CTE = f"""lists AS (
        SELECT *, CASE WHEN {_JSON} IS NOT NULL THEN coalesce({elements("value_array")}, [{_JSON}]) END AS list
        FROM array_inputs),
    value_elements AS (
        SELECT array_id, (generate_subscripts(list, 1) - 1)::INT AS element_ord, unnest(list) AS e FROM lists)"""


def is_number(element: str) -> str:
    """Return a SQL predicate that checks whether a JSON element is a number."""
    return f"json_type({element}) IN ('BIGINT', 'UBIGINT', 'DOUBLE')"


_WHOLE_NUMBERS_CTE = f"""{VALUE_ELEMENTS_CTE},
    spelled AS (
        SELECT *, CASE
            WHEN {is_number("e")} THEN e ->> '$'
            WHEN json_type(e) = 'BOOLEAN' THEN if((e ->> '$') = 'true', '1', '0')
            ELSE nullif(regexp_extract({string("e")}, '^ *([+-]?[0-9]+)', 1), '') END AS spelling
        FROM value_elements),
    numbers AS (SELECT *, try_cast(coalesce(spelling, '0') AS HUGEINT) AS n FROM spelled)"""

ARRAY_NORMALIZE_SIGNED = f"""
WITH {_WHOLE_NUMBERS_CTE}
SELECT array_id, element_ord, try_cast(n AS BIGINT) AS v, CASE WHEN spelling IS NOT NULL THEN v END AS strict_v
FROM numbers"""

ARRAY_NORMALIZE_UNSIGNED = f"""
WITH {_WHOLE_NUMBERS_CTE}
SELECT array_id, element_ord,
    (CASE WHEN n BETWEEN 0 AND {2**64 - 1} THEN n
        WHEN n BETWEEN {-(2**63)} AND -1 THEN n + {2**64} END)::DECIMAL(20, 0) AS v
FROM numbers"""

ARRAY_FLATTEN_NESTED = f"""
WITH RECURSIVE nodes AS (
    SELECT array_id, []::INT[] AS path, {_JSON} AS e FROM array_inputs WHERE json_type({_JSON}) = 'ARRAY'
    UNION ALL
    SELECT array_id, list_append(path, (generate_subscripts(e -> '$[*]', 1) - 1)::INT), unnest(e -> '$[*]')
    FROM nodes WHERE json_type(e) = 'ARRAY')
SELECT array_id, (row_number() OVER (PARTITION BY array_id ORDER BY path) - 1)::INT AS leaf_ord, path AS element_path,
    CASE WHEN {is_number("e")} THEN 'number' WHEN json_type(e) = 'VARCHAR' THEN 'string' ELSE lower(json_type(e)) END
        AS json_type,
    CASE WHEN json_type(e) IN ('VARCHAR', 'BOOLEAN') THEN e ->> '$' END AS text_value,
    CASE WHEN {is_number("e")} THEN (e ->> '$')::DOUBLE END AS number_value
FROM nodes WHERE json_type(e) <> 'ARRAY'"""

ARRAY_TO_COLUMNS_WIDE = f"""
WITH pairs AS (
    SELECT array_id, list_transform({elements("key_array")}, lambda e: {string("e")}) AS names,
        {elements("value_array")} AS list
    FROM array_inputs),
picked AS (
    SELECT array_id, list[list_position(names, 'sku')] AS s, list[list_position(names, 'qty')] AS q,
        list[list_position(names, 'price')] AS p, list[list_position(names, 'active')] AS a
    FROM pairs WHERE list IS NOT NULL AND len(list_filter(names, lambda n: contains(n, '`'))) = 0)
SELECT array_id, {string("s")} AS sku,
    CASE WHEN {is_number("q")} AND try_cast(q ->> '$' AS DOUBLE) % 1 = 0 THEN try_cast(q ->> '$' AS BIGINT) END AS qty,
    CASE WHEN {is_number("p")} THEN (p ->> '$')::DOUBLE END AS price,
    CASE WHEN json_type(a) = 'BOOLEAN' THEN (a ->> '$') = 'true' END AS active
FROM picked"""

ARRAY_KEY_LOOKUP = """
WITH listed AS (
    SELECT array_id, (generate_subscripts(account_list, 1) - 1)::INT AS element_ord, unnest(account_list) AS ordinal1
    FROM array_inputs)
SELECT array_id, element_ord, ordinal1, count(item_id) AS item_count, sum(amount)::DECIMAL(38, 0) AS amount_sum,
    max(event_ts) AS last_event_ts
FROM listed LEFT JOIN (SELECT DISTINCT item_id, ordinal1, amount, event_ts FROM work_items) USING (ordinal1)
GROUP BY array_id, element_ord, ordinal1"""

ROWS_TO_ARRAYS = f"""
WITH {KEYS_CTE}, pieces AS (
    SELECT *, ((row_number() OVER (PARTITION BY ordinal1 ORDER BY ordinal2) - 1) // 65536 + 1)::INT AS piece_num
    FROM keys)
SELECT ordinal1, piece_num, count(*)::INT AS element_count,
    to_json(list(ordinal2 ORDER BY ordinal2))::VARCHAR AS entries_json
FROM pieces GROUP BY ordinal1, piece_num"""

ARRAY_PROFILE_SQL = f"""
WITH {_WHOLE_NUMBERS_CTE}
SELECT element_ord,
    CASE WHEN {is_number("e")} THEN 'number' WHEN json_type(e) = 'VARCHAR' THEN 'string' ELSE lower(json_type(e)) END
        AS json_type,
    count(*) AS element_count, count(*) - count(s.v) AS overflow_count,
    sum(s.v)::DECIMAL(38, 0) AS signed_sum, sum(u.v)::DECIMAL(38, 0) AS unsigned_sum
FROM numbers JOIN ({ARRAY_NORMALIZE_SIGNED}) s USING (array_id, element_ord)
    JOIN ({ARRAY_NORMALIZE_UNSIGNED}) u USING (array_id, element_ord)
GROUP BY ALL"""
