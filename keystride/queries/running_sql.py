"""DuckDB reference queries that define the expected results of the jobs in ``running``."""


def running_calls_cte(
    compare_col: str = "int_value", partition: str = "session_id", only: str = "true"
) -> str:
    """Build the ``running`` CTE: each call with its ``counter``, ``segment_num``, ``row_num`` and ``holder`` row."""
    window_spec = "ORDER BY called_ts, call_id ROWS UNBOUNDED PRECEDING"
    return f"""calls AS (SELECT DISTINCT ON (call_id) * FROM session_calls WHERE {only}),
        numbered AS (SELECT *, row_number() OVER (PARTITION BY {partition} {window_spec}) AS row_num FROM calls),
        stretches AS (
            SELECT *, count(*) FILTER (step_value IS NULL OR row_num = 1) OVER sequence AS segment_num,
                count(*) FILTER ({compare_col} IS NULL) OVER sequence AS stretch
            FROM numbered WINDOW sequence AS (PARTITION BY {partition} {window_spec})),
        folded AS (
            SELECT *,
                (sum(coalesce(step_value, 0)) OVER (PARTITION BY {partition}, segment_num {window_spec}))::BIGINT AS counter,
                (max({{'value': {compare_col}, 'at': row_num, 'id': call_id}}) FILTER ({compare_col} IS NOT NULL)
                    OVER (PARTITION BY {partition}, stretch {window_spec})).id AS holder_id
            FROM stretches),
        running AS (
            SELECT f.*, holder FROM folded f JOIN calls holder ON holder.call_id = coalesce(holder_id, f.call_id))"""


def _session_maxima(compare_col: str) -> str:
    return f"""
    WITH {running_calls_cte(compare_col)}
    SELECT call_id, session_id, holder.{compare_col} AS max_value, holder.assoc_int AS max_assoc_int,
        holder.assoc_json AS max_assoc_json
    FROM running"""


ASSOC_MAX_INT = _session_maxima("int_value")
ASSOC_MAX_DOUBLE = _session_maxima("dbl_value")
ASSOC_MAX_TIMESTAMP = _session_maxima("ts_value")

RUNNING_COUNTER = (
    f"WITH {running_calls_cte()} SELECT call_id, session_id, counter FROM running"
)

RUNNING_COUNTER_GLOBAL = f"WITH {running_calls_cte(partition='true')} SELECT call_id, counter, row_num FROM running"

ASSOC_MAX_GLOBAL = f"""
WITH {running_calls_cte(partition="true")}
SELECT call_id, holder.call_id AS holder_call_id, holder.int_value AS max_value, holder.assoc_int AS max_assoc_int
FROM running"""

ASSOC_MAX_PER_ACCOUNT = """
WITH largest AS (
    SELECT DISTINCT ON (ordinal1) ordinal1, amount AS max_amount, item_id AS max_item_id, category AS max_category
    FROM work_items WHERE amount IS NOT NULL ORDER BY amount DESC, item_id DESC),
latest AS (
    SELECT DISTINCT ON (ordinal1) ordinal1, event_ts AS latest_ts, item_id AS latest_item_id, amount AS latest_amount
    FROM work_items WHERE event_ts IS NOT NULL ORDER BY event_ts DESC, item_id DESC)
SELECT * FROM (SELECT DISTINCT ordinal1 FROM work_items WHERE ordinal1 IS NOT NULL)
LEFT JOIN largest USING (ordinal1) LEFT JOIN latest USING (ordinal1)"""

COUNTER_PEAKS = f"""
WITH {running_calls_cte()}
SELECT session_id, segment_num, arg_min(call_id, row_num) AS first_call_id, count(*) AS call_count,
    arg_max(counter, row_num) AS final_counter, max(counter) AS peak_counter,
    last(call_id ORDER BY counter, row_num) AS peak_call_id
FROM running GROUP BY session_id, segment_num"""

RUNNING_STATE_CARRY_OVER = f"""
WITH {running_calls_cte()}
SELECT call_id, if(called_ts < TIMESTAMPTZ '2025-03-16 00:00:00+00', 1, 2) AS run_num, counter,
    holder.assoc_int AS max_assoc_int
FROM running"""
