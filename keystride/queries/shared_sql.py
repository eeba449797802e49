"""DuckDB SQL fragments shared by the reference queries."""

from string import ascii_lowercase, ascii_uppercase

AS_OF = "TIMESTAMPTZ '2025-04-01 00:00:00+00'"
PRODUCT = "CAST(ordinal1::HUGEINT * ordinal2 AS DECIMAL(38, 0))"
THREAD_SEPARATOR = "' --- thread #'"


def after(first: object, second: object) -> str:
    """The key (ordinal1, ordinal2) is above the given pair."""
    return f"(ordinal1 > {first} OR (ordinal1 = {first} AND ordinal2 > {second}))"


def seconds(start: str, end: str) -> str:
    """Compute the elapsed seconds between two timestamps."""
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def chunk_number(order_by: str, chunk_size: object = 300, partition: str = "") -> str:
    """Compute a row's 1-based chunk number."""
    return f"((row_number() OVER ({partition} ORDER BY {order_by}) - 1) // {chunk_size} + 1)"


def folded(name: str) -> str:
    """Lowercase the ASCII letters in a name."""
    return f"translate({name}, '{ascii_uppercase}', '{ascii_lowercase}')"


def elements(json_expr: str) -> str:
    """Parse a JSON array into a list of elements; null for any other input."""
    value = f"try_cast({json_expr} AS JSON)"
    return f"(CASE WHEN json_type({value}) = 'ARRAY' THEN json_extract({value}, '$[*]') END)"


def integer(element: str) -> str:
    """Cast a JSON integer literal to a 64-bit integer; null on overflow or for any other input."""
    return f"(CASE WHEN json_type({element}) IN ('BIGINT', 'UBIGINT') THEN try_cast({element}::VARCHAR AS BIGINT) END)"


def string(element: str) -> str:
    """Extract the value of a JSON string; null for any other input."""
    return f"(CASE WHEN json_type({element}) = 'VARCHAR' THEN json_extract_string({element}, '$') END)"


def lead(json_expr: str) -> str:
    """Extract a JSON array's first element if it is a 64-bit integer, widened so subtraction cannot overflow."""
    return f"({integer(elements(json_expr) + '[1]')}::HUGEINT)"


def _parse_array_strict(json_expr: str, cast_expr: str) -> str:
    values = f"list_transform({elements(json_expr)}, lambda e: {cast_expr})"
    return f"(CASE WHEN len({values}) > 0 AND list_count({values}) = len({values}) THEN {values} END)"


def integers(json_expr: str) -> str:
    """Parse a nonempty JSON array of 64-bit integers into a list; null for any other input."""
    return _parse_array_strict(json_expr, integer("e"))


def strings(json_expr: str) -> str:
    """Parse a nonempty JSON array of strings into a list; null for any other input."""
    return _parse_array_strict(json_expr, string("e"))


def tuple_sort_key(json_expr: str) -> str:
    """Encode a JSON tuple as a list that preserves tuple sort order; null if the tuple is invalid."""
    encoded_int = f"'0' || lpad(({integer('e')}::HUGEINT + 9223372036854775808)::VARCHAR, 20, '0')"
    return _parse_array_strict(
        json_expr, f"coalesce({encoded_int}, '1' || {string('e')})"
    )


KEYS_CTE = """keys AS (
    SELECT DISTINCT ordinal1, ordinal2 FROM work_items WHERE ordinal1 IS NOT NULL AND ordinal2 IS NOT NULL)"""

THREAD_KEYS_CTE = f"""{KEYS_CTE},
    split AS (SELECT min(ordinal1)::HUGEINT - 1 AS low, (max(ordinal1)::HUGEINT + 1 - low + 7) // 8 AS width FROM keys),
    threads AS (SELECT unnest(range(8))::INT AS thread_num, low, width FROM split WHERE low IS NOT NULL),
    thread_keys AS (
        SELECT keys.*, thread_num FROM keys JOIN threads
        ON {after("low + thread_num * width", 0)} AND NOT {after("low + (thread_num + 1) * width", 0)})"""

LATEST_ITERATIONS_CTE = """latest AS (
    SELECT * FROM crawl_iterations QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY iteration_num DESC) = 1)"""

LATEST_ITEMS_CTE = """newest AS (
    SELECT *, count(*) OVER (PARTITION BY ordinal1, ordinal2) AS row_count FROM work_items
    WHERE ordinal1 IS NOT NULL AND ordinal2 IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ordinal1, ordinal2 ORDER BY arrived_ts DESC, item_id DESC) = 1)"""
