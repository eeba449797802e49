"""Small synthetic versions of the standard tables, covering the edge cases their schemas allow.

They include skewed keys, heavy duplication, nulls, ties, 64-bit boundary values, pre-epoch
timestamps and deliberately malformed JSON.
"""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from keystride.functions.numbers import LONG_MAX, LONG_MIN
from keystride.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<bigint>": pa.list_(pa.int64()),
}
MARCH = datetime(2025, 3, 1, tzinfo=UTC)
APRIL = datetime(2025, 4, 1, tzinfo=UTC)
PRE_EPOCH_TIMESTAMP = datetime(1969, 12, 31, 23, 30, tzinfo=UTC)
BOUNDARY_LONGS = [
    LONG_MIN,
    LONG_MIN + 1,
    LONG_MAX,
    LONG_MAX - 1,
    2**53,
    2**53 + 1,
    -1,
    0,
]
ACCOUNTS = [-7, 3, 9999, 10000, 10001, 10050, 10100, 10101, 15999, 16000, 16001, 50000]
EDGE_CASE_STRINGS = [
    "",
    " ",
    "fee",
    "Fee",
    "fee ",
    'a "b", c',
    "back\\slash",
    "two\nlines",
    "é",
    "é",
    "ｆ",
    "🎁",
    "[]",
]
INVALID_TUPLES = [
    "[]",
    "[1, null]",
    "[1.0, 2]",
    "[1, 2",
    "7",
    "",
    '{"a": 1}',
    "[[1], 2]",
    "[true, 1]",
    f"[{2**63}, 0]",
]
EDGE_CASE_TUPLES = [
    "[5]",
    "[5, 1, 2]",
    '["5", 1]',
    '[5, "a"]',
    '["ｆ"]',
    '["🎁"]',
    '["a"]',
    '["a", 0]',
    '["ab"]',
    '[""]',
]
TITLES = ["copy", "Copy", "copy ", "100%", "a_b", "", "x --- thread #1", "two\nlines"]
THREAD_SUFFIXES = ["0", "1", "2", "03", "7", "", "x", "4\n", "99999999999"]
JOB_NAMES = [
    f"{title} --- thread #{suffix}" for title in TITLES for suffix in THREAD_SUFFIXES
] + TITLES


def write_all_tables(output_dir: Path, seed: int) -> None:
    """Generate every standard table and write it to the output directory."""
    rng = Random(seed)
    items = work_items(rng)
    tables = {
        "work_items": items,
        "work_targets": work_targets(rng, items),
        "crawl_jobs": crawl_jobs(rng),
        "crawl_iterations": crawl_iterations(rng),
        "crawl_tasks": crawl_tasks(rng),
        "split_requests": split_requests(rng),
        "job_requests": job_requests(rng),
        "catalog_columns": catalog_columns(),
        "array_inputs": array_inputs(rng),
        "session_calls": session_calls(rng),
        "orders": [(key, maybe_null(rng, rng.randrange(9))) for key in range(400)],
        "lineitem": [
            (rng.choice([5, rng.randrange(450)]), maybe_null(rng, rng.randrange(5)))
            for _ in range(2000)
        ],
    }
    for name, rows in tables.items():
        write_table(output_dir, name, rng.sample(rows, len(rows)))


def write_table(output_dir: Path, name: str, rows: list[tuple]) -> None:
    """Write rows to Parquet using the schema of the named standard table."""
    fields = [field.split() for field in SCHEMAS[name].split(",")]
    schema = pa.schema([(field, ARROW_TYPES[data_type]) for field, data_type in fields])
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pq.write_table(table, output_dir / f"{name}.parquet")


def maybe_null(rng: Random, value, null_probability: float = 0.06):
    return None if rng.random() < null_probability else value


def maybe_replace(
    rng: Random, value, replacements: list, replace_probability: float = 0.05
):
    return rng.choice(replacements) if rng.random() < replace_probability else value


def random_timestamp(rng: Random) -> datetime:
    return MARCH + timedelta(
        minutes=30 * rng.randrange(1488), microseconds=rng.choice([0, 0, 1, -1])
    )


def add_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    return rows + rng.choices(rows, k=len(rows) // 20) + [rows[0]] * (len(rows) // 2)


def random_key_json(rng: Random) -> str:
    key = [
        maybe_replace(rng, rng.choice(ACCOUNTS), BOUNDARY_LONGS),
        maybe_replace(rng, rng.randrange(-5, 900), BOUNDARY_LONGS),
    ]
    return maybe_replace(
        rng,
        json.dumps(key, indent=rng.choice([None, 1])),
        INVALID_TUPLES + EDGE_CASE_TUPLES,
        0.15,
    )


def work_items(rng: Random) -> list[tuple]:
    rows = [(0, 10000, 201, "fee", 5, MARCH, MARCH + timedelta(days=11), None)]
    for item_id in range(1, 2400):
        account = maybe_replace(
            rng, rng.choice([10000] * 6 + ACCOUNTS), BOUNDARY_LONGS[1::2], 0.02
        )
        entry = maybe_replace(
            rng, rng.randrange(-20, 1200), [*BOUNDARY_LONGS, 100, 200, 400]
        )
        event_time = maybe_replace(
            rng, random_timestamp(rng), [PRE_EPOCH_TIMESTAMP], 0.005
        )
        arrival_time = event_time + timedelta(
            hours=maybe_replace(rng, 0, [-30, 1, 5, 200], 0.2)
        )
        amount = maybe_replace(rng, rng.randrange(-5, 5), BOUNDARY_LONGS)
        values = (account, entry, rng.choice(EDGE_CASE_STRINGS), amount, event_time)
        rows.append(
            (
                item_id * rng.choice([1, -1]),
                *[maybe_null(rng, value) for value in values],
                arrival_time,
                None,
            )
        )
    return add_duplicates(rng, rows)


def work_targets(rng: Random, items: list[tuple]) -> list[tuple]:
    arrival_times = {
        row[1:3]: row[6] for row in items if None not in row[1:3] and rng.random() < 0.4
    }
    arrival_times |= {(77, entry): MARCH for entry in range(20)}
    return [
        (
            *key,
            maybe_null(rng, rng.randrange(-5, 5)),
            arrival_time + timedelta(microseconds=rng.choice([-1, 0, 1])),
        )
        for key, arrival_time in arrival_times.items()
    ]


def crawl_jobs(rng: Random) -> list[tuple]:
    edge_case_ordinals = [
        "[]",
        '"ordinal1"',
        '["ordinal1"]',
        '["ORDINAL1","ordinal2"]',
        '["ordinal1", "Ordinal1"]',
        "[broken",
    ]
    edge_case_ordinals += [
        '["ordinal1", 2, null, "no such", "a.b c", "É"]',
        '[ "ordinal1","ordinal\\u0032" ]',
    ]
    rows = []
    for job_id, name in enumerate(
        [*JOB_NAMES, *[f"job {number}" for number in range(70)]], 1
    ):
        source = maybe_replace(
            rng,
            ("app", "work_items"),
            [("App", "work_items"), ("app", "gone"), ("hr", "staff")],
            0.15,
        )
        handler = maybe_replace(
            rng, rng.choice(["copy_entries"] * 3 + ["recount"]), ["bad`name"]
        )
        ordinals = maybe_replace(
            rng, '["ordinal1", "ordinal2"]', edge_case_ordinals, 0.2
        )
        chunk_size = maybe_replace(
            rng, rng.choice([7, 50, 300]), [0, -1, 1, LONG_MAX], 0.1
        )
        start = maybe_null(rng, random_key_json(rng), 0.15)
        end = maybe_null(rng, random_key_json(rng), 0.15)
        if handler == "recount":
            start, end = (
                f"[10000, {job_id * 5 + offset}]"
                for offset in (0, rng.choice([5, 10, 20]))
            )
        rows.append(
            (
                job_id,
                name,
                *source,
                "app",
                handler,
                ordinals,
                "limit",
                chunk_size,
                1,
                None,
                1,
                1,
                None,
                start,
                end,
            )
        )
    return rows


def crawl_iterations(rng: Random) -> list[tuple]:
    rows = []
    for job_id in [5, *rng.sample(range(6, 160), 90)]:
        worker = rng.randrange(4)
        for iteration in range(1, 600 if job_id == 5 else rng.choice([2, 3, 12, 40])):
            worker = maybe_replace(rng, worker, [0, 1, 2, 3], 0.1)
            prev_iteration = maybe_replace(
                rng, iteration - 1 or None, [iteration - 2, iteration - 3], 0.2
            )
            prev_iteration = maybe_replace(
                rng, prev_iteration, [None, iteration, iteration + 1, -4], 0.02
            )
            started_at = maybe_replace(
                rng, random_timestamp(rng), [PRE_EPOCH_TIMESTAMP], 0.005
            )
            fetched_at = started_at + timedelta(
                microseconds=maybe_replace(rng, rng.randrange(900), [-5])
            )
            logged_at = fetched_at + timedelta(
                microseconds=maybe_replace(rng, rng.randrange(10**6), [-7000, 0])
            )
            if rng.random() > 0.02:
                last_key = maybe_replace(rng, random_key_json(rng), ["[3, 3]"])
                rows.append(
                    (
                        job_id,
                        iteration,
                        prev_iteration,
                        last_key,
                        worker,
                        started_at,
                        fetched_at,
                        logged_at,
                    )
                )
    return rows


def crawl_tasks(rng: Random) -> list[tuple]:
    def random_timestamp_near_april() -> datetime:
        return APRIL + timedelta(microseconds=rng.choice([-(10**9), -1, 0, 1, 10**9]))

    rows = []
    for task_id in range(1, 260):
        started_at = maybe_null(rng, random_timestamp(rng), 0.7)
        ended_at = maybe_null(rng, random_timestamp(rng), 0.2)
        job_id = maybe_null(rng, rng.randrange(1, 165))
        error = rng.choice([None, None, 0, 1])
        rows.append(
            (
                task_id,
                None,
                MARCH,
                random_timestamp_near_april(),
                random_timestamp_near_april(),
                started_at,
                ended_at,
                error,
                job_id,
            )
        )
    return rows


def split_requests(rng: Random) -> list[tuple]:
    rows = []
    for request_id in range(1, 200):
        title = rng.choice([*TITLES, "x", *[f"new {number}" for number in range(40)]])
        thread_count = maybe_replace(rng, rng.randrange(1, 9), [0, -1, 255, 256], 0.1)
        low, high = (
            maybe_replace(rng, rng.randrange(*bounds), BOUNDARY_LONGS, 0.3)
            for bounds in [(-20, 5), (0, 50)]
        )
        min_key = maybe_replace(rng, random_key_json(rng), ["[0]"])
        arguments = (
            title,
            5,
            9,
            thread_count,
            0.5,
            "app",
            "t",
            "app",
            "h",
            '["a"]',
            min_key,
            low,
            high,
        )
        requested_at = MARCH + timedelta(days=rng.randrange(3))
        rows.append(
            (
                request_id,
                requested_at,
                *[maybe_null(rng, value, 0.01) for value in arguments],
            )
        )
    return rows


def job_requests(rng: Random) -> list[tuple]:
    job_actions = [
        "enqueue_job",
        "set_boundaries",
        "set_boundaries",
        "reset_job",
        "Reset_Job",
        None,
    ]
    requests = [
        (rng.choice(job_actions), maybe_null(rng, rng.choice([*JOB_NAMES, "job%"])))
        for _ in range(150)
    ]
    requests += [("enqueue_threads", title) for title in [*TITLES, "x"] * 2]
    requests += [("reset_threads", title) for title in ["a_b", "x", "1%", None]]
    requests += [
        ("delete_threads", title)
        for title in ["copy ", "", "x --- thread #1", "c_py", "copy ", None]
    ]
    return [
        (
            request_id,
            MARCH + timedelta(days=rng.randrange(2)),
            *action_and_target,
            maybe_null(rng, random_timestamp(rng), 0.2),
            maybe_null(rng, random_key_json(rng), 0.2),
            maybe_null(rng, random_key_json(rng), 0.2),
        )
        for request_id, action_and_target in enumerate(requests)
    ]


def catalog_columns() -> list[tuple]:
    tables = {
        ("app", "work_items"): ["ordinal1", "Ordinal2", "ordinal2", "A.b c", "é"],
        ("hr", "staff"): ["id"],
    }
    return [
        (*table, column, position, "bigint", "NO")
        for table, columns in tables.items()
        for position, column in enumerate(columns, 1)
    ]


def array_inputs(rng: Random) -> list[tuple]:
    scalars = [
        *BOUNDARY_LONGS,
        *EDGE_CASE_STRINGS,
        2**64 - 1,
        2.5,
        -2.5,
        8.0,
        0.4,
        True,
        False,
        None,
        " +12 boxes",
        "-8.9",
        "null",
    ]

    def random_json_value(depth: int):
        if depth < 6 and rng.random() < 0.2:
            return [random_json_value(depth + 1) for _ in range(rng.randrange(4))]
        return maybe_replace(rng, rng.choice(scalars), [{"a": [1, "x"]}, {}])

    rows = []
    for array_id in range(250):
        values = maybe_replace(
            rng, [random_json_value(0) for _ in range(rng.randrange(7))], scalars, 0.1
        )
        keys = rng.choices(
            ["sku", "qty", "price", "active", "QTY", "sku ", None, 3, 1.5],
            k=rng.randrange(7),
        )
        json_strings = [
            json.dumps(maybe_replace(rng, keys, [["sku", "a`b"], "sku"])),
            json.dumps(values),
        ]
        json_strings = [
            maybe_null(rng, maybe_replace(rng, text, ["", "[1, 2", "[1] x"]))
            for text in json_strings
        ]
        accounts = rng.choices([*ACCOUNTS, None, 42], k=rng.randrange(5))
        rows.append(
            (array_id, random_timestamp(rng), *json_strings, maybe_null(rng, accounts))
        )
    return rows


def session_calls(rng: Random) -> list[tuple]:
    doubles = [0.0, -0.0, -1.5, 2.0, float("nan"), float("inf"), float("-inf")]
    delays = [
        timedelta(0),
        timedelta(minutes=-90),
        timedelta(minutes=50),
        timedelta(hours=1),
    ]
    rows = []
    for call_id in rng.sample(range(5000), 1200):
        called_at = datetime(2025, 3, 16, tzinfo=UTC) + timedelta(
            minutes=10 * rng.randrange(-30, 30)
        )
        delay = maybe_replace(
            rng,
            rng.choice(delays),
            [timedelta(hours=1, microseconds=1), timedelta(days=3)],
        )
        step = maybe_replace(rng, rng.randrange(-3, 4), [2**55])
        number = maybe_replace(rng, rng.randrange(5), BOUNDARY_LONGS)
        values = (
            step,
            number,
            rng.choice(doubles),
            random_timestamp(rng),
            call_id,
            f'{{"call":  {call_id}}}',
        )
        session_id = rng.choice([7, rng.randrange(40)])
        null_probability = 0.01 if session_id == 7 else 0.15
        rows.append(
            (
                call_id,
                session_id,
                called_at,
                called_at + delay,
                *[maybe_null(rng, value, null_probability) for value in values],
            )
        )
    return add_duplicates(rng, rows)
