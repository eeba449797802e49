"""Compare the running aggregates with a row-by-row reference implementation."""

from collections import defaultdict
from random import Random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import parse_json, to_json

from keystride.functions.numbers import LONG_MAX
from keystride.operators.running import AssocMax, Counter, RowNumber, RunningAggregator
from keystride.sources.scratch import materialize
from tests.awkward_tables import maybe_null
from tests.support import assert_rows_equal, create_df

SCHEMA = "at int, session int, step long, score double"
FUNCTIONS = [Counter("step"), RowNumber(), AssocMax("score", {"holder": "at"})]


def generate_random_calls(null_fraction: float) -> list[tuple]:
    rng = Random(5)
    return [
        (
            position,
            rng.choice([None, 1, 1, rng.randrange(60)]),
            maybe_null(rng, rng.randrange(-4, 5), null_fraction),
            maybe_null(rng, rng.randrange(-9, 0) / 2, null_fraction),
        )
        for position in range(900)
    ]


def compute_expected_results(calls: list[tuple], by_session: bool) -> list[tuple]:
    states = defaultdict(lambda: (0, 0, None, None))
    results = []
    for position, session, step, score in calls:
        counter, row_count, max_score, max_score_position = states[
            by_session and session
        ]
        counter = 0 if step is None else counter + step
        if score is None or max_score is None or score >= max_score:
            max_score, max_score_position = score, position
        states[by_session and session] = (
            counter,
            row_count + 1,
            max_score,
            max_score_position,
        )
        results.append(
            (position, session, step, score, counter, row_count + 1, max_score_position)
        )
    return results


@pytest.mark.parametrize("null_share", [0, 0.005, 0.6])
@pytest.mark.parametrize("partition_by", [[], ["session"]])
def test_running_aggregates_match_reference_implementation(
    spark, partition_by, null_share
):
    calls = generate_random_calls(null_share)
    result_df = RunningAggregator(FUNCTIONS, ["at"], partition_by).apply(
        create_df(spark, reversed(calls), SCHEMA)
    )
    assert_rows_equal(result_df, compute_expected_results(calls, bool(partition_by)))


@pytest.mark.parametrize("partition_by", [[], ["session"]])
def test_resuming_from_saved_state_matches_single_run(spark, partition_by):
    calls = generate_random_calls(0.05)
    aggregator = RunningAggregator(FUNCTIONS, ["at"], partition_by)
    state_df = materialize(
        aggregator.final_state(
            aggregator.resume(create_df(spark, calls[:500], SCHEMA), None)
        )
    )
    result_df = aggregator.outputs(
        aggregator.resume(create_df(spark, calls[500:], SCHEMA), state_df)
    )
    assert_rows_equal(
        result_df, compute_expected_results(calls, bool(partition_by))[500:]
    )


def test_counter_supports_extreme_values_and_raises_on_overflow(spark):
    def apply_counter(steps):
        return RunningAggregator([Counter("step")], ["at"]).apply(
            create_df(spark, enumerate(steps), "at int, step long")
        )

    result_df = apply_counter([-LONG_MAX, LONG_MAX, LONG_MAX, -LONG_MAX] * 25)
    assert_rows_equal(
        result_df.select("at", "counter"), enumerate([-LONG_MAX, 0, LONG_MAX, 0] * 25)
    )
    with pytest.raises(SparkRuntimeException, match="does not fit 64 bits"):
        apply_counter([LONG_MAX, 1]).collect()


def test_assoc_max_supports_non_orderable_associated_values(spark):
    df = create_df(
        spark,
        [(1, 5, "[1]"), (2, 3, "[2]"), (3, 5, None)],
        "at int, score int, text string",
    )
    result_df = RunningAggregator([AssocMax("score", {"held": "json"})], ["at"]).apply(
        df.withColumn("json", parse_json("text"))
    )
    assert_rows_equal(
        result_df.select("at", to_json("held")), [(1, "[1]"), (2, "[1]"), (3, None)]
    )
