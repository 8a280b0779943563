"""Compare the operators that slice skewed groups against naive per-group reference implementations."""

import random
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, timestamp_micros

from tests.support import at, collect_tuples
from tripline.functions.times import MICROSECOND, MINUTE, time_bucket
from tripline.operators.joins import join_within, lookup_table, prefilter
from tripline.operators.nearby import summarize_nearby, prefilter_nearby
from tripline.operators.ordered import (
    join_as_of,
    top_per_group,
    with_neighbour,
    with_running_totals,
)
from tripline.operators.sessions import sessionize_slots, throttle_timestamps
from tripline.operators.similarity import find_similar_sets
from tripline.operators.slicing import find_slices

SCHEMA = "key string, time timestamp, id int"


@pytest.fixture(params=["whole", "sliced"])
def both_ways(request):
    if request.param == "sliced":
        request.getfixturevalue("sliced")


def generate_timed_rows(
    seed, count=300, keys=("hot", "hot", "hot", "hot", "a", "b", None)
):
    """Generate three hours of rows sorted by time and id, with many timestamps tied or one microsecond apart."""
    rng = random.Random(seed)
    times = (
        at(30 * rng.randrange(360)) + rng.choice([0, 0, 1, -1]) * MICROSECOND
        for _ in range(count)
    )
    return sorted(
        ((rng.choice(keys), time, n) for n, time in enumerate(times)),
        key=lambda row: row[1:],
    )


def groups(rows):
    return [[row for row in rows if row[0] == key] for key in {row[0] for row in rows}]


def test_hot_key_is_sliced_evenly_with_identical_timestamps(spark):
    df = spark.range(300_000).selectExpr(
        "IF(id % 3 = 0, NULL, string(id % 1000)) AS key",
        "timestamp_micros(1234567) AS time",
        "id",
    )
    slices = (
        find_slices(df, ["key"], ["time", "id"]).assign(df, "slice").groupBy("slice")
    )
    (_, unsliced_count, _, _), *hot_slices = collect_tuples(
        slices.agg(F.count("*"), F.min("id"), F.max("id"))
    )
    assert unsliced_count == 200_000
    assert max(size for _, size, _, _ in hot_slices) < 300_000 / 12
    assert all(
        earlier[3] < later[2] for earlier, later in zip(hot_slices, hot_slices[1:])
    )
    assert find_slices(df.filter("key IS NOT NULL"), ["key"], ["time", "id"]) is None


def test_row_numbers_are_correct_across_thousands_of_slices(spark, configure, sliced):
    configure("spark.sql.shuffle.partitions", 1000)
    df = spark.range(100_000)
    assert find_slices(df, [], ["id"]).size > 2000
    assert (
        with_running_totals(df, [], ["id"], number=(F.sum, lit(1)))
        .filter("number = id + 1")
        .count()
        == 100_000
    )


def test_generated_rows_trigger_slicing(spark, sliced):
    assert (
        find_slices(
            spark.createDataFrame(generate_timed_rows(1), SCHEMA),
            ["key"],
            ["time", "id"],
        )
        is not None
    )


def test_running_totals_carry_across_slices(spark, both_ways):
    rows = generate_timed_rows(1)
    aggregations = {"number": (F.sum, lit(1)), "peak": (F.max, col("id"))}
    result_df = with_running_totals(
        spark.createDataFrame(rows, SCHEMA), ["key"], ["time", "id"], **aggregations
    )
    assert collect_tuples(result_df, "id", "number", "peak") == sorted(
        (row[2], row_number, max(earlier[2] for earlier in group[:row_number]))
        for group in groups(rows)
        for row_number, row in enumerate(group, 1)
    )


def test_slices_and_prefix_totals_share_one_scan_and_one_shuffle(spark):
    df = spark.range(300_000).selectExpr(
        "IF(id % 2 = 0, NULL, string(id)) AS key", "id", "-id AS other"
    )
    result_df = (
        with_running_totals(df, ["key"], ["id"], number=(F.sum, lit(1)))
        .filter("number = 150000")
        .select("other")
    )
    assert result_df.collect() == [(-299_998,)]
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert plan.count("Range (") == plan.count("ReusedExchange") == 1
    # The other exchanges shuffle only one row per slice.
    assert plan.count("- Exchange ") == 4


@pytest.mark.parametrize("following", [False, True])
def test_lag_and_lead_cross_slice_boundaries(spark, both_ways, following):
    rows = generate_timed_rows(2)
    result_df = with_neighbour(
        spark.createDataFrame(rows, SCHEMA),
        ["key"],
        ["time", "id"],
        "other",
        following=following,
    )
    expected = []
    for group in groups(rows):
        ids = [row[2] for row in (reversed(group) if following else group)]
        expected += zip(ids, [None, *ids])
    assert collect_tuples(result_df.selectExpr("id", "other.id AS other")) == sorted(
        expected
    )


@pytest.mark.parametrize("strictly_before", [False, True])
def test_as_of_join_matches_latest_row_with_unbounded_lookback(
    spark, both_ways, strictly_before
):
    left_rows = generate_timed_rows(3) + [("hot", None, -1), ("new", at(0), -2)]
    history = generate_timed_rows(4, 120)
    dfs = [spark.createDataFrame(rows, SCHEMA) for rows in (left_rows, history)]
    result_df = join_as_of(*dfs, ["key"], "time", "match", strictly_before)

    def find_latest_id(key, time):
        if key is None or time is None:
            return None
        cutoff = time - MICROSECOND * strictly_before
        return next(
            (n for k, t, n in reversed(history) if k == key and t <= cutoff), None
        )

    assert collect_tuples(result_df.selectExpr("id", "match.id AS match")) == sorted(
        (n, find_latest_id(k, t)) for k, t, n in left_rows
    )


@pytest.mark.parametrize(
    ("start", "end"),
    [
        (-10 * MINUTE, -MICROSECOND),
        (timedelta(0), 10 * MINUTE),
        (-2 * MINUTE, 3 * MINUTE),
    ],
)
def test_nearby_events_are_counted_exactly_once(spark, both_ways, start, end):
    anchors = generate_timed_rows(5) + [("hot", None, -1)]
    events = generate_timed_rows(6) + [("hot", None, -2)]
    anchors_df, events_df = (
        spark.createDataFrame(rows, SCHEMA) for rows in (anchors, events)
    )
    window_args = (["key"], start, end)
    count_conditions = {"even": col("id") % 2 == 0}

    def summarize_window(key, time):
        matches = [
            (t, n)
            for k, t, n in events
            if key and time and t and k == key and time + start <= t <= time + end
        ]
        return sum(n % 2 == 0 for _, n in matches), matches[0][0] if matches else None

    expected = sorted((n, *summarize_window(key, time)) for key, time, n in anchors)
    for input_df in (
        events_df,
        prefilter_nearby(events_df, anchors_df, *window_args, time="time"),
    ):
        summary_df = summarize_nearby(
            anchors_df, input_df, *window_args, count_conditions, "first", time="time"
        )
        assert collect_tuples(summary_df, "id", "even", "first") == expected
    earliest_df = summarize_nearby(
        anchors_df, events_df, *window_args, earliest="first", time="time"
    )
    assert collect_tuples(earliest_df, "id", "first") == [
        (n, first) for n, _, first in expected
    ]


def test_range_join_finds_every_pair_once(spark):
    left_rows = generate_timed_rows(7)
    right_rows = generate_timed_rows(8)
    dfs = spark.createDataFrame(left_rows, SCHEMA), spark.createDataFrame(
        right_rows, SCHEMA
    ).toDF("key", "later", "b")
    assert collect_tuples(
        join_within(*dfs, ["key"], "time", "later", 10 * MINUTE), "id", "b"
    ) == sorted(
        (left_id, right_id)
        for left_key, left_time, left_id in left_rows
        for right_key, right_time, right_id in right_rows
        if left_key
        and left_key == right_key
        and left_time <= right_time <= left_time + 10 * MINUTE
    )


def test_time_buckets_before_the_epoch_round_down(spark):
    bucket_df = spark.range(1).select(time_bucket(timestamp_micros(lit(-1)), MINUTE))
    assert collect_tuples(bucket_df) == [(-60_000_000,)]


def test_sessions_split_only_when_gap_exceeds_timeout(spark):
    rows = generate_timed_rows(9)
    slots_df = sessionize_slots(
        spark.createDataFrame(rows, SCHEMA), ["key"], "time", "time", 2 * MINUTE
    )
    expected = []
    for group in groups(rows):
        times = [row[1] for row in group]
        expected += [times[0]] + [
            b for a, b in zip(times, times[1:]) if b - a > 2 * MINUTE
        ]
    starts_df = slots_df.groupBy("key", "session_no").agg(
        F.min("start_time").alias("start")
    )
    assert collect_tuples(starts_df, "start") == sorted(zip(expected))


@pytest.mark.parametrize("count", [40, 400, 4000])
def test_throttled_timestamps_match_sequential_reference(spark, count, both_ways):
    rows = generate_timed_rows(count, count)
    expected = set()
    for group in groups(rows):
        next_allowed_time = group[0][1]
        for key, time, _ in group:
            if time >= next_allowed_time:
                expected.add((key, time))
                next_allowed_time = time + 4 * MINUTE
    actual = collect_tuples(
        throttle_timestamps(
            spark.createDataFrame(rows, SCHEMA), ["key"], "time", 4 * MINUTE
        )
    )
    assert (set(actual), len(actual)) == (expected, len(expected))


@pytest.mark.parametrize("limit", [3, 1500])
def test_top_rows_per_group_for_small_and_large_limits(spark, limit):
    df = spark.range(8000).withColumn("key", col("id") % 2)
    top_df = top_per_group(df, ["key"], [desc("id")], limit, "place")
    assert collect_tuples(top_df, "id", "place") == [
        (n, 4000 - n // 2) for n in range(8000 - 2 * limit, 8000)
    ]


@pytest.mark.parametrize(
    ("limit", "strategy"), [(10_000, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_lookup_tables_are_broadcast_only_within_size_limit(spark, limit, strategy):
    joined_df = spark.range(100).join(
        lookup_table(spark.range(0, 200, 10), limit), "id"
    )
    assert collect_tuples(joined_df) == list(zip(range(0, 100, 10)))
    assert strategy in joined_df._jdf.queryExecution().executedPlan().toString()


def test_uses_skew_join_when_lookup_table_is_too_large_to_broadcast(spark, configure):
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = spark.range(0, 100_000, 1, 8).selectExpr("IF(id < 1000, id, 0) AS key", "id")
    joined_df = df.join(lookup_table(df.groupBy("key").count(), limit=0), "key")
    assert joined_df.toArrow().num_rows == 100_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_prefilter_is_skipped_when_keys_exceed_limit(spark):
    assert prefilter(spark.range(100), spark.range(5)).count() == 5
    assert prefilter(spark.range(100), spark.range(5), limit=1).count() == 100


@pytest.mark.parametrize("threshold", [0.3, 0.6, 1.0])
def test_similar_sets_match_exact_jaccard_with_items_common_to_all_sets(
    spark, threshold
):
    rng = random.Random(11)
    base_sets = [set(rng.sample(range(3, 60), rng.randrange(1, 14))) for _ in range(25)]
    sets = [
        {0, 1, 2} | rng.choice(base_sets) ^ set(rng.sample(range(60), rng.randrange(4)))
        for _ in range(150)
    ]
    members = [(owner, item) for owner, items in enumerate(sets) for item in items] * 2
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
        if min(len(x), len(y)) >= 5 and len(x & y) / len(x | y) >= threshold
    ]
    assert expected
    assert (
        collect_tuples(
            find_similar_sets(
                spark.createDataFrame(members, "owner int, item int"), threshold, 5
            )
        )
        == expected
    )
