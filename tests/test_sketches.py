"""Check that sketch estimates stay within their error bounds of the exact results."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds

from tests.support import START, read_table_rows, collect_tuples
from tripline.plans import sketches
from tripline.plans.archive import TIMED_TABLES


@pytest.fixture(params=["company_logs", "dense_logs"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_sources(spark, data_dir):
    sources = defaultdict(set)
    for row in read_table_rows(data_dir, "login_events"):
        if row["src_ip"] is not None and row["event_time"] is not None:
            sources[row["event_time"].date(), row["geo"]].add(row["src_ip"])
    estimates = collect_tuples(sketches.approx_distinct_sources(spark, data_dir))
    assert Counter(row[:2] for row in estimates) == Counter(sources.keys())
    for day, geo, daily_estimate, weekly_estimate in estimates:
        weekly_sources = set().union(
            *(
                sources.get((day - timedelta(days_ago), geo), ())
                for days_ago in range(7)
            )
        )
        assert (daily_estimate, weekly_estimate) == pytest.approx(
            (len(sources[day, geo]), len(weekly_sources)), rel=0.05
        )


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    logins_df = spark.range(400_000).select(
        (col("id") % 299_999).cast("string").alias("src_ip"),
        timestamp_seconds(int(START.timestamp()) + col("id") % 2 * 86400).alias(
            "event_time"
        ),
        lit("USA").alias("geo"),
    )
    daily_df = sketches.build_daily_source_sketches(logins_df)
    assert max(len(sketch) for (sketch,) in collect_tuples(daily_df, "sketch")) < 20_000
    assert collect_tuples(sketches.estimate_distinct_sources(daily_df))[1][
        2:
    ] == pytest.approx((200_000, 299_999), rel=0.05)


def test_lag_quantiles(spark, data_dir):
    lags = defaultdict(list)
    for kind, table in TIMED_TABLES.items():
        for row in read_table_rows(data_dir, table):
            if row["event_time"] is not None:
                lags[kind, row["arrived_at"].date()].append(
                    (row["arrived_at"] - row["event_time"]).total_seconds()
                )
    estimates = collect_tuples(sketches.approx_lag_quantiles(spark, data_dir))
    assert [row[:2] for row in estimates] == sorted(lags)
    for kind, day, count, late_count, *quantiles in estimates:
        sorted_lags = sorted(lags[kind, day])
        assert (count, late_count) == (
            len(sorted_lags),
            sum(lag > 300 for lag in sorted_lags),
        )
        for probability, estimate in zip((0.5, 0.95, 0.99), quantiles):
            min_rank = math.floor((probability - 0.005) * count)
            max_rank = math.ceil((probability + 0.005) * count) + 1
            assert (
                sorted_lags[max(min_rank, 1) - 1]
                <= estimate
                <= sorted_lags[min(max_rank, count) - 1]
            )


def assert_frequent_values(estimates, exact_counts):
    total = exact_counts.total()
    assert {
        value for value, count in exact_counts.items() if count >= 0.002 * total
    } <= {row[1] for row in estimates}
    for _, value, estimate, field_total in estimates:
        assert field_total == total
        assert exact_counts[value] >= 0.001 * total
        assert abs(estimate - exact_counts[value]) <= 0.001 * total


def test_frequent_values(spark, data_dir):
    estimates = collect_tuples(sketches.approx_noisiest_values(spark, data_dir))
    fields_by_table = {
        "login_events": ("src_ip", "computer_name"),
        "process_events": ("new_process_name", "process_command_line"),
    }
    for table, fields in fields_by_table.items():
        for field in fields:
            exact_counts = Counter(
                row[field]
                for row in read_table_rows(data_dir, table)
                if row[field] is not None
            )
            assert_frequent_values(
                [row for row in estimates if row[0] == field], exact_counts
            )


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(0, 600_000, 1, 7).selectExpr(
        "CASE WHEN id % 500 = 0 THEN 'Ü' WHEN id % 1002 = 1 THEN 'too rare' WHEN id % 3 = 2 THEN '' "
        "ELSE string(id) END AS text"
    )
    exact_counts = Counter(df.toArrow()["text"].to_pylist())
    assert_frequent_values(
        collect_tuples(sketches.find_frequent_values(df, ["text"])), exact_counts
    )
