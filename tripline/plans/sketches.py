"""Approximate aggregations that use mergeable, bounded-size sketches to avoid large shuffles."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    spark_partition_id,
    unix_date,
    xxhash64,
)

from tripline.config import DEFAULT_POLICY, Policy
from tripline.functions.times import seconds_between, utc_day
from tripline.operators.joins import union_all
from tripline.plans.archive import TIMED_TABLES
from tripline.sources.folders import save_snapshot, work_folder
from tripline.sources.tables import filter_not_null, read_table, read_tables

# 2^14 HyperLogLog registers: 16 KB per sketch and a standard error of 0.8 percent.
_REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# Frequent-item sketches are merged in this many groups first, so that no task receives them all.
_MERGE_GROUPS = 512


def build_daily_source_sketches(logins: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of source IPs per ``event_day`` and ``geo``."""
    # Hash the IPs because the sketch would skip an empty string.
    sketch = hll_sketch_agg(xxhash64("src_ip"), _REGISTER_BITS)
    return (
        filter_not_null(logins, "src_ip", "event_time")
        .groupBy(utc_day("event_time").alias("event_day"), "geo")
        .agg(sketch.alias("sketch"))
    )


def estimate_distinct_sources(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day distinct source counts from the sketches alone."""
    trailing_week = (
        Window.partitionBy("geo").orderBy(unix_date("event_day")).rangeBetween(-6, 0)
    )
    return sketches.select(
        "event_day",
        "geo",
        hll_sketch_estimate("sketch").alias("day_sources"),
        hll_sketch_estimate(hll_union_agg("sketch").over(trailing_week)).alias(
            "week_sources"
        ),
    )


def approx_distinct_sources(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate daily and weekly distinct source IPs per country from stored sketches."""
    sketches = build_daily_source_sketches(read_table(spark, data_dir, "login_events"))
    snapshot = save_snapshot(work_folder(spark, work_dir) / "source_sketches", sketches)
    return estimate_distinct_sources(snapshot)


def estimate_lag_quantiles(
    logs: Mapping[str, DataFrame], policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Estimate ingestion lag quantiles, in seconds, per event kind and arrival day.

    The counts are exact. ``over_allowance`` counts events whose lag exceeds the watermark delay.
    """
    lags = union_all(
        filter_not_null(log, "event_time").select(
            lit(kind).alias("event_kind"),
            utc_day("arrived_at").alias("arrival_day"),
            seconds_between("event_time", "arrived_at").alias("lag"),
        )
        for kind, log in logs.items()
    )
    return (
        lags.groupBy("event_kind", "arrival_day")
        .agg(
            count("*").alias("events"),
            count_if(col("lag") > policy.lateness.total_seconds()).alias(
                "over_allowance"
            ),
            percentile_approx("lag", [0.5, 0.95, 0.99], _QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        .selectExpr(
            "*", "quantiles[0] AS p50", "quantiles[1] AS p95", "quantiles[2] AS p99"
        )
        .drop("quantiles")
    )


def approx_lag_quantiles(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Estimate daily ingestion lag quantiles for each log."""
    logs = {
        kind: read_table(spark, data_dir, table) for kind, table in TIMED_TABLES.items()
    }
    return estimate_lag_quantiles(logs, policy)


def find_frequent_values(
    df: DataFrame, fields: Sequence[str], min_support: float = 0.002
) -> DataFrame:
    """Find each text field's heavy hitters: all values reaching ``min_support``, and none below half of it.

    The reporting threshold is 3/4 of ``min_support``. The sketch tracks enough items to keep its
    error below 1/8 of ``min_support``, which leaves a margin on both sides.
    """
    max_tracked = math.ceil(24 / min_support)
    top_k = math.ceil(2 / min_support)
    return (
        df.unpivot([], list(fields), "field_name", "value")
        .filter("value IS NOT NULL")
        .groupBy("field_name", spark_partition_id() % _MERGE_GROUPS)
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k_accumulate(value, {max_tracked}) AS part"),
        )
        .groupBy("field_name")
        .agg(
            F.sum("rows").alias("field_total"),
            expr(f"approx_top_k_combine(part, {max_tracked}) AS sketch"),
        )
        .selectExpr("*", f"inline(approx_top_k_estimate(sketch, {top_k}))")
        .filter(col("count") >= 0.75 * min_support * col("field_total"))
        .selectExpr(
            "field_name",
            "item AS field_value",
            "count AS estimated_count",
            "field_total",
        )
    )


def approx_noisiest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent source IPs, hosts, programs and command lines in the logs."""
    logins, processes = read_tables(spark, data_dir, "login_events", "process_events")
    return find_frequent_values(logins, ["src_ip", "computer_name"]).unionByName(
        find_frequent_values(processes, ["new_process_name", "process_command_line"])
    )
