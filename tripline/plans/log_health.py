"""Data quality checks for logs: offset gaps, schema drift, clock skew and silent hosts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lag,
    lit,
    when,
)

from tripline.functions.payloads import explode_fields
from tripline.functions.times import (
    DAY,
    to_micros,
    micros_between,
    seconds_between,
    time_bucket,
)
from tripline.operators.joins import union_all
from tripline.operators.ordered import with_neighbour
from tripline.plans.archive import DETECTION_TABLES
from tripline.sources.folders import materialize
from tripline.sources.tables import on_hosts, read_table, read_tables


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Return missing offset ranges per topic partition, with the arrival times of the adjacent records."""
    pairs = with_neighbour(
        records, ["topic", "partition_no"], ["offset_no", "arrived_at"], "lower"
    )
    return pairs.filter("offset_no > lower.offset_no + 1").selectExpr(
        "topic",
        "partition_no",
        "lower.offset_no + 1 AS first_missing",
        "offset_no - 1 AS last_missing",
        "offset_no - lower.offset_no - 1 AS missing_count",
        "lower.arrived_at AS arrived_before",
        "arrived_at AS arrived_after",
    )


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset gaps to detect data loss that consumers silently ignore."""
    return find_offset_gaps(read_table(spark, data_dir, "topic_records"))


def profile_fields(records: DataFrame) -> DataFrame:
    """Return the record count and first and last arrival per topic, top-level field and JSON type."""
    return (
        explode_fields(records, col("payload"))
        .groupBy("topic", "field_name", "json_type")
        .agg(
            count("*").alias("records"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
    )


def topic_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and types observed in each topic to detect schema drift."""
    return profile_fields(read_table(spark, data_dir, "topic_records"))


def find_clock_skew(
    logs: Mapping[str, DataFrame], reset_threshold: timedelta = 365 * DAY
) -> DataFrame:
    """Find hosts with event times after arrival, or far enough before it to indicate a clock reset.

    Such events fail to correlate, and a clock that runs ahead closes windows early for all hosts.
    ``max_lead_seconds`` shows how much skew ``Policy.max_clock_lead`` must allow. ``affected_share``,
    the skewed fraction of the host's ``events``, distinguishes a faulty clock from a single outlier.
    """
    events = union_all(
        on_hosts(log).select(
            lit(name).alias("log"),
            "event_id",
            "computer_name",
            "event_time",
            "arrived_at",
        )
        for name, log in logs.items()
    )
    lead_seconds = seconds_between("arrived_at", "event_time")
    is_ahead = lead_seconds > 0
    is_reset = lead_seconds < -reset_threshold.total_seconds()
    is_skewed = is_ahead | is_reset
    return (
        events.distinct()
        .groupBy("computer_name")
        .agg(
            count("*").alias("events"),
            (count_if(is_skewed) / count("*")).alias("affected_share"),
            count_if(is_ahead).alias("events_ahead"),
            F.max(when(is_ahead, lead_seconds)).alias("max_lead_seconds"),
            count_if(is_reset).alias("events_reset"),
            F.min(when(is_skewed, col("arrived_at"))).alias("first_seen"),
            F.max(when(is_skewed, col("arrived_at"))).alias("last_seen"),
        )
        .filter("affected_share > 0")
    )


def clock_skew_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts whose clocks run ahead or were reset, which affects every time-based rule."""
    return find_clock_skew(
        {name: read_table(spark, data_dir, name) for name in DETECTION_TABLES}
    )


def find_logging_gaps(
    inventory: DataFrame, logs: Sequence[DataFrame], gap_threshold: timedelta = DAY
) -> DataFrame:
    """Find arrival gaps longer than ``gap_threshold`` per inventoried host, within the logs' time span.

    Such a gap cannot fit inside a time bucket of that length, so only the first and last arrival per
    host and bucket are needed.
    """
    arrival_bounds = materialize(
        union_all(log.select("computer_name", "arrived_at") for log in logs)
        .groupBy(
            "computer_name", time_bucket("arrived_at", gap_threshold).alias("slot")
        )
        .agg(
            F.min("arrived_at").alias("first_heard"),
            F.max("arrived_at").alias("last_heard"),
        )
    )
    span_start = arrival_bounds.agg(F.min("first_heard")).scalar()
    span_end = arrival_bounds.agg(F.max("last_heard")).scalar()
    # Add a sentinel row per host at the end of the span to capture trailing gaps.
    gap_boundaries = union_all(
        [
            arrival_bounds.join(inventory, "computer_name", "left_semi"),
            inventory.select("computer_name", span_end.alias("first_heard")),
        ]
    )
    host_window = Window.partitionBy("computer_name").orderBy(asc_nulls_last("slot"))
    return gap_boundaries.select(
        "computer_name",
        coalesce(lag("last_heard").over(host_window), span_start).alias("silent_from"),
        col("first_heard").alias("silent_until"),
        isnull("slot").alias("still_silent"),
    ).filter(micros_between("silent_from", "silent_until") > to_micros(gap_threshold))


def silent_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of more than a day in which an inventoried host sent no login or process events."""
    logs = read_tables(spark, data_dir, "login_events", "process_events")
    return find_logging_gaps(read_table(spark, data_dir, "host_inventory"), logs)
