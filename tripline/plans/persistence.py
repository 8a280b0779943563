"""Threat hunting queries for persistence: scheduled tasks, registry Run keys and new services."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lower, struct, when

from tripline.config import INSTALL_TOPIC
from tripline.functions.text import has_path_part, program_name
from tripline.functions.times import SECOND, to_micros, micros_between
from tripline.operators.ordered import with_neighbour
from tripline.sources.messages import parse_topic
from tripline.sources.tables import (
    deduplicate_events,
    filter_not_null,
    on_hosts,
    read_table,
    read_tables,
)
from tripline.sources.topics import ARRIVAL_ORDER


def find_periodic_programs(
    processes: DataFrame,
    min_launches: int = 10,
    jitter_percent: int = 10,
    min_periodic_percent: int = 80,
) -> DataFrame:
    """Find programs for which most gaps between launches on a host are close to the median gap.

    The exact median is computed from a histogram of gap lengths. Distinct gaps sum to at most the
    archive's time span, so a month of data has at most a few million, regardless of the launch count.
    """
    keys = ["computer_name", "program"]
    launches = (
        filter_not_null(on_hosts(processes), "new_process_name")
        .select(
            "computer_name",
            program_name("new_process_name").alias("program"),
            "event_time",
        )
        .distinct()
    )
    histogram = (
        with_neighbour(launches, keys, ["event_time"], "previous")
        .filter("previous IS NOT NULL")
        .groupBy(
            *keys, micros_between("previous.event_time", "event_time").alias("gap")
        )
        .count()
    )
    program_window = Window.partitionBy(*keys)
    gap = col("gap")
    gap_count = col("gaps")
    twice_median = col("twice_median")

    def min_gap_where(condition: Column) -> Column:
        return F.min(when(condition, gap)).over(program_window)

    twice_rank = 2 * col("up_to")
    twice_deviation = F.abs(2 * gap - twice_median).cast("decimal(20)")
    is_within_jitter = (
        twice_deviation * 100 <= twice_median.cast("decimal(20)") * jitter_percent
    )
    return (
        histogram.withColumn(
            "up_to", F.sum("count").over(program_window.orderBy("gap"))
        )
        .withColumn("gaps", F.sum("count").over(program_window))
        .filter(gap_count + 1 >= min_launches)
        .withColumn(
            "twice_median",
            min_gap_where(twice_rank >= gap_count)
            + min_gap_where(twice_rank > gap_count),
        )
        .groupBy(*keys, "gaps", "twice_median")
        .agg(
            F.sum(when(is_within_jitter, col("count")).otherwise(0)).alias(
                "steady_gaps"
            )
        )
        .filter(col("steady_gaps") * 100 >= gap_count * min_periodic_percent)
        .select(
            *keys,
            (gap_count + 1).alias("launches"),
            (twice_median / to_micros(2 * SECOND)).alias("median_gap"),
            "steady_gaps",
        )
    )


def periodic_launches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely scheduled tasks: programs launched on a host at nearly constant intervals."""
    return find_periodic_programs(read_table(spark, data_dir, "process_events"))


def find_run_key_changes(registry_events: DataFrame) -> DataFrame:
    """Find changes to keys with ``Run`` in the path; ``whole_key`` flags a full ``Run`` or ``RunOnce`` segment."""
    changes = deduplicate_events(
        registry_events.filter(col("object_name").contains("Run")),
        "arrived_at",
        "account_name",
        "object_name",
        "operation_type",
    )
    return changes.withColumn(
        "whole_key", has_path_part("object_name", "Run", "RunOnce")
    )


def registry_run_key_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on registry changes that may make a program start automatically."""
    return find_run_key_changes(read_table(spark, data_dir, "registry_events"))


def find_new_system_services(
    records: DataFrame, archived_installs: DataFrame
) -> DataFrame:
    """Find services installed as SYSTEM that appear in the topic records but not in the archive."""
    known_services = archived_installs.select(
        lower("service_name").alias("service")
    ).distinct()
    return (
        parse_topic(records, INSTALL_TOPIC)
        .filter("`Security ID` = 'SYSTEM' AND ServiceName IS NOT NULL")
        .groupBy(lower("ServiceName").alias("service"), "AccountName")
        .agg(
            count("*").alias("installs"),
            F.min(struct(*ARRIVAL_ORDER, "AccountName")).alias("earliest"),
        )
        .groupBy("service")
        .agg(
            F.sum("installs").alias("system_installs"),
            count("AccountName").alias("machines"),
            F.min("earliest")["arrived_at"].alias("first_arrival"),
            F.min("earliest")["AccountName"].alias("first_machine"),
        )
        .join(known_services, "service", "left_anti")
    )


def unknown_system_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on previously unseen services installed as SYSTEM, with install and machine counts."""
    return find_new_system_services(
        *read_tables(spark, data_dir, "topic_records", "install_events")
    )
