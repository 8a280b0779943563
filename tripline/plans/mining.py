"""Mine correlation rules from event types that occur in sequence on a host more often than by chance."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    count,
    count_distinct,
    ifnull,
    lit,
    unix_micros,
)

from tripline.functions.text import program_name
from tripline.functions.times import MINUTE, to_micros, floor_to_multiple
from tripline.operators.joins import union_all
from tripline.plans.archive import TIMED_TABLES, event_host
from tripline.sources.folders import materialize, materialize_measured
from tripline.sources.tables import deduplicate_events, filter_not_null, read_table


def count_events_by_timestamp(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Count deduplicated events by ``host``, ``label`` and timestamp (``at``, in epoch microseconds)."""
    label_cols = {
        "login": ["event_code", "logon_type"],
        "process": [program_name("new_process_name")],
    }

    def label_events(log_type: str, log: DataFrame) -> DataFrame:
        label = concat_ws(
            ":",
            lit(log_type),
            *(ifnull(col, lit("")) for col in label_cols.get(log_type, ())),
        )
        host = event_host(log_type)
        ts = unix_micros("event_time")
        return filter_not_null(
            deduplicate_events(
                log, host.alias("host"), label.alias("label"), ts.alias("at")
            ),
            "host",
            "at",
        )

    events = union_all(label_events(log_type, log) for log_type, log in logs.items())
    return events.groupBy("host", "label", "at").agg(count("*").alias("events"))


def count_label_sequences(
    logs: Mapping[str, DataFrame], max_gap: timedelta = 10 * MINUTE, min_events: int = 5
) -> DataFrame:
    """For each label pair, count events of the first followed by the second on the same host within ``max_gap``.

    Time is bucketed by ``max_gap`` to avoid a pairwise join of events. Within a bucket, a label follows
    all events up to its last occurrence there (``until``), and all events from ``max_gap`` before its
    first occurrence in the next bucket onward (``since``).
    """
    bucket_micros = to_micros(max_gap)
    bucketed = count_events_by_timestamp(logs).withColumn(
        "slot", floor_to_multiple(F.col("at"), bucket_micros)
    )
    event_counts, total_events = materialize_measured(bucketed, F.sum("events"))
    bounds = event_counts.groupBy(
        "host", "slot", F.col("label").alias("next_label")
    ).agg(F.max("at").alias("until"), (F.min("at") - bucket_micros).alias("since"))
    match_ranges = materialize(
        union_all(
            [
                bounds.drop("since"),
                bounds.drop("until").withColumn("slot", F.col("slot") - bucket_micros),
            ]
        )
        .groupBy("host", "slot", "next_label")
        .agg(F.max("until").alias("until"), F.min("since").alias("since"))
    )
    sequence_counts = materialize(
        event_counts.join(match_ranges, ["host", "slot"])
        # Exclude self-matches: an event cannot follow itself.
        .filter(
            "at >= since OR at < until OR at = until AND (label != next_label OR events > 1)"
        )
        .groupBy("label", "next_label")
        .agg(
            F.sum("events").alias("followed_events"),
            count_distinct("host").alias("hosts"),
        )
    )
    label_counts = event_counts.groupBy("label").agg(
        F.sum("events").alias("first_events")
    )
    base_rates = sequence_counts.groupBy("next_label").agg(
        (F.sum("followed_events") / lit(total_events)).alias("chance")
    )
    return (
        sequence_counts.filter(
            (F.col("label") != F.col("next_label"))
            & (F.col("followed_events") >= min_events)
        )
        .join(label_counts, "label")
        .join(base_rates, "next_label")
        .withColumn("confidence", F.col("followed_events") / F.col("first_events"))
        .selectExpr(
            "label AS first_label",
            "next_label",
            "first_events",
            "followed_events",
            "hosts",
            "confidence",
            "confidence / chance AS lift",
        )
    )


def correlation_rule_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confidence and lift for event types that follow each other on a host within ten minutes."""
    return count_label_sequences(
        {
            log_type: read_table(spark, data_dir, table)
            for log_type, table in TIMED_TABLES.items()
        }
    )
