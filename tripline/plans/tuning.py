"""What-if reports for tuning the brute-force detector's window, threshold and watermark delay."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    greatest,
    inline,
    lag,
    lead,
    lit,
    struct,
    zeroifnull,
)

from tripline.config import DEFAULT_POLICY, Policy
from tripline.detections import failure_window
from tripline.functions.times import MINUTE, to_micros, micros_between, time_bucket
from tripline.operators.joins import union_all
from tripline.operators.ordered import with_running_totals
from tripline.plans.archive import get_unique_failures
from tripline.sources.tables import literal_table, read_table


def _group_equivalent_windows(
    failures: DataFrame, window_minutes: Sequence[int], policy: Policy
) -> DataFrame:
    """Group consecutive sliding windows that contain the same failures, per source and window length.

    Each row represents ``windows`` windows containing the source's failures ``passed`` + 1 through ``entered``.
    Contents change only when a failure enters or leaves, so long windows cost no more than short ones.
    """
    slide_micros = to_micros(policy.failure_slide)
    if any(to_micros(minutes * MINUTE) % slide_micros for minutes in window_minutes):
        raise ValueError("every window length must be a multiple of the slide")
    panes = failures.groupBy(
        "src_ip", time_bucket("event_time", policy.failure_slide).alias("pane")
    )
    next_pane = col("pane") + slide_micros
    count = col("count")
    zero = lit(0).cast("bigint")

    def build_delta(
        minutes: int, start: Column, entering: Column, leaving: Column
    ) -> Column:
        return struct(
            lit(minutes).alias("window_minutes"),
            start.alias("start"),
            entering.alias("entering"),
            leaving.alias("leaving"),
        )

    deltas = array(
        *(
            build_delta(m, next_pane - to_micros(m * MINUTE), count, zero)
            for m in window_minutes
        ),
        *(build_delta(m, next_pane, zero, count) for m in window_minutes),
    )
    window_spec = Window.partitionBy("src_ip", "window_minutes").orderBy("start")
    n_windows = (lead("start").over(window_spec) - col("start")) / slide_micros
    return (
        panes.count()
        .select("src_ip", inline(deltas))
        .withColumns(
            {
                "entered": F.sum("entering").over(window_spec),
                "passed": F.sum("leaving").over(window_spec),
                "windows": n_windows.cast("bigint"),
            }
        )
        .filter("windows > 0")
    )


def sweep_thresholds(
    logins: DataFrame,
    window_minutes: Sequence[int] = (1, 2, 10),
    thresholds: Sequence[int] = (3, 5, 10),
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Count alerts, alerting sources and failures covered by any alert, per window length and threshold."""
    param_columns = ["window_minutes", "threshold"]
    prev_entered = lag("entered").over(
        Window.partitionBy("src_ip", *param_columns).orderBy("start")
    )
    alert_counts = (
        _group_equivalent_windows(get_unique_failures(logins), window_minutes, policy)
        .withColumn("threshold", explode(lit(list(thresholds))))
        .filter("entered - passed >= threshold")
        .select(
            *param_columns,
            col("windows").alias("alerts"),
            prev_entered.isNull().cast("int").alias("sources"),
            (col("entered") - greatest("passed", prev_entered)).alias(
                "failures_covered"
            ),
        )
    )
    param_grid = literal_table(
        logins.sparkSession,
        product(window_minutes, thresholds),
        "window_minutes int, threshold int",
    )
    totals = (
        zeroifnull(F.sum(metric)).alias(metric)
        for metric in ("alerts", "sources", "failures_covered")
    )
    return union_all([alert_counts, param_grid]).groupBy(*param_columns).agg(*totals)


def brute_force_threshold_sweep(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Report how many brute-force alerts alternative window lengths and thresholds would raise."""
    return sweep_thresholds(read_table(spark, data_dir, "login_events"), policy=policy)


def compute_watermark_losses(
    logins: DataFrame,
    delay_minutes: Sequence[int] = (1, 5, 15, 60),
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Count the failures dropped and the alerts retained and lost for each watermark delay.

    A failure is late if its event time trails the maximum event time seen so far by more than the delay.
    """
    # Break arrival ties by event time, so failures that arrive together cannot make each other late.
    sort_keys = ["arrived_at", "event_time", "event_id"]
    with_max_time = with_running_totals(
        get_unique_failures(logins, "arrived_at"),
        [],
        sort_keys,
        newest=(F.max, col("event_time")),
    )
    lag_micros = micros_between("event_time", "newest")
    late_flags = {
        delay: lag_micros > to_micros(delay * MINUTE) for delay in delay_minutes
    }
    # Sliding windows overlap, so count each late failure only in its last window to avoid double counting.
    is_last_window = micros_between("window.start", "event_time") < to_micros(
        policy.failure_slide
    )
    window_counts = (
        with_max_time.withColumn("window", failure_window(policy))
        .groupBy("src_ip", "window.start")
        .agg(
            F.count("*").alias("failures"),
            *(
                count_if(is_late).alias(f"late_{delay}")
                for delay, is_late in late_flags.items()
            ),
            *(
                count_if(is_late & is_last_window).alias(f"tally_{delay}")
                for delay, is_late in late_flags.items()
            ),
        )
    )

    def build_metrics(delay: int) -> Column:
        is_alert = col("failures") >= policy.failure_threshold
        is_retained = col("failures") - col(f"late_{delay}") >= policy.failure_threshold
        return struct(
            lit(delay).alias("delay_minutes"),
            zeroifnull(F.sum(f"tally_{delay}")).alias("late_failures"),
            count_if(is_retained).alias("alerts_kept"),
            count_if(is_alert & ~is_retained).alias("alerts_lost"),
        )

    metrics = window_counts.agg(
        array(*map(build_metrics, delay_minutes)).alias("reports")
    )
    return metrics.select(inline("reports"))


def lateness_loss_audit(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count the failures and brute-force alerts that would be lost with each watermark delay."""
    return compute_watermark_losses(
        read_table(spark, data_dir, "login_events"), policy=policy
    )
