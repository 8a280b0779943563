"""Threat-hunting jobs for password guessing that complement the sliding-window detector."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    collect_list,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    sequence,
    sort_array,
    sqrt,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from tripline import detections
from tripline.config import DEFAULT_POLICY, Policy
from tripline.functions.times import (
    DAY,
    HOUR,
    MICROSECOND,
    MINUTE,
    interval,
    to_micros,
    time_bucket,
    utc_day,
    utc_hour,
)
from tripline.operators.joins import join_null_safe, lookup_table, prefilter
from tripline.operators.nearby import summarize_nearby
from tripline.operators.ordered import top_per_group
from tripline.operators.sessions import sessionize_slots
from tripline.plans.archive import get_unique_failures
from tripline.sources.folders import materialize
from tripline.sources.messages import parse_logins
from tripline.sources.tables import (
    deduplicate_events,
    filter_not_null,
    on_hosts,
    read_table,
    read_tables,
)


def merge_attack_episodes(
    logins: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Merge overlapping or adjacent alert windows per source IP, counting each failure once."""
    window_duration = policy.failure_window
    failures = get_unique_failures(logins, "success", "computer_name")
    episodes = (
        sessionize_slots(
            detections.detect_brute_force(failures, policy),
            ["src_ip"],
            "start_time",
            "start_time",
            window_duration,
            F.count("*").alias("windows"),
            F.max("failed_count").alias("peak_count"),
        )
        .groupBy("src_ip", "session_no")
        .agg(
            F.min("start_time").alias("start_time"),
            (F.max("end_time") + interval(window_duration)).alias("end_time"),
            F.sum("windows").alias("windows"),
            F.max("peak_count").alias("peak_count"),
        )
        .drop("session_no")
    )
    # Include the time slot in the join key, so that a weeks-long episode is spread across partitions.
    slots = sequence(
        time_bucket("start_time", window_duration),
        time_bucket("end_time", window_duration),
        lit(to_micros(window_duration)),
    )
    return (
        join_null_safe(
            failures.withColumn("slot", time_bucket("event_time", window_duration)),
            episodes.withColumn("slot", explode(slots)),
            ["src_ip", "slot"],
        )
        .filter("event_time >= start_time AND event_time < end_time")
        .groupBy(*episodes.columns)
        .agg(
            F.count("*").alias("failures"),
            count_distinct("computer_name").alias("hosts"),
        )
    )


def brute_force_episodes(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Merge each source IP's overlapping alert windows into episodes without double-counting failures."""
    return merge_attack_episodes(read_table(spark, data_dir, "login_events"), policy)


def find_guessed_passwords(
    logins: DataFrame, min_failures: int = 5, lookback: timedelta = 10 * MINUTE
) -> DataFrame:
    """Find successful logins strictly preceded by repeated failures from the same IP, on any host.

    The lookback window spans at most two adjacent time slots, so only pairs of slots with enough
    failures are examined at the event level.
    """
    attempts = filter_not_null(logins, "src_ip", "event_time", "success").withColumn(
        "slot", time_bucket("event_time", lookback)
    )
    slot = col("slot")
    slot_width = to_micros(lookback)
    candidate_slots = (
        detections.failed_logins(attempts)
        .select("src_ip", explode(array(slot - slot_width, slot)).alias("slot"))
        .groupBy("slot", "src_ip")
        .count()
        .filter(col("count") >= min_failures)
        .select("src_ip", explode(array(slot, slot + slot_width)).alias("slot"))
    )
    candidates = attempts.join(
        lookup_table(candidate_slots), ["slot", "src_ip"], "left_semi"
    )
    candidates = materialize(
        deduplicate_events(
            candidates, "src_ip", "computer_name", "event_time", "success"
        )
    )
    successes = candidates.filter("success").drop("success")
    failures = detections.failed_logins(candidates)
    lookback_bounds = (-lookback, -MICROSECOND)
    failure_counts = summarize_nearby(
        successes,
        failures,
        ["src_ip"],
        *lookback_bounds,
        counts="failures",
        earliest="first_failure",
    )
    suspicious_logins = materialize(
        failure_counts.filter(col("failures") >= min_failures)
    )
    return summarize_nearby(
        suspicious_logins,
        failures,
        ["src_ip", "computer_name"],
        *lookback_bounds,
        counts="same_host_failures",
    )


def brute_force_then_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find guessed passwords: successful logins that follow repeated failures from the same IP."""
    return find_guessed_passwords(read_table(spark, data_dir, "login_events"))


def find_spraying_sources(logins: DataFrame, min_hosts: int = 5) -> DataFrame:
    """Find source IPs with failures on many hosts in a clock hour, and list the hosts they logged in to."""
    attempts = deduplicate_events(
        filter_not_null(on_hosts(logins), "src_ip", "success"),
        "src_ip",
        utc_hour("event_time").alias("hour_start"),
        "computer_name",
        "success",
    )
    accessed_host = when(col("entered"), col("computer_name"))
    return (
        attempts.groupBy("src_ip", "hour_start", "computer_name")
        .agg(
            count_if(~col("success")).alias("failed"), F.max("success").alias("entered")
        )
        .groupBy("src_ip", "hour_start")
        .agg(
            count_if(col("failed") > 0).alias("failed_hosts"),
            F.sum("failed").alias("failures"),
            F.max("failed").alias("max_per_host"),
            sort_array(collect_list(accessed_host)).alias("entered_hosts"),
        )
        .filter(col("failed_hosts") >= min_hosts)
    )


def password_spray(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source IPs that spread failed logins over many hosts, and the hosts they logged in to."""
    return find_spraying_sources(read_table(spark, data_dir, "login_events"))


def find_slow_attackers(
    logins: DataFrame,
    min_failures: int = 20,
    within: timedelta = DAY,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Find source IPs that reach ``min_failures`` failures ``within`` a period but never trigger an alert.

    Alerting IPs are first removed at the slot level. Each remaining IP is below the alert rate, so
    its row count is bounded by the archive's time span and is safe to sort in one task.
    """
    failures = get_unique_failures(filter_not_null(logins, "src_ip"), "success")
    alerting_ips = (
        detections.detect_brute_force(failures, policy).select("src_ip").distinct()
    )
    bucketed_failures = failures.withColumn("slot", time_bucket("event_time", HOUR))
    candidate_slots = (
        bucketed_failures.groupBy("src_ip", "slot")
        .count()
        .withColumn("failures", F.sum("count").over(Window.partitionBy("src_ip")))
        .filter(col("failures") >= min_failures)
        .join(alerting_ips, "src_ip", "left_anti")
    )
    running_window = Window.partitionBy("src_ip").orderBy(unix_micros("event_time"))
    expired_window = running_window.rangeBetween(
        Window.unboundedPreceding, -to_micros(within)
    )
    return (
        bucketed_failures.join(candidate_slots, ["src_ip", "slot"])
        .withColumn(
            "trailing",
            F.count("*").over(running_window) - F.count("*").over(expired_window),
        )
        .filter(col("trailing") >= min_failures)
        .groupBy("src_ip")
        .agg(
            F.min("event_time").alias("first_reached"),
            F.max("trailing").alias("peak_count"),
            F.max("failures").alias("failures"),
        )
    )


def slow_brute_force(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find low-and-slow attackers who fail often within a day but stay below the alert rate."""
    return find_slow_attackers(
        read_table(spark, data_dir, "login_events"), policy=policy
    )


def rank_top_attackers(logins: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` source IPs by failures per day and country, with their share of the group total."""
    group_cols = ["event_day", "geo"]
    sources = (
        get_unique_failures(filter_not_null(logins, "src_ip"), "geo", "computer_name")
        .groupBy(
            utc_day("event_time").alias("event_day"), "geo", "src_ip", "computer_name"
        )
        .count()
        .groupBy(*group_cols, "src_ip")
        .agg(F.sum("count").alias("failures"), F.count("computer_name").alias("hosts"))
    )
    top_sources = top_per_group(
        sources, group_cols, [desc("failures"), asc("src_ip")], top_n, "place"
    )
    totals = sources.groupBy(*group_cols).agg(F.sum("failures").alias("total"))
    return join_null_safe(top_sources, totals, group_cols).selectExpr(
        *group_cols,
        "place",
        "src_ip",
        "failures",
        "hosts",
        "failures / total AS failure_share",
    )


def top_attackers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten source IPs with the most failures per day and country, as candidates for blocking."""
    return rank_top_attackers(read_table(spark, data_dir, "login_events"))


def find_failure_spikes(
    logins: DataFrame,
    baseline_hours: int = 168,
    num_stddevs: int = 3,
    min_failures: int = 5,
) -> DataFrame:
    """Find hours in which a host's failures are over ``num_stddevs`` standard deviations above its rolling mean.

    Hours without failures count as zero but need no rows, as the baseline uses only two sums. The
    comparison uses exact integer arithmetic, so rounding cannot affect borderline hours.
    """
    hourly_failures = (
        deduplicate_events(
            detections.failed_logins(on_hosts(logins)),
            "computer_name",
            time_bucket("event_time", HOUR).alias("hour"),
        )
        .groupBy("computer_name", "hour")
        .agg(F.count("*").alias("failures"))
    )
    baseline_window = (
        Window.partitionBy("computer_name")
        .orderBy("hour")
        .rangeBetween(-to_micros(baseline_hours * HOUR), -1)
    )
    count = col("failures").cast("decimal(15)")
    total = col("total")
    sum_squares = col("squares")
    # The excess over the mean is scaled by baseline_hours, and the variance by baseline_hours squared.
    scaled_excess = count * baseline_hours - total
    scaled_variance = sum_squares * baseline_hours - total * total
    sum_terms = {"total": count, "squares": count * count}
    return (
        hourly_failures.withColumns(
            {
                name: zeroifnull(F.sum(term).over(baseline_window))
                for name, term in sum_terms.items()
            }
        )
        .filter(
            (count >= min_failures)
            & (scaled_excess > 0)
            & (scaled_excess * scaled_excess > scaled_variance * num_stddevs**2)
        )
        .select(
            "computer_name",
            timestamp_micros("hour").alias("hour_start"),
            "failures",
            (total.cast("double") / baseline_hours).alias("baseline_mean"),
            (sqrt(scaled_variance) / baseline_hours).alias("baseline_sd"),
        )
    )


def failed_login_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours in which a host's failed logins far exceed its baseline from the previous week."""
    return find_failure_spikes(read_table(spark, data_dir, "login_events"))


def get_attacker_histories(
    records: DataFrame, logins: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Summarize the archived logins of each source IP with a brute-force alert in the topic records."""
    attackers = materialize(
        detections.detect_brute_force(
            filter_not_null(parse_logins(records, mentioning="false"), "src_ip"), policy
        )
        .groupBy("src_ip")
        .agg(F.min("start_time").alias("first_alert"))
    )
    accessed_host = when(col("success"), col("computer_name")).alias("entered")
    attacker_logins = prefilter(
        filter_not_null(logins, "src_ip"), attackers.select("src_ip")
    )
    history = (
        deduplicate_events(
            attacker_logins, "src_ip", "success", "event_time", accessed_host
        )
        .groupBy("src_ip")
        .agg(
            F.count("*").alias("past_events"),
            count_if("success").alias("past_successes"),
            count_distinct("entered").alias("hosts_entered"),
            F.min("event_time").alias("first_seen"),
        )
    )
    return attackers.join(history, "src_ip", "left").fillna(0)


def attacker_retro_hunt(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Search the archive for earlier activity from today's brute-force source IPs."""
    return get_attacker_histories(
        *read_tables(spark, data_dir, "topic_records", "login_events"), policy
    )
