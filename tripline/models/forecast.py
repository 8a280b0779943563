"""Forecast successful logins per country and hour to help detect spikes and outages."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    flatten,
    floor,
    greatest,
    lit,
    pmod,
    size,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from tripline.config import DEFAULT_CUTOFF, DEFAULT_POLICY, Policy
from tripline.functions.times import HOUR, WEEK, to_micros, micros_between
from tripline.operators.joins import union_all
from tripline.sources.folders import materialize
from tripline.sources.tables import deduplicate_events, read_table

_WEEK_HOURS = WEEK // HOUR


def _build_weekly_grid(
    logins: DataFrame, countries: Sequence[str], cutoff: datetime
) -> DataFrame:
    """Count successful logins per country and hour of week, for the forecast week and across all prior weeks."""
    arrived_at = col("arrived_at")
    hour = col("hour")
    login_hours = deduplicate_events(
        logins.filter(
            col("success") & col("geo").isin(*countries) & (arrived_at < cutoff + WEEK)
        ),
        "geo",
        floor(micros_between(lit(cutoff), arrived_at) / to_micros(HOUR)).alias("hour"),
    )
    grid = logins.sparkSession.range(0, _WEEK_HOURS, 1, 1).select(
        col("id").alias("week_hour"), explode(lit(list(countries))).alias("geo")
    )
    return (
        union_all(
            [login_hours.withColumn("week_hour", pmod(hour, lit(_WEEK_HOURS))), grid]
        )
        .groupBy("geo", "week_hour")
        .agg(
            count_if(hour >= 0).alias("actual"),
            count_if(hour < 0).alias("past"),
            collect_set(when(hour < 0, floor(hour / 24))).alias("past_days"),
        )
    )


def _with_pooled_rate(grid: DataFrame) -> DataFrame:
    """Add the ``pooled`` hourly login rate and the number of past ``days`` observed for that weekday."""
    weekday = floor(col("week_hour") / 24)
    hour_of_day = col("week_hour") % 24
    observed_days = collect_list("past_days")

    def count_distinct_days(day_lists: Column) -> Column:
        return size(array_distinct(flatten(day_lists)))

    def sum_past_by(key: Column | str) -> Column:
        return F.sum("past").over(Window.partitionBy(key))

    total_logins = grid.agg(F.sum("past")).scalar()
    avg_daily_logins = grid.agg(
        try_divide(F.sum("past"), count_distinct_days(observed_days))
    ).scalar()
    daily_volume = coalesce(try_divide(sum_past_by(weekday), "days"), avg_daily_logins)
    shares = try_divide(sum_past_by("geo"), total_logins) * try_divide(
        sum_past_by(hour_of_day), total_logins
    )
    grid_with_days = grid.withColumn(
        "days", count_distinct_days(observed_days.over(Window.partitionBy(weekday)))
    )
    return grid_with_days.withColumn("pooled", zeroifnull(daily_volume * shares))


def forecast_week(
    logins: DataFrame, countries: Sequence[str], cutoff: datetime
) -> DataFrame:
    """Forecast the 168 hours starting at ``cutoff`` using only earlier arrivals, and include ``actual`` counts.

    Hourly counts per country are noisy, so the forecast shrinks them towards a pooled rate: weekday
    volume times country share times hour-of-day share. The weight given to each hour's own history
    increases with overdispersion, the variance beyond what Poisson noise explains.
    """
    grid = _with_pooled_rate(materialize(_build_weekly_grid(logins, countries, cutoff)))
    past_count = col("past")
    pooled_rate = col("pooled")
    expected = pooled_rate * col("days")
    excess_variance = try_divide(
        F.sum((past_count - expected) ** 2 - past_count), F.sum(expected**2)
    )
    (dispersion,) = grid.agg(greatest(excess_variance, lit(0.0))).first()
    hour_start = timestamp_micros(
        unix_micros(lit(cutoff)) + col("week_hour") * to_micros(HOUR)
    )
    forecast = pooled_rate * (1 + dispersion * past_count) / (1 + dispersion * expected)
    return grid.select(
        "geo", hour_start.alias("hour_start"), "actual", forecast.alias("forecast")
    )


def login_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = DEFAULT_CUTOFF,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Forecast a week of hourly successful logins for each allowed country."""
    return forecast_week(
        read_table(spark, data_dir, "login_events"), policy.allowed_countries, cutoff
    )
