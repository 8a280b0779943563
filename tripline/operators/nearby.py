"""Count and find events within a time range of each anchor row, without a range join."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)

from tripline.functions.times import interval, to_micros, micros_between, time_bucket
from tripline.operators.joins import lookup_table, union_all
from tripline.operators.ordered import with_running_totals
from tripline.sources.tables import filter_not_null


def summarize_nearby(
    anchors: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    start: timedelta,
    end: timedelta,
    counts: Mapping[str, Column] | str | None = None,
    earliest: str | None = None,
    time: str = "event_time",
) -> DataFrame:
    """Aggregate the events that match each anchor's keys and occur ``start`` to ``end`` after it, inclusive.

    A range join would produce anchors * events rows for a hot key. Instead, running totals are computed in
    reverse time order and each anchor probes them at both ends of its range, which is linear work.

    Args:
        anchors: distinct rows. All are returned; null keys and times match no event.
        counts: output column for the event count, or a mapping of output columns to conditions to count.
        earliest: output column for the time of the first event, which is null if none matches.
    """
    counts = {counts: lit(True)} if isinstance(counts, str) else dict(counts or {})

    def with_sort_keys(
        df: DataFrame, offset_micros: int, sign: int | None, *values: Column
    ) -> DataFrame:
        # Events have a null sign, so they sort before probes with the same timestamp.
        negated_time = -unix_micros(time) - offset_micros
        sign_col = lit(sign).cast("int")
        tiebreaker = xxhash64(*df.columns)
        return df.select(
            *keys,
            negated_time.alias("_ago"),
            sign_col.alias("_sign"),
            tiebreaker.alias("_tie"),
            *values,
        )

    values = {name: condition.cast("int") for name, condition in counts.items()}
    totals = {name: (F.sum, col(name)) for name in counts}
    if earliest is not None:
        values[earliest], totals[earliest] = col(time), (F.min, col(earliest))
    non_key_cols = [col(name) for name in anchors.columns if name not in keys]
    dfs = [
        with_sort_keys(
            filter_not_null(events, *keys, time),
            0,
            None,
            *(value.alias(name) for name, value in values.items()),
        ),
        with_sort_keys(anchors, to_micros(start), 1, *non_key_cols),
    ]
    if counts:
        dfs.append(with_sort_keys(anchors, to_micros(end) + 1, -1, *non_key_cols))
    probes = with_running_totals(
        union_all(dfs), keys, ["_ago", "_sign", "_tie"], **totals
    ).filter("_sign IS NOT NULL")
    if counts:
        count_aggs = (
            zeroifnull(F.sum(col("_sign") * col(name))).alias(name) for name in counts
        )
        earliest_aggs = (
            F.min(name).alias(name) for name in totals if name not in counts
        )
        probes = probes.groupBy(*anchors.columns).agg(*count_aggs, *earliest_aggs)
    if earliest is not None:
        probes = probes.withColumn(
            earliest,
            when(micros_between(time, earliest) <= to_micros(end), col(earliest)),
        )
    return probes.select(*anchors.columns, *totals)


def prefilter_nearby(
    events: DataFrame,
    anchors: DataFrame,
    keys: Sequence[str],
    start: timedelta,
    end: timedelta,
    time: str = "event_time",
) -> DataFrame:
    """Drop events in time buckets that do not overlap any anchor's range. Useful when anchors are sparse."""
    bucket_width = end - start
    first_bucket = time_bucket(col(time) + interval(start), bucket_width)
    anchor_buckets = anchors.select(
        *keys,
        explode(array(first_bucket, first_bucket + to_micros(bucket_width))).alias(
            "_slot"
        ),
    )
    bucketed_events = events.withColumn("_slot", time_bucket(time, bucket_width))
    return bucketed_events.join(
        lookup_table(anchor_buckets.distinct()), ["_slot", *keys], "left_semi"
    ).select(*events.columns)
