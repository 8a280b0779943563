"""Sessionize activity by inactivity gap, and throttle timestamps to a minimum interval."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnotnull,
    lag,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tripline.functions.times import to_micros, floor_to_multiple, time_bucket
from tripline.operators.joins import lookup_table, union_all
from tripline.operators.ordered import join_as_of
from tripline.sources.folders import materialize, materialize_measured, release


def sessionize_slots(
    df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    gap: timedelta,
    *aggregates: Column,
) -> DataFrame:
    """Aggregate intervals by time bucket (``slot``) and assign each slot a session number.

    More than ``gap`` of inactivity starts a new session. Slots are ``gap`` wide, so intervals that
    start in the same slot always share a session, and even a hot key has at most one row per slot.
    Returns the keys, ``slot``, ``start_time``, ``end_time``, the aggregates and ``session_no``.
    For point-in-time events, pass the same column as ``start_col`` and ``end_col``.
    """
    slots = df.groupBy(*keys, time_bucket(start_col, gap).alias("slot")).agg(
        F.min(start_col).alias("start_time"),
        F.max(end_col).alias("end_time"),
        *aggregates,
    )
    slot_window = Window.partitionBy(*keys).orderBy("slot")
    prev_max_end = F.max("end_time").over(
        slot_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = unix_micros("start_time") - unix_micros(prev_max_end) > to_micros(
        gap
    )
    return (
        slots.withColumn("_opens", is_new_session)
        .withColumn("session_no", count_if("_opens").over(slot_window))
        .drop("_opens")
    )


def throttle_timestamps(
    df: DataFrame, keys: Sequence[str], time_col: str, min_interval: timedelta
) -> DataFrame:
    """Per key, select the first timestamp, then repeatedly the next one at least ``min_interval`` later.

    Each selection depends on the previous one, but hot keys are still processed in parallel. A
    timestamp after an inactivity gap is always selected, and one aggregate per time slot finds
    these. In the slots left unresolved, every timestamp points to the one that would be selected
    after it. Pointer jumping doubles the distance covered in each iteration, so the iteration count
    is logarithmic in the number of selections in the longest continuous burst. Null keys form a group.
    """
    gap_micros = to_micros(min_interval)
    time_micros = unix_micros(time_col)
    timestamps = df.select(
        struct(*keys).alias("key"),
        floor_to_multiple(time_micros, gap_micros).alias("slot"),
        time_micros.alias("at"),
    )
    slots, remaining = materialize_measured(
        _classify_slots(timestamps, gap_micros), count_if("is_open")
    )
    nodes = slots.filter("picked").select("key", "at", "picked")
    pending_count = count_if(col("picked") & isnotnull("next"))
    if remaining:
        unresolved_slots = lookup_table(slots.filter("is_open").select("key", "slot"))
        candidates = materialize(
            timestamps.join(unresolved_slots, ["key", "slot"], "left_semi")
            .drop("slot")
            .distinct()
        )
        pointers = _with_next_pointers(
            union_all([nodes, candidates.withColumn("picked", lit(False))]), gap_micros
        )
        nodes, remaining = materialize_measured(pointers, pending_count)
        release(candidates)
    while remaining:
        next_nodes, remaining = materialize_measured(
            _jump_pointers(nodes), pending_count
        )
        release(nodes)
        nodes = next_nodes
    return nodes.filter("picked").select(
        "key.*", timestamp_micros("at").alias(time_col)
    )


def _classify_slots(timestamps: DataFrame, gap_micros: int) -> DataFrame:
    """Flag slots whose first timestamp is always selected (``picked``) and unresolved slots (``is_open``)."""
    time_micros = col("at")
    slot_window = Window.partitionBy("key").orderBy("slot")
    is_within_gap = (
        time_micros - lag("until").over(slot_window) < gap_micros
    ).eqNullSafe(True)
    last_selected = F.max(when(col("picked"), time_micros)).over(slot_window)
    return (
        timestamps.groupBy("key", "slot")
        .agg(F.min(time_micros).alias("at"), F.max(time_micros).alias("until"))
        .withColumn("picked", ~is_within_gap)
        .withColumn("is_open", col("until") - last_selected >= gap_micros)
    )


def _with_next_pointers(timestamps: DataFrame, gap_micros: int) -> DataFrame:
    """Add a ``next`` pointer to each timestamp's successor, or null if that is already selected."""
    # Negate the timestamps so that the as-of join finds the earliest later one.
    left_df, right_df = (
        timestamps.withColumn("ago", -col("at") - offset) for offset in (gap_micros, 0)
    )
    matched = join_as_of(left_df, right_df, ["key"], "ago", "successor")
    return matched.selectExpr(
        "key", "at", "picked", "IF(successor.picked, NULL, successor.at) AS next"
    )


def _jump_pointers(nodes: DataFrame) -> DataFrame:
    """Select the successors of selected nodes, double every pointer, and drop unselected, unreferenced nodes."""
    targets = nodes.filter("next IS NOT NULL").selectExpr(
        "key", "next AS at", "picked", "true AS is_target"
    )
    two_hops = nodes.join(
        nodes.selectExpr("key", "at AS next", "next AS beyond"), ["key", "next"]
    )
    return (
        union_all(
            [
                nodes.filter("picked").drop("next"),
                targets,
                two_hops.selectExpr("key", "at", "beyond AS next"),
            ]
        )
        .groupBy("key", "at")
        .agg(*(F.max(name).alias(name) for name in ("picked", "next", "is_target")))
        .filter("picked OR is_target")
        .drop("is_target")
    )
