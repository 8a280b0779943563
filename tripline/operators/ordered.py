"""Running totals, lag/lead and as-of joins over ordered groups of any size.

A window partitioned by host sends all rows of the busiest host through one task. To avoid that skew,
oversized groups are split into consecutive slices that are processed in parallel. Preceding slices
are aggregated from the same shuffle and joined to each slice as a single carry-in row.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    desc,
    greatest,
    inline,
    lag,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tripline.operators.joins import union_all
from tripline.operators.slicing import find_slices
from tripline.sources.tables import filter_not_null


def _add_null_safe(one: Column, other: Column) -> Column:
    return coalesce(one + other, one, other)


# Null-safe functions for merging two partial results of each aggregate.
_COMBINERS = {F.sum: _add_null_safe, F.min: least, F.max: greatest}


def _with_optimizer_barrier(
    rows: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Wrap rows in a generator to block column pruning and predicate pushdown, except on ``passthrough_cols``."""
    barrier_struct = struct(
        *(name for name in rows.columns if name not in passthrough_cols)
    )
    return rows.select(*passthrough_cols, inline(array(barrier_struct)))


def _apply_sliced_window(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_aggs: Mapping[str, Column],
    build_columns: Callable[[WindowSpec, Mapping[str, Column]], dict[str, Column]],
    direction: Callable[[str], Column] = asc,
    sample_every: int | None = None,
) -> DataFrame:
    """Add the window columns from ``build_columns``, which may depend on earlier slices only via ``slice_aggs``."""
    slices = find_slices(rows, keys, order, sample_every)
    if slices is None:
        group_window = Window.partitionBy(*keys).orderBy(*map(direction, order))
        return rows.withColumns(
            build_columns(group_window, dict.fromkeys(slice_aggs, lit(None)))
        )
    partition_key = struct("_slice", *keys)
    # The optimizer barriers keep this shuffle identical in both branches, so Spark computes the input once.
    partitioned = slices.assign(rows, "_slice").repartition(partition_key)
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(direction("_slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_aggs = struct(
        *(agg.over(preceding_window).alias(name) for name, agg in slice_aggs.items())
    )
    carry_in = (
        filter_not_null(_with_optimizer_barrier(partitioned), "_slice")
        .groupBy("_slice", *keys)
        .agg(*(agg.alias(name) for name, agg in slice_aggs.items()))
        .select(partition_key.alias("_part"), preceding_aggs.alias("_carried"))
    )
    # The hash comes first only to make sorting cheaper.
    slice_window = Window.partitionBy(xxhash64(partition_key), partition_key).orderBy(
        *map(direction, order)
    )
    return (
        _with_optimizer_barrier(partitioned, ["_slice", *keys])
        .join(carry_in.hint("shuffle_hash"), partition_key == col("_part"), "left")
        .withColumns(
            build_columns(
                slice_window, {name: col("_carried")[name] for name in slice_aggs}
            )
        )
        .select(*rows.columns)
    )


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    /,
    **totals: tuple[Callable[[str], Column], Column],
) -> DataFrame:
    """Add running totals per group, including the current row, given as ``name=(F.sum, F.min or F.max, value)``.

    Rows that tie on ``order`` cannot be split across tasks, so it should end with a unique ID.
    """

    def build_running_totals(
        window: WindowSpec, carry_in: Mapping[str, Column]
    ) -> dict[str, Column]:
        frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return {
            name: _COMBINERS[agg_func](agg_func(name).over(frame), carry_in[name])
            for name, (agg_func, _) in totals.items()
        }

    values = {name: value for name, (_, value) in totals.items()}
    slice_aggs = {name: agg_func(name) for name, (agg_func, _) in totals.items()}
    return _apply_sliced_window(
        rows.withColumns(values), keys, order, slice_aggs, build_running_totals
    )


def with_neighbour(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str,
    columns: Sequence[str] = (),
    following: bool = False,
    sample_every: int | None = None,
) -> DataFrame:
    """Add the previous or following row's ``order`` and ``columns`` as a struct; null if there is no such row."""
    agg_func, direction = (F.min, desc) if following else (F.max, asc)
    return _apply_sliced_window(
        rows.withColumn(name, struct(*order, *columns)),
        keys,
        order,
        {name: agg_func(name)},
        lambda window, carry_in: {
            name: coalesce(lag(name).over(window), carry_in[name])
        },
        direction,
        sample_every,
    )


def join_as_of(
    rows: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time: str,
    name: str,
    strictly_before: bool = False,
) -> DataFrame:
    """Add the latest matching ``history`` row as of each row's time, as a struct. Lookback is unbounded.

    Timestamp ties are broken by the greatest values of the other ``history`` columns, in column order.
    Null keys and times match nothing, but every row of ``rows`` is returned.
    """

    def with_sort_keys(df: DataFrame, priority: int) -> DataFrame:
        return df.withColumns({"_turn": lit(priority), "_tie": xxhash64(*df.columns)})

    row_priority, history_priority = (0, 1) if strictly_before else (1, 0)
    order = [time, "_turn", "_tie"]
    history_struct = struct(
        time, *(column for column in history.columns if column not in (*keys, time))
    )
    candidates = with_sort_keys(
        filter_not_null(history, *keys, time), history_priority
    ).select(*keys, *order, history_struct.alias(name))
    matched = with_running_totals(
        union_all([with_sort_keys(rows, row_priority), candidates]),
        keys,
        order,
        **{name: (F.max, col(name))},
    )
    return matched.filter(col("_turn") == row_priority).drop("_turn", "_tie")


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column], limit: int, name: str
) -> DataFrame:
    """Return the top ``limit`` rows of each group, numbered from 1 in column ``name``.

    Spark applies the limit map-side for limits up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``. Above that, the limit is first applied
    to salted subgroups, so a large group is never sorted by a single task.
    """
    threshold = int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    salt = pmod(xxhash64(*rows.columns), lit(1024))
    for partition_cols in ([[*keys, salt]] if limit > threshold else []) + [keys]:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        rows = rows.withColumn(name, row_number).filter(col(name) <= limit)
    return rows
