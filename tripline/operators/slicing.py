"""Detect skewed groups that are too large for one task, and range-partition them into slices."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    from_json,
    get,
    lit,
    min_by,
    pmod,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tripline.functions.payloads import MICROSECOND_TIMESTAMP_FORMAT

# Only one row in this many is eligible for sampling, which keeps it cheap and leaves small inputs unsplit.
SAMPLE_EVERY = 64
# One task's fair share of the rows is represented by this many samples, and split into this many slices.
_SAMPLES_PER_TASK = 64
_SLICES_PER_TASK = 4
# Split points are collected to the driver and embedded in the query plan, so their number is capped.
_MAX_SPLIT_POINTS = 4096

_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": MICROSECOND_TIMESTAMP_FORMAT,
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class Slices:
    """Split points for the hot groups: ``cuts`` is a sorted array of ``size`` values of ``position``."""

    is_hot: Column
    position: Column
    cuts: Column
    size: int

    def assign(self, df: DataFrame, name: str) -> DataFrame:
        """Add each row's slice number, ascending within its group, or null if the group is not hot."""
        slice_id = col(name)
        df = df.withColumns(
            {name: when(self.is_hot, 0), "_position": when(self.is_hot, self.position)}
        )
        # Binary search with one projection per step, so that it stays in whole-stage codegen.
        for level in reversed(range(self.size.bit_length())):
            candidate_id = slice_id + 2**level
            is_at_or_after_split = get(self.cuts, candidate_id - 1) <= col("_position")
            df = df.withColumn(
                name, when(is_at_or_after_split, candidate_id).otherwise(slice_id)
            )
        return df.drop("_position")


def find_slices(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sample_every: int | None = None,
) -> Slices | None:
    """Return split points for groups that exceed one task's fair share of the rows, or None if none do.

    Split points come from a sample, so slices are similar in size whether a group spans weeks or is
    concentrated on one timestamp. The sample affects only partitioning, never results. Sampling
    runs one job, whose filter Spark pushes below any deduplication. A lower ``sample_every`` than
    the default lets smaller groups be split.
    """
    spark = df.sparkSession
    num_tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    num_samples = min(num_tasks, _MAX_SPLIT_POINTS) * _SAMPLES_PER_TASK
    samples_per_slice = max(
        _SAMPLES_PER_TASK // _SLICES_PER_TASK,
        math.ceil(num_samples / _MAX_SPLIT_POINTS),
    )
    group_hash = xxhash64(lit(0), *keys)
    row_hash = xxhash64(*keys, *order)
    position = struct(group_hash.alias("_group"), *order)
    boundary_samples = F.filter(
        "drawn", lambda _, index: (index + 1) % samples_per_slice == 0
    )
    split_points = (
        df.filter(row_hash % (sample_every or SAMPLE_EVERY) == 0)
        .groupBy(pmod(F.hash(row_hash), lit(num_samples)))
        .agg(min_by(position, row_hash).alias("position"))
        .groupBy("position._group")
        .agg(sort_array(collect_list("position")).alias("drawn"))
        .filter(F.size("drawn") > _SAMPLES_PER_TASK)
        .select("_group", explode(boundary_samples).alias("cut"))
    )
    split_rows = split_points.select(
        "_group", to_json("cut", _LOSSLESS_JSON_OPTIONS)
    ).collect()
    if not split_rows:
        return None
    # Pass the split points back as JSON so that the plan holds one literal instead of thousands.
    group_hashes, json_values = zip(*split_rows)
    split_array = from_json(
        lit(f"[{','.join(json_values)}]"),
        ArrayType(split_points.schema["cut"].dataType),
        _LOSSLESS_JSON_OPTIONS,
    )
    return Slices(
        group_hash.isin(sorted(set(group_hashes))),
        position,
        sort_array(split_array),
        len(split_rows),
    )
