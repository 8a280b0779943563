"""Salted join of per-group results back to their rows, for heavily skewed join keys.

A plain join sends all duplicates of a text to one task. Salting spreads a large group over a number of
buckets proportional to its size, and only the group's single result row is replicated to each bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tripline.llm.frames import materialize_with_metric

# Salt buckets are hash-partitioned across tasks, so each holds only a fraction of a task's target load.
_SALT_BUCKETS_PER_TASK = 4
_MIN_ROWS_PER_SALT_BUCKET = 16


def salted_join(
    df: DataFrame,
    groups: DataFrame,
    join_key: str,
    size_col: str,
    salt_cols: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to ``groups``, which has one row per ``join_key`` with the group's size in ``size_col``.

    The salt is a hash of ``salt_cols``, so bucket assignment is deterministic across task retries.
    ``groups`` is materialized first. Only keys with multiple salt buckets are broadcast: fewer than
    four per shuffle partition, regardless of input size. Keys should be ids or digests.
    """
    groups, total_rows = materialize_with_metric(
        groups, coalesce(F.sum(size_col), lit(0))
    )
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = ceil(
        col(size_col)
        / max(
            total_rows / (n_partitions * _SALT_BUCKETS_PER_TASK),
            _MIN_ROWS_PER_SALT_BUCKET,
        )
    )
    skewed_keys = groups.filter(n_buckets > 1).select(
        join_key, n_buckets.alias("_lanes")
    )
    salt = pmod(xxhash64(*salt_cols), coalesce("_lanes", lit(1)))
    return (
        df.join(broadcast(skewed_keys), join_key, "left")
        .withColumn("_lane", salt)
        .drop("_lanes")
        .join(
            groups.withColumn("_lane", explode(sequence(lit(0), n_buckets - 1))),
            [join_key, "_lane"],
            how,
        )
        .drop("_lane")
    )
