"""Join helpers that Spark does not provide directly: time-range, null-safe and size-aware joins."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    shiftright,
    struct,
    to_json,
    xxhash64,
)

from tripline.functions.times import interval, to_micros, time_bucket
from tripline.sources.folders import materialize, materialize_measured

BROADCAST_BYTES = 32 << 20
# Maximum Bloom filter size in 64-bit words. With four million keys, the false positive rate is about 4%.
_BLOOM_FILTER_WORDS = 1 << 19


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = (
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_aliases.items()
    )
    joined = left.join(
        right.withColumnsRenamed(right_aliases), reduce(operator.and_, conditions), how
    )
    return joined.drop(*right_aliases.values())


def join_within(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    max_delay: timedelta,
) -> DataFrame:
    """Join on ``keys`` where ``right_time`` is 0 to ``max_delay`` after ``left_time``, inclusive.

    The time bucket is part of the join key. This spreads a hot key across partitions, and each row is
    compared only with the two buckets that can contain matches. On streams with watermarks, the
    time condition also lets Spark evict state for rows that can no longer match.
    """
    bucket = time_bucket(left_time, max_delay)
    left_bucketed = left.withColumn(
        "_slot", explode(array(bucket, bucket + to_micros(max_delay)))
    )
    right_bucketed = right.withColumn("_slot", time_bucket(right_time, max_delay))
    in_range = col(right_time).between(
        col(left_time), col(left_time) + interval(max_delay)
    )
    return (
        left_bucketed.join(right_bucketed, ["_slot", *keys])
        .filter(in_range)
        .drop("_slot")
    )


def _materialize_and_check_size(df: DataFrame, limit: int) -> tuple[DataFrame, bool]:
    """Materialize ``df`` and check whether it fits in ``limit`` bytes.

    Size is measured as JSON, because the compressed size can be 100 times smaller than the data.
    """
    materialized, size_bytes = materialize_measured(
        df, F.sum(octet_length(to_json(struct("*"))))
    )
    return materialized, (size_bytes or 0) <= limit


def lookup_table(df: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Materialize ``df`` for use as the right side of joins, with a join hint based on its size.

    Tables up to ``limit`` bytes are broadcast, which avoids shuffling the left side. Larger ones
    use a sort-merge join on the materialized table, which lets Spark split skewed partitions.
    """
    materialized, can_broadcast = _materialize_and_check_size(df, limit)
    return broadcast(materialized) if can_broadcast else materialized.hint("merge")


def prefilter(
    df: DataFrame, keys_df: DataFrame, limit: int = BROADCAST_BYTES
) -> DataFrame:
    """Drop rows whose key is not in ``keys_df``, if it is small enough for a broadcast semi join.

    Otherwise all rows are returned. Use this before an aggregation whose result is later joined to
    the same keys.
    """
    materialized, can_broadcast = _materialize_and_check_size(keys_df, limit)
    return (
        df.join(broadcast(materialized), keys_df.columns, "left_semi")
        if can_broadcast
        else df
    )


def flag_possible_matches(
    df: DataFrame, keys_df: DataFrame, flag_col: str
) -> DataFrame:
    """Add a Boolean ``flag_col`` that is true for every row whose key is in ``keys_df``, with few false positives.

    The keys, which must have the same types on both sides, are broadcast as a Bloom filter of bounded
    size. ``df`` is therefore never shuffled, and only flagged rows need an exact join.
    """
    key_hash = xxhash64(*keys_df.columns)
    word_index = pmod(key_hash, lit(_BLOOM_FILTER_WORDS))
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (40, 46, 52)
    )
    bit1, bit2, bit3 = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    )
    bit_mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_filter = materialize(
        keys_df.groupBy(word_index.alias("_word")).agg(bit_or(bit_mask).alias("_bits"))
    )
    return (
        df.join(broadcast(bloom_filter), word_index == col("_word"), "left")
        .withColumn(flag_col, col("_bits").bitwiseAND(bit_mask).eqNullSafe(bit_mask))
        .drop("_word", "_bits")
    )
