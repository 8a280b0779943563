"""Shared DataFrame helpers for corpus operators: tokenization, temporary columns and materialization."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    sha2,
    struct,
    unhex,
)

from tripline.sources.folders import materialize, materialize_measured

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_STORAGE_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Upstream shuffle files are no longer needed once a table is written, and can be as large as the corpus.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def null_to_empty(column: Column | str) -> Column:
    """Replace nulls with the empty string."""
    return coalesce(column, lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def sha256_digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of a text, for use as a join key."""
    return unhex(sha2(text, 256))


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def pack_row(df: DataFrame, /, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct so that they cannot collide with the added temporary columns."""
    return df.select(struct("*").alias("row"), *_alias_columns(temp_columns))


def unpack_row(packed_df: DataFrame, /, **result_columns: Column) -> DataFrame:
    """Restore the columns nested by ``pack_row`` and append the result columns, replacing any of the same name."""
    names = [
        name
        for name in packed_df.schema["row"].dataType.names
        if name.lower() not in result_columns
    ]
    return packed_df.select(
        *(col("row").getField(name).alias(name) for name in names),
        *_alias_columns(result_columns),
    )


def with_columns_evaluated_once(df: DataFrame, /, **columns: Column) -> DataFrame:
    """Add expensive columns through a generator so that Spark cannot inline them into later filters or lambdas."""
    return df.select("*", inline(array(struct(*_alias_columns(columns)))))


@contextmanager
def _storage_settings(spark: SparkSession) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in _STORAGE_SETTINGS}
    for key, value in _STORAGE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared folder so that it survives executor loss, and clean up its shuffle files."""
    with _storage_settings(df.sparkSession):
        return materialize(df)


def materialize_with_metric(
    df: DataFrame, metric: Column | None = None
) -> tuple[DataFrame, Any]:
    """Materialize ``df`` and compute an aggregate metric (the row count by default) in the same pass."""
    with _storage_settings(df.sparkSession):
        return materialize_measured(df, metric)


def materialize_distinct_texts(docs_df: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct texts, materialized as ``text_id, digest, text, copies, first_id``, and total text bytes."""
    texts_df = docs_df.groupBy(null_to_empty("text").alias("text")).agg(
        count("*").alias("copies"), F.min("doc_id").alias("first_id")
    )
    with_ids_df = texts_df.withColumns(
        {"text_id": monotonically_increasing_id(), "digest": sha256_digest(col("text"))}
    )
    return materialize_with_metric(
        with_ids_df, coalesce(F.sum(octet_length("text")), lit(0))
    )


def select_one_row_per_key(
    docs_df: DataFrame, key: Column, keys_df: DataFrame
) -> DataFrame:
    """Return one row of ``docs_df`` for each ``key`` in the single-column ``keys_df``.

    Duplicates are dropped before the shuffle. If rows share a key but differ otherwise, an arbitrary one is kept.
    """
    return unpack_row(
        pack_row(docs_df, key=key)
        .dropDuplicates(["key"])
        .join(keys_df.toDF("key"), "key", "left_semi")
    )
