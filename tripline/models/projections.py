"""Weighted host vectors, compared using random projections that approximately preserve cosine similarity.

A dense projection takes 4 KB, while most vectors contain only a few hosts. A *vector* is therefore a list
of scaled sparse terms holding hosts and weights, and is projected lazily in the task that needs its values.
A vector is stored and shuffled as a dense projection only when its sparse form would be larger.
Final projections are always rounded to single precision, so results do not depend on whether they were stored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    least,
    lit,
    pmod,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

# A projection is computed in parts, each with one sign per bit of a 64-bit hash of the host.
# With 1,024 dimensions in total, the cosine estimate has a standard error of 0.03.
_PARTS, _DIMENSIONS = 16, 64
# Break-even point: a sparse vector with this many hosts takes as many bytes as a dense projection.
_MAX_SPARSE_HOSTS = 128
# Larger sums are salted into buckets of about this many hosts, so no single task processes a whole hot key.
_HOSTS_PER_SALT = 2048

_BYTE_TO_SIGNS = (
    np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
    * 2.0
    - 1
)
_VECTOR_TYPE = "array<struct<scale: double, hosts: array<struct<host: string, weight: double>>, projection: array<float>>>"


def _apply_to_projections(
    func: Callable[..., Any], return_type: pa.DataType, *vector_cols: str
) -> Column:
    """Apply ``func`` to the projections of each row's vectors. A null vector projects to zero."""

    # These are nested functions so that executors do not need the library installed.
    def iter_list_values(list_array: pa.Array) -> Iterator[np.ndarray]:
        values = list_array.values.to_numpy()
        return (
            values[start:end] for start, end in pairwise(list_array.offsets.to_pylist())
        )

    def project_batch(batch: pa.Array) -> Iterator[np.ndarray]:
        scales, *list_arrays = batch.flatten().flatten()
        terms = (
            zip(scales.to_numpy(), *map(iter_list_values, list_arrays))
            if len(scales)
            else ()
        )
        for n_terms in batch.value_lengths().fill_null(0).to_pylist():
            total = np.zeros(_PARTS * _DIMENSIONS)
            for scale, hashes, weights, projection in islice(terms, n_terms):
                if len(weights):
                    host_hash_bytes = np.ascontiguousarray(
                        hashes.reshape(_PARTS, -1).T
                    ).view(np.uint8)
                    projection = np.float32(
                        weights
                        @ _BYTE_TO_SIGNS.take(host_hash_bytes, axis=0).reshape(
                            len(weights), -1
                        )
                    )
                total += scale * projection
            yield total

    @arrow_udf(from_arrow_type(return_type))
    def projection_udf(*batches: pa.Array) -> pa.Array:
        return pa.array([*map(func, *map(project_batch, batches))], return_type)

    def hash_term(term: Column) -> Column:
        def hash_hosts(part: int) -> Column:
            return transform(
                term["hosts"], lambda entry: xxhash64(lit(part), entry["host"])
            )

        all_hashes = concat(*map(hash_hosts, range(_PARTS)))
        return struct(
            term["scale"], all_hashes, term["hosts"]["weight"], term["projection"]
        )

    return projection_udf(
        *(transform(vector_col, hash_term) for vector_col in vector_cols)
    )


def vector_norm(vector_col: str) -> Column:
    """Return the Euclidean norm of a vector's projection."""
    return _apply_to_projections(
        lambda values: np.linalg.norm(np.float32(values).astype(float)),
        pa.float64(),
        vector_col,
    )


def cosine_similarity(left: str, right: str) -> Column:
    """Estimate the cosine similarity of two vectors; null if either is null or zero."""

    def compute_cosine(u: np.ndarray, v: np.ndarray) -> float | None:
        u, v = np.float32([u, v]).astype(float)
        norm_product = np.sqrt((u @ u) * (v @ v))
        # Weights are never negative, so an estimate below zero is noise.
        return (
            min(max(u @ v, 0.0), norm_product) / norm_product if norm_product else None
        )

    return _apply_to_projections(compute_cosine, pa.float64(), left, right)


def stored_size(n_hosts: Column | str) -> Column:
    """Return the storage size of a vector with ``n_hosts`` hosts, measured in sparse entries."""
    return least(n_hosts, lit(_MAX_SPARSE_HOSTS))


def _single_term_vector(hosts: Column, projection: Column) -> Column:
    return array(struct(lit(1.0), hosts, projection)).cast(_VECTOR_TYPE)


def _add_up(terms: DataFrame, key: str, salt_by: str, vector_agg: Column) -> DataFrame:
    is_sparse = col("size") <= _MAX_SPARSE_HOSTS
    salt = pmod(xxhash64(salt_by), ceil(col("size") / _HOSTS_PER_SALT))
    salted_groups = (
        terms.withColumn("lane", salt)
        .repartition(key, "lane")
        .groupBy(key, "lane", "size")
    )
    vectors = salted_groups.agg(vector_agg.alias("vector"))
    parts = _apply_to_projections(
        lambda values: [*values.reshape(_PARTS, -1)],
        pa.list_(pa.list_(pa.float64())),
        "vector",
    )
    elementwise_sum = expr(
        f"array({', '.join(f'sum(piece[{i}])' for i in range(_DIMENSIONS))})"
    ).cast("array<float>")
    full_projection = flatten(
        sort_array(collect_list(struct("part", "piece")))["piece"]
    )
    dense_vectors = (
        vectors.where(~is_sparse)
        .select(key, posexplode_outer(parts).alias("part", "piece"))
        .groupBy(key, "part")
        .agg(elementwise_sum.alias("piece"))
        .groupBy(key)
        .agg(_single_term_vector(array(), full_projection).alias("vector"))
    )
    return vectors.where(is_sparse).select(key, "vector").unionByName(dense_vectors)


def sum_host_vectors(terms: DataFrame, key: str) -> DataFrame:
    """Aggregate ``host`` and ``weight`` rows into one ``vector`` per key. ``size`` must be the key's row count."""
    return _add_up(
        terms,
        key,
        "host",
        _single_term_vector(collect_list(struct("host", "weight")), array()),
    )


def sum_vectors(terms: DataFrame, key: str, salt_by: str) -> DataFrame:
    """Sum each key's ``vector`` values, which must come from ``sum_host_vectors``, scaled by ``weight``.

    ``size`` must be the total ``stored_size`` of the key's vectors. ``salt_by`` identifies them within the key.
    """
    return _add_up(
        terms,
        key,
        salt_by,
        collect_list(col("vector")[0].withField("scale", col("weight"))),
    )
