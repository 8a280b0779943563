"""Executor-side helpers that keep task memory bounded regardless of Arrow batch size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

CHUNK_BYTES = 4 << 20
_ROWS_PER_BATCH = 256
_ITEM_BYTES = {bytes: 1, str: 1, list: 40}


def chunk_by_weight(
    items: Iterable[T], weight_fn: Callable[[T], int], limit: int = CHUNK_BYTES
) -> Iterator[list[T]]:
    """Yield consecutive chunks of items, ending each once its total weight reaches or exceeds ``limit``."""
    chunk, weight = [], 0
    for item in items:
        chunk.append(item)
        weight += weight_fn(item)
        if weight >= limit:
            yield chunk
            chunk, weight = [], 0
    if chunk:
        yield chunk


def values_of(array: pa.Array) -> Iterator[Any]:
    """Yield the values of an Arrow array as Python objects, converting one small slice at a time."""
    for start in range(0, len(array), _ROWS_PER_BATCH):
        yield from array.slice(start, _ROWS_PER_BATCH).to_pylist()


def release_arrow_memory() -> None:
    """Release unused Arrow memory. Call at the end of a task, as reused workers otherwise retain freed buffers."""
    pa.default_memory_pool().release_unused()


def _estimate_row_bytes(row: Sequence[Any]) -> int:
    """Estimate the size of a row in Python memory, in bytes."""
    value_sizes = (
        len(value) * _ITEM_BYTES[type(value)]
        for value in row
        if type(value) in _ITEM_BYTES
    )
    return _ITEM_BYTES[list] * len(row) + sum(value_sizes)


def map_partitions(
    df: DataFrame, transform: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through ``transform`` as tuples, using Arrow batches for input and output."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row for batch in batches for row in zip(*map(values_of, batch.columns))
        )
        for chunk in chunk_by_weight(transform(input_rows), _estimate_row_bytes):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], schema=arrow_schema
            )
        release_arrow_memory()

    return df.mapInArrow(transform_batches, schema)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def singleton_run_mask(run_starts: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking runs of length one, given the mask of run starts."""
    is_singleton = run_starts.copy()
    is_singleton[:-1] &= run_starts[1:]
    return is_singleton


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash that distributes unsigned 64-bit values uniformly."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
