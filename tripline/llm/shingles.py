"""Build word shingle sets and count how many of each text's shingles occur in other texts."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from xxhash import xxh3_64_intdigest

from tripline.llm.batches import (
    chunk_by_weight,
    run_start_mask,
    map_partitions,
    splitmix64,
    singleton_run_mask,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Number of shingles a map task sorts at a time, and bytes of input text per hash range.
_SHINGLES_PER_BATCH = 1 << 20
_TEXT_BYTES_PER_RANGE = 12 << 20

_SHINGLE_BLOCK_SCHEMA = (
    "hash_range int, chunk bigint, roster binary, owners binary, marks binary"
)
# Sentinel owner for a shingle shared by multiple texts in a chunk. A chunk has fewer texts than this.
_NO_OWNER = 0xFFFF


def hash_shingles(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of all ``width``-word shingles, after ASCII lowercasing.

    A text with fewer words produces one shingle, and a text with no words produces none.
    """
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    n_shingles = max(len(word_hashes) - width + 1, 1)
    hashes = word_hashes[:n_shingles]
    for offset in range(1, min(width, len(word_hashes))):
        hashes = hashes * _HASH_MULTIPLIER + word_hashes[offset : offset + n_shingles]
    hashes = np.sort(hashes)
    return hashes[run_start_mask(hashes)]


def _pack_shingle_blocks(
    texts: Iterator[tuple], width: int, n_ranges: int
) -> Iterator[tuple]:
    """Pack the distinct shingles of each chunk of texts into one row per hash range, at six bytes per shingle.

    Each shingle is stored as a 32-bit fingerprint (``marks``) and its sole owner's index within the chunk.
    A chunk's first block also carries its metadata (``roster``): ids, set sizes and within-chunk shared counts.
    """
    hashed_texts = (
        (text_id, hash_shingles(text, width)) for text_id, text in texts if text.strip()
    )
    for chunk in chunk_by_weight(
        hashed_texts,
        lambda entry: len(entry[1]) + _SHINGLES_PER_BATCH // _NO_OWNER,
        _SHINGLES_PER_BATCH,
    ):
        text_ids, shingle_sets = zip(*chunk)
        sizes = np.array([*map(len, shingle_sets)])
        hashes = np.concatenate(shingle_sets)
        order = np.argsort(hashes)
        hashes = hashes[order]
        owners = np.repeat(np.arange(len(chunk), dtype=np.uint16), sizes)[order]
        is_first = run_start_mask(hashes)
        is_shared = ~singleton_run_mask(is_first)
        metadata = np.array(
            [text_ids, sizes, np.bincount(owners[is_shared], minlength=len(chunk))]
        ).tobytes()
        owners[is_shared] = _NO_OWNER
        hashes = hashes[is_first]
        owners = owners[is_first]
        range_ids = (hashes >> 32) * np.uint64(n_ranges) >> 32
        fingerprints = hashes.astype(np.uint32)
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(range_ids)), len(range_ids)]
        ):
            packed = owners[start:end].tobytes(), fingerprints[start:end].tobytes()
            yield int(range_ids[start]), text_ids[0], (
                None if start else metadata
            ), *packed


def _unpack_arrays(column: pa.ChunkedArray, dtype: type) -> list[np.ndarray]:
    return [np.frombuffer(packed, dtype) for packed in column.drop_null().to_pylist()]


def _find_shared_shingles(parcels: pa.Table) -> pa.Table:
    """Filter each block in a hash range to the owners of shingles that also occur in another block."""
    fingerprints = np.concatenate(_unpack_arrays(parcels["marks"], np.uint32))
    owners = _unpack_arrays(parcels["owners"], np.uint16)
    order = np.argsort(fingerprints)
    is_shared = np.empty(len(fingerprints), bool)
    is_shared[order] = ~singleton_run_mask(run_start_mask(fingerprints[order]))
    block_masks = np.split(is_shared, np.cumsum([*map(len, owners)])[:-1])
    shared_owners = [
        block_owners[mask & (block_owners != _NO_OWNER)].tobytes()
        for block_owners, mask in zip(owners, block_masks)
    ]
    return parcels.select(["chunk", "roster"]).append_column(
        "owners", pa.array(shared_owners)
    )


def _sum_shared_counts(answers: pa.Table) -> pa.Table:
    text_ids, sizes, within_chunk_counts = _unpack_arrays(answers["roster"], np.int64)[
        0
    ].reshape(3, -1)
    cross_chunk_counts = np.bincount(
        np.concatenate(_unpack_arrays(answers["owners"], np.uint16)),
        minlength=len(text_ids),
    )
    return pa.table(
        {
            "text_id": text_ids,
            "size": sizes,
            "shared": within_chunk_counts + cross_chunk_counts,
        }
    )


def count_shingles(texts: DataFrame, text_bytes: int, width: int) -> DataFrame:
    """Return each non-blank text's shingle set ``size`` and an upper bound on its ``shared`` shingle count.

    The bound never underestimates; fingerprint collisions inflate it by less than one in a thousand.
    """
    spark = texts.sparkSession
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_ranges = max(
        math.ceil(text_bytes / _TEXT_BYTES_PER_RANGE),
        spark.sparkContext.defaultParallelism,
    )
    if n_ranges > n_partitions:
        # Round up so that every partition gets the same number of ranges.
        n_ranges += -n_ranges % n_partitions
    pack_blocks = partial(_pack_shingle_blocks, width=width, n_ranges=n_ranges)
    return (
        map_partitions(
            texts.select("text_id", col("text").cast("binary")),
            pack_blocks,
            _SHINGLE_BLOCK_SCHEMA,
        )
        .repartitionById(min(n_ranges, n_partitions), "hash_range")
        .groupBy("hash_range")
        .applyInArrow(
            _find_shared_shingles, "chunk bigint, roster binary, owners binary"
        )
        .groupBy("chunk")
        .applyInArrow(_sum_shared_counts, "text_id bigint, size bigint, shared bigint")
    )


def with_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """Replace the ``text`` column with ``shingles``, an array of shingle hashes."""

    @arrow_udf("array<bigint>")
    def hash_shingles_udf(batch: pa.Array) -> pa.Array:
        shingle_sets = [
            splitmix64(hash_shingles(text.as_py(), width)).view(np.int64)
            for text in batch
        ]
        return pa.array(shingle_sets, pa.list_(pa.int64()))

    return texts.withColumn(
        "shingles", hash_shingles_udf(col("text").cast("binary"))
    ).drop("text")
