"""Exact substring deduplication: remove repeated passages of a minimum length using prefix-free parsing.

A first pass counts stems, at a cost of a few bytes per phrase. Only the contexts of a duplicate stem
can contain a repeat. These are shuffled by stem, and each task sorts their suffixes in corpus suffix
order so that repeats are adjacent. Skewed stems are sorted in shards, and one more shuffle compares
the distinct suffixes across shards. Stems and those suffixes are shuffled as 128-bit hashes.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    inline,
    octet_length,
    struct,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tripline.llm.batches import (
    chunk_by_weight,
    map_partitions,
    singleton_run_mask,
    values_of,
)
from tripline.llm.frames import (
    sha256_digest,
    materialize_distinct_texts,
    null_to_empty,
    pack_row,
    store,
    unpack_row,
)
from tripline.llm.prefix_free import PrefixFreeParser, sort_suffixes
from tripline.llm.salting import salted_join
from tripline.operators.joins import union_all
from tripline.sources.folders import release

MIN_REPEAT_BYTES = 400
SHARD_CONTEXTS = 2048
_CONTEXTS_PER_BATCH = 16_384

_CONTEXT_SCHEMA = "stem binary, shard bigint, head binary, tail binary, cuts binary, text_id bigint, triggers array<int>"
# A row with a non-null ``suffix`` is a repeat only if the same suffix occurs in another shard.
_REPEAT_SCHEMA = "text_id bigint, start int, end int, suffix binary"


def _hash_stems(
    text: bytes, triggers: list[int], parser: PrefixFreeParser
) -> list[int]:
    """Return a short hash for each trigger with a full stem. Collisions only cause extra sorting."""
    max_offset = len(text) - parser.stem
    return [
        xxh3_64_intdigest(text[pos : pos + parser.stem]) >> 8
        for pos in triggers
        if pos <= max_offset
    ]


def _count_stems(texts: Iterator[tuple], parser: PrefixFreeParser) -> Iterator[tuple]:
    for text_id, text in texts:
        counts = Counter(_hash_stems(text, parser.triggers(text), parser))
        yield text_id, [*counts], [*counts.values()]


def _extract_contexts(
    texts: Iterator[tuple], parser: PrefixFreeParser
) -> Iterator[tuple]:
    """Yield the contexts of duplicate stems, one row per distinct context in each text."""
    for text_id, text, duplicate_keys, shard_counts in texts:
        shards_by_key = dict(zip(duplicate_keys, shard_counts))
        triggers = parser.triggers(text)
        offsets_by_context = defaultdict(list)
        for key, prev_pos, pos in zip(
            _hash_stems(text, triggers, parser), [-1, *triggers], triggers
        ):
            if key in shards_by_key:
                offsets_by_context[
                    text[prev_pos + 1 : pos],
                    text[pos : pos + parser.depth],
                    shards_by_key[key],
                ].append(pos)
        for i, ((head, rest, n_shards), offsets) in enumerate(
            offsets_by_context.items()
        ):
            stem = xxh3_128_digest(rest[: parser.stem])
            tail = rest[parser.stem :]
            shard = (text_id + i) % n_shards if n_shards > 1 else None
            yield stem, shard, head, tail, parser.tail_cuts(
                triggers, offsets[0], tail
            ), text_id, offsets


def _find_repeats_in_buckets(
    buckets: list[list[tuple]], parser: PrefixFreeParser
) -> Iterator[tuple]:
    stems, shards, heads, tails, cuts, text_ids, triggers = zip(
        *(row for bucket in buckets for row in bucket)
    )
    bucket_ids = np.repeat(np.arange(len(buckets)), [*map(len, buckets)])
    repeats_in_text = np.array([len(offsets) > 1 for offsets in triggers])
    is_sharded = np.array([shard is not None for shard in shards])
    # Repeats within a context overlap, so the minimum and maximum lead determine the covered span.
    min_leads = np.full(len(stems), parser.gap)
    max_leads = np.full(len(stems), -1)
    for lead, contexts, is_new in sort_suffixes(
        bucket_ids, heads, tails, cuts, parser.gap
    ):
        repeated = contexts[~singleton_run_mask(is_new) | repeats_in_text[contexts]]
        min_leads[repeated], max_leads[repeated] = (
            np.minimum(min_leads[repeated], lead),
            lead,
        )
        for i in contexts[is_new & is_sharded[contexts]].tolist():
            suffix = (
                heads[i][len(heads[i]) - lead :]
                + stems[i]
                + tails[i][: parser.gap - 1 - lead]
            )
            start = triggers[i][0] - lead
            yield text_ids[i], start, start + parser.depth, xxh3_128_digest(suffix)
    for text_id, offsets, min_lead, max_lead in zip(
        text_ids, triggers, min_leads.tolist(), max_leads.tolist()
    ):
        if max_lead >= 0:
            spans = _merge_spans(
                [(pos - max_lead, pos - min_lead + parser.depth) for pos in offsets]
            )
            yield from ((text_id, start, end, None) for start, end in spans)


def _find_repeats(
    contexts: Iterator[tuple], parser: PrefixFreeParser
) -> Iterator[tuple]:
    """Find repeats in bounded batches of whole buckets. ``contexts`` must be sorted by stem and shard."""
    buckets = ([*bucket] for _, bucket in groupby(contexts, lambda row: row[:2]))
    for chunk in chunk_by_weight(buckets, len, _CONTEXTS_PER_BATCH):
        yield from _find_repeats_in_buckets(chunk, parser)


def _merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans. The input must be sorted."""
    merged: list[tuple[int, int]] = []
    for start, end in spans:
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _find_repeated_spans(
    docs: DataFrame, parser: PrefixFreeParser, shard_contexts: int
) -> DataFrame:
    """Return ``digest``, ``copies`` and the repeated ``spans`` for each text with repeats or exact duplicates."""
    distinct_texts, _ = materialize_distinct_texts(docs)
    long_texts = distinct_texts.filter(octet_length("text") >= parser.depth)
    texts = long_texts.select("text_id", col("text").cast("binary"))
    stem_counts = map_partitions(
        texts,
        partial(_count_stems, parser=parser),
        "text_id bigint, key array<bigint>, n array<int>",
    )
    stems = store(stem_counts.select("text_id", inline(arrays_zip("key", "n"))))
    duplicate_stems = (
        stems.groupBy("key").agg(F.sum("n").alias("total")).filter("total > 1")
    )
    candidates = store(
        stems.join(store(duplicate_stems), "key")
        .groupBy("text_id")
        .agg(
            collect_list(
                struct("key", ceil(col("total") / shard_contexts).alias("shards"))
            ).alias("stems")
        )
        .select("text_id", "stems.key", "stems.shards")
    )
    release(stems)
    contexts = map_partitions(
        texts.join(candidates, "text_id"),
        partial(_extract_contexts, parser=parser),
        _CONTEXT_SCHEMA,
    )
    sorted_contexts = contexts.repartition("stem", "shard").sortWithinPartitions(
        "stem", "shard"
    )
    repeats = store(
        map_partitions(
            sorted_contexts, partial(_find_repeats, parser=parser), _REPEAT_SCHEMA
        )
    )
    cross_shard_repeats = (
        repeats.filter("suffix IS NOT NULL")
        .withColumn("shards", count("*").over(Window.partitionBy("suffix")))
        .filter("shards > 1")
    )
    exact_duplicates = long_texts.filter("copies > 1").selectExpr(
        "text_id", "0 AS start", "octet_length(text) AS end"
    )
    spans = store(
        union_all(
            [repeats.filter("suffix IS NULL"), cross_shard_repeats, exact_duplicates]
        )
        .groupBy("text_id")
        .agg(collect_list(struct("start", "end")).alias("spans"))
        .join(distinct_texts, "text_id", "right")
        .filter("spans IS NOT NULL OR copies > 1")
        .select("digest", "copies", "spans")
    )
    release(distinct_texts, candidates, repeats)
    return spans


def _remove_spans(
    batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    result_type = pa.struct(
        {
            "removed": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
            "kept": pa.binary(),
        }
    )

    def remove_from_text(
        text: bytes, starts: list[int] | None, ends: list[int] | None
    ) -> tuple[list, bytes]:
        spans = _merge_spans(sorted(zip(starts or (), ends or ())))
        bounds = [0, *(bound for span in spans for bound in span), len(text)]
        return spans, b"".join(
            text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )

    for batch in batches:
        for rows in chunk_by_weight(
            zip(*map(values_of, batch)), lambda row: len(row[0])
        ):
            yield pa.array([remove_from_text(*row) for row in rows], result_type)


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    shard_contexts: int = SHARD_CONTEXTS,
) -> DataFrame:
    """Add ``removed_spans``, the maximal repeated byte ranges ``(start, end)``, and the remaining ``kept_bytes``.

    A byte of the UTF-8 text is removed if it is part of a ``min_bytes``-byte substring that also occurs
    elsewhere, in the same text or another. Every occurrence is removed, so duplicate texts of at least
    that length become empty. ``kept_bytes`` is binary because a span boundary may split a character.
    All rows are returned; nothing is removed from null, empty or shorter texts. ``shard_contexts`` is
    the approximate number of contexts per shard of a stem and does not affect the result.
    """
    spans = _find_repeated_spans(docs, PrefixFreeParser(min_bytes), shard_contexts)
    remove_spans_udf = arrow_udf(
        _remove_spans, "removed array<struct<start int, end int>>, kept binary"
    )
    joined = salted_join(
        pack_row(docs, digest=sha256_digest(null_to_empty("text"))),
        spans,
        "digest",
        "copies",
        ["row.doc_id"],
    )
    result = joined.withColumn(
        "cut",
        remove_spans_udf(
            null_to_empty("row.text").cast("binary"), "spans.start", "spans.end"
        ),
    )
    return unpack_row(
        result, removed_spans=col("cut.removed"), kept_bytes=col("cut.kept")
    )
