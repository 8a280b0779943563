"""Exact deduplication: select one representative for texts that are identical apart from whitespace.

Texts are partitioned by length and content hash. Each partition inserts the full texts into a Patricia
trie whose terminal nodes hold the current representative. A map-side combine does the same first, so a
heavily duplicated text is shuffled about once per task. A trie that exceeds its memory budget spills
subtrees to the shared folder, and another pass redistributes them across more partitions.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    replace,
    struct,
    when,
    xxhash64,
)

from tripline.llm.batches import map_partitions
from tripline.llm.frames import (
    WHITE_SPACE,
    sha256_digest,
    select_one_row_per_key,
    null_to_empty,
    store,
    materialize_with_metric,
)
from tripline.llm.patricia import PatriciaTrie
from tripline.llm.salting import salted_join
from tripline.operators.joins import union_all

TRIE_BYTES = 64 << 20

# Partial aggregate for a text: the current representative's length in code points, its id, and the group's row count.
_DuplicateGroup = tuple[int, int | None, int]
_GROUP_SCHEMA = (
    "content binary, n_chars int, doc_id bigint, group_size bigint, settled boolean"
)


def _merge_groups(one: _DuplicateGroup, other: _DuplicateGroup) -> _DuplicateGroup:
    n_chars, doc_id, _ = min(
        one, other, key=lambda group: (-group[0], group[1] is None, group[1] or 0)
    )
    return n_chars, doc_id, one[2] + other[2]


def _as_rows(
    items: Iterable[tuple[bytes, _DuplicateGroup]], is_final: bool
) -> Iterator[tuple]:
    return ((content, *group, is_final) for content, group in items)


def _combine(claims: Iterator[tuple], trie_bytes: int) -> Iterator[tuple]:
    """Pre-aggregate duplicate groups within a map task, flushing the trie whenever it is full."""
    trie = PatriciaTrie(_merge_groups)
    for content, *group in claims:
        trie.insert(content, group)
        if trie.n_bytes > trie_bytes and trie.n_keys > 1:
            yield from _as_rows(trie.items(), False)
            trie = PatriciaTrie(_merge_groups)
    yield from _as_rows(trie.items(), False)


def _deduplicate_partition(claims: Iterator[tuple], trie_bytes: int) -> Iterator[tuple]:
    """Deduplicate as many of a partition's texts as fit in memory. Rows in a spilled key range pass through."""
    trie = PatriciaTrie(_merge_groups)
    spill_start_key = None
    for content, *group in claims:
        if spill_start_key is not None and content >= spill_start_key:
            yield content, *group, False
            continue
        trie.insert(content, group)
        while trie.n_bytes > trie_bytes and trie.n_keys > 1:
            spill_start_key, spilled_items = trie.detach_last_subtree()
            yield from _as_rows(spilled_items, False)
    yield from _as_rows(trie.items(), True)


def _normalized_content() -> Column:
    """Return the text as binary with all ASCII whitespace removed."""
    return reduce(
        lambda text, char: replace(text, lit(char)), WHITE_SPACE, null_to_empty("text")
    ).cast("binary")


def _row_key() -> Column:
    """Build a key from the fields that determine deduplication, as a struct so that null ids compare equal."""
    return struct(
        sha256_digest(_normalized_content()).alias("digest"),
        length(null_to_empty("text")).alias("n_chars"),
        col("doc_id").cast("long").alias("doc_id"),
    )


def _select_representatives(docs_df: DataFrame, trie_bytes: int) -> DataFrame:
    """Return the representative's row key (``owner``) and the ``group_size`` for each distinct text."""
    normalized_df = docs_df.select(
        _normalized_content(),
        length(null_to_empty("text")),
        col("doc_id").cast("long"),
        lit(1),
    )
    pending_df = map_partitions(
        normalized_df, partial(_combine, trie_bytes=trie_bytes), _GROUP_SCHEMA
    ).drop("settled")
    content = col("content")
    is_final = col("settled")
    pass_results, spilled_bytes = [], None
    while spilled_bytes or not pass_results:
        partition_keys = length(content), xxhash64(lit(len(pass_results)), content)
        partition_args = (
            [math.ceil(4 * spilled_bytes / trie_bytes)] if pass_results else []
        )
        pass_df = map_partitions(
            pending_df.repartition(*partition_args, *partition_keys),
            partial(_deduplicate_partition, trie_bytes=trie_bytes),
            _GROUP_SCHEMA,
        )
        pass_df, spilled_bytes = materialize_with_metric(
            pass_df.withColumns(
                {
                    "digest": when(is_final, sha256_digest(content)),
                    "content": when(~is_final, content),
                }
            ),
            F.sum(length(content)),
        )
        pass_results.append(pass_df.filter(is_final))
        pending_df = pass_df.filter(~is_final).drop("settled", "digest")
    return union_all(pass_results).select(
        struct("digest", "n_chars", "doc_id").alias("owner"), "group_size"
    )


def mark_exact_duplicates(
    docs_df: DataFrame, trie_bytes: int = TRIE_BYTES
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for every row, ignoring extra input columns.

    Texts are compared with all ASCII whitespace removed, so null, empty and blank texts form one
    group. The row with the most code points is kept, with ties broken by smallest id, nulls last.
    Identical rows all count towards ``group_size``, and only one row per group is ``kept``. ``trie_bytes``
    limits the memory of each task's trie, although a trie can always hold one full text.
    """
    # Materialize the ids that distinguish identical rows immediately, so that task retries cannot change them.
    members_df = store(
        docs_df.select(
            _row_key().alias("key"), monotonically_increasing_id().alias("number")
        )
    )
    min_row_ids_df = members_df.groupBy(col("key").alias("owner")).agg(
        F.min("number").alias("owner_number")
    )
    representatives_df = _select_representatives(docs_df, trie_bytes).join(
        min_row_ids_df, "owner"
    )
    groups_df = representatives_df.select(
        "owner.digest",
        col("owner.doc_id").alias("keep_id"),
        "group_size",
        "owner_number",
    )
    return salted_join(
        members_df.select("key.*", "number"),
        groups_df,
        "digest",
        "group_size",
        ["number"],
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        (col("number") == col("owner_number")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs_df: DataFrame, trie_bytes: int = TRIE_BYTES
) -> DataFrame:
    """Return the rows that ``mark_exact_duplicates`` keeps, with their original columns unchanged."""
    return select_one_row_per_key(
        docs_df,
        _row_key(),
        _select_representatives(docs_df, trie_bytes).select("owner"),
    )
