"""Cluster documents by the Jaccard similarity of their word shingle sets, with no false negatives.

Identical texts are deduplicated into one set. Sets with too many unique shingles cannot match and are filtered out.
The rest are bucketed by PartEnum signature. Buckets are never expanded into all pairs: each set is first
verified against its two best candidates from a few of its signatures, so thousands of near-duplicates cost
two comparisons each. The resulting components are then bucketed by all their signatures, with each component
counting as one bucket member regardless of its size. A component with no candidates at this stage is resolved.

The unresolved sets are mostly near-duplicate clusters with neighbours just below the threshold. To avoid comparing
each neighbour with the whole cluster, these sets are rebucketed by their rarest shingles. They are first compared
with the most representative set in each bucket, which picks up the remaining near-duplicates. Batches of pivots
are then compared with the members of other components until all buckets are resolved.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    isnull,
    least,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tripline.llm.batches import map_partitions
from tripline.llm.frames import (
    sha256_digest,
    materialize_distinct_texts,
    select_one_row_per_key,
    null_to_empty,
    store,
    materialize_with_metric,
)
from tripline.llm.overlaps import filter_similar_pairs
from tripline.llm.partenum import signatures
from tripline.llm.salting import salted_join
from tripline.llm.shingles import count_shingles, with_shingle_sets
from tripline.operators.graph import connected_components
from tripline.operators.joins import lookup_table, union_all
from tripline.operators.ordered import top_per_group
from tripline.sources.folders import release, temporary_tables

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 75

# Pivots per bucket in successive rounds; the last value is Spark's limit for map-side top-k selection.
_PIVOTS_PER_ROUND = (32, 256, 1000)
_LINKS_PER_TASK = 1_000_000
# Signatures per band used to generate the initial candidates. Later rounds find any matches these miss.
_INITIAL_SIGNATURES = 8
# Larger components skip signature pruning, since a single task would have to rank all their signatures.
_MAX_TEXTS_FOR_SIGNATURE_PRUNING = 64
# Columns of a bucket member. ``shared`` is an upper bound on its overlap with a candidate from that bucket.
_MEMBER_COLUMNS = ("bucket", "text_id", "size", "shared")


class JaccardJoinResult(NamedTuple):
    """The result of a Jaccard similarity join.

    ``groups`` has ``doc_id, n_shingles, component_id`` and ``component_size`` for every input row.
    ``links`` has ``doc_id, other_id, similarity``: at least enough pairs to connect each component, with
    identical texts represented by their smallest id. ``kept`` is the input deduplicated to one row per component.
    """

    groups: DataFrame
    links: DataFrame
    kept: DataFrame


def _sign(sets: Iterator[tuple], percent: int) -> Iterator[tuple]:
    for text_id, shared, shingles in sets:
        for band, n_prunable, band_signatures in signatures(
            np.array(shingles, np.int64).view(np.uint64), shared, percent
        ):
            yield text_id, len(
                shingles
            ), shared, band, n_prunable, band_signatures.view(np.int64).tolist()


def _compute_signatures(sets: DataFrame, percent: int) -> DataFrame:
    """Compute each set's ``signatures`` per ``band`` and the number that can be pruned (``spare``)."""
    schema = "text_id bigint, size bigint, shared bigint, band int, spare int, signatures array<bigint>"
    return store(
        map_partitions(
            sets.select("text_id", "shared", "shingles"),
            partial(_sign, percent=percent),
            schema,
        )
    )


def _build_ranked_buckets(
    keyed: DataFrame, partition_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Map each ``key`` shared by multiple sets to a ``bucket`` and rank the buckets.

    Keys that occur in exactly the same sets share a bucket. All sets use the same bucket order, largest
    first, and ``so_far`` is the running key count per ``partition_cols``, including the current bucket.
    """
    key_stats = keyed.groupBy("key").agg(
        count("*").alias("crowd"), bit_xor(xxhash64("text_id")).alias("bucket")
    )
    return (
        keyed.join(store(key_stats.filter("crowd > 1")), "key")
        .groupBy(*partition_cols, "crowd", "bucket")
        .agg(count("*").alias("count"), *aggregates)
        .withColumn(
            "so_far",
            F.sum("count").over(
                Window.partitionBy(*partition_cols).orderBy(desc("crowd"), "bucket")
            ),
        )
    )


def _build_signature_buckets(
    set_signatures: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Bucket components by signature so that any two containing a similar pair of sets share a bucket.

    The component id is used as ``text_id``. Its signatures are deduplicated, keeping the most permissive bounds.
    Up to ``spare`` signatures are pruned, starting with the largest buckets, which come from common passages.
    """
    bounds = (
        F.min("size").alias("size"),
        F.max("shared").alias("shared"),
        F.min("spare").alias("spare"),
    )
    keyed = store(
        set_signatures.join(assignments, "text_id")
        .withColumn("key", explode("signatures"))
        .groupBy(col("component").alias("text_id"), "n_texts", "band", "key")
        .agg(*bounds)
    ).withColumn(
        "unranked_key",
        when(col("n_texts") > _MAX_TEXTS_FOR_SIGNATURE_PRUNING, col("key")),
    )
    ranked = _build_ranked_buckets(keyed, ["text_id", "band", "unranked_key"], *bounds)
    return ranked.filter("so_far > spare OR unranked_key IS NOT NULL").select(
        *_MEMBER_COLUMNS
    )


def _build_shingle_buckets(sets: DataFrame, percent: int) -> DataFrame:
    """Bucket sets by prefix filtering, so that any two similar sets share the bucket of their rarest common shingle.

    Such a pair has no rarer shingle in common, which gives a much tighter bound for ``shared``.
    """
    ranked = _build_ranked_buckets(
        sets.select("text_id", "size", explode("shingles").alias("key")),
        ["text_id", "size"],
    )
    return (
        ranked.withColumnRenamed("so_far", "shared")
        .filter(_may_have_match(percent))
        .select(*_MEMBER_COLUMNS)
    )


def _may_have_match(percent: int) -> Column:
    return 100 * col("shared") >= percent * col("size")


def _meets_similarity_threshold(
    overlap: Column, other_size: Column, percent: int
) -> Column:
    """Check whether ``overlap`` common shingles meet the threshold for sets of ``size`` and ``other_size``."""
    return (100 + percent) * overlap >= percent * (col("size") + other_size)


def _slack(percent: int) -> Column:
    """Return a set's allowed differences minus its unshared shingles, scaled. A similar pair's slacks sum to >= 0."""
    return (100 - percent) * col("size") - (100 + percent) * (
        col("size") - col("shared")
    )


def _filter_viable_members(members: DataFrame, percent: int) -> DataFrame:
    """Add ``slack`` and keep the members whose size and overlap bounds allow a match in their bucket."""
    members = store(members.select(*_MEMBER_COLUMNS, _slack(percent).alias("slack")))
    bucket_bounds = store(
        members.groupBy("bucket").agg(
            F.max("slack").alias("best_slack"), F.min("size").alias("least_size")
        )
    )
    is_viable = _meets_similarity_threshold(
        col("shared"), col("least_size"), percent
    ) & (col("slack") + col("best_slack") >= 0)
    return (
        members.join(bucket_bounds, "bucket").filter(is_viable).select(*members.columns)
    )


def _open_members(members: DataFrame) -> tuple[DataFrame, int]:
    """Return the members of unresolved buckets (those with more than one ``component``) and the bucket count."""
    members = store(members)
    is_mixed = (F.min("component") < F.max("component")).alias("is_mixed")
    mixed_buckets, n_mixed = materialize_with_metric(
        members.groupBy("bucket").agg(is_mixed).filter("is_mixed")
    )
    return members.join(mixed_buckets, "bucket", "left_semi"), n_mixed


def _select_pivots(
    members: DataFrame, n_pivots: int, prefer_representative: bool = False
) -> DataFrame:
    """Select pivots from the smallest components first, since a bucket is resolved once only one component remains.

    ``prefer_representative`` instead selects the members with the most slack, which are likely to have the most matches.
    """
    order = (
        [desc("slack"), desc("n_texts")]
        if prefer_representative
        else [asc("n_texts"), desc("slack")]
    )
    return store(
        top_per_group(members, ["bucket"], [*order, asc("text_id")], n_pivots, "turn")
    )


def _generate_pivot_candidates(
    members: DataFrame, pivots: DataFrame, percent: int
) -> DataFrame:
    """Pair each member with every ``pivot`` from another component in its bucket, if the bounds allow a match."""
    pivot_struct = struct("slack", "text_id", "component", "size", "shared").alias(
        "pivot"
    )
    pairs = members.join(pivots.select("bucket", pivot_struct), "bucket").filter(
        "component != pivot.component"
    )
    return pairs.filter(
        _meets_similarity_threshold(
            least("shared", "pivot.shared"), col("pivot.size"), percent
        )
    )


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, percent: int
) -> tuple[DataFrame, int]:
    """Return the pairs that meet the threshold, as ``a, b, similarity``, and their count."""
    return materialize_with_metric(filter_similar_pairs(pairs, sets, percent))


def _assign_components(sets: DataFrame, links: DataFrame, n_links: int) -> DataFrame:
    """Label each ``text_id`` with its connected ``component`` and that component's size, ``n_texts``."""
    labels = connected_components(links.coalesce(n_links // _LINKS_PER_TASK + 1)).toDF(
        "text_id", "component"
    )
    sizes = store(labels.groupBy("component").agg(count("*").alias("n_texts")))
    singleton_defaults = {
        "component": coalesce("component", "text_id"),
        "n_texts": coalesce("n_texts", lit(1)),
    }
    return store(
        sets.select("text_id")
        .join(labels.join(sizes, "component"), "text_id", "left")
        .withColumns(singleton_defaults)
    )


def _singleton_components(df: DataFrame) -> DataFrame:
    """Assign each set to its own component."""
    return df.withColumns({"component": col("text_id"), "n_texts": lit(1)})


def _run_pivot_round(
    members: DataFrame,
    assignments: DataFrame,
    percent: int,
    n_pivots: int,
    prefer_representative: bool = False,
) -> tuple[DataFrame, DataFrame] | None:
    """Return candidate pairs for ``n_pivots`` pivots per bucket and the remaining members, or None if all are resolved."""
    members, n_unresolved = _open_members(
        _filter_viable_members(members, percent).join(assignments, "text_id")
    )
    if not n_unresolved:
        return None
    members = store(members)
    pivots = _select_pivots(members, n_pivots, prefer_representative)
    members = members.join(
        pivots.select("bucket", "text_id", "turn"), ["bucket", "text_id"], "left"
    )
    candidates = _generate_pivot_candidates(members, pivots, percent).filter(
        "turn IS NULL OR text_id < pivot.text_id"
    )
    return candidates.selectExpr(
        "text_id AS a", "pivot.text_id AS b"
    ).distinct(), members.filter("turn IS NULL")


def _generate_initial_pairs(set_signatures: DataFrame, percent: int) -> DataFrame:
    """Pair each set with the two most frequent pivots of its lowest signatures, since one may be a near miss."""
    lowest_signatures = F.slice(sort_array("signatures"), 1, _INITIAL_SIGNATURES)
    members = _singleton_components(
        set_signatures.withColumn("bucket", explode(lowest_signatures)).select(
            *_MEMBER_COLUMNS, _slack(percent).alias("slack")
        )
    )
    collision_counts = (
        _generate_pivot_candidates(members, _select_pivots(members, 1), percent)
        .repartition("text_id")
        .groupBy("text_id", "pivot")
        .count()
    )
    ranked_pivots = collision_counts.groupBy("text_id").agg(
        sort_array(collect_list(struct("count", "pivot")), False).alias("met")
    )
    return ranked_pivots.select("text_id", explode(F.slice("met.pivot.text_id", 1, 2)))


def _find_unresolved_ids(
    set_signatures: DataFrame, assignments: DataFrame, percent: int
) -> DataFrame:
    """Return the ``text_id`` of every set whose component may still link to another component."""
    members, _ = _open_members(
        _singleton_components(
            _filter_viable_members(
                _build_signature_buckets(set_signatures, assignments), percent
            )
        )
    )
    return assignments.join(
        store(members.select("component").distinct()), "component"
    ).select("text_id")


def _find_spanning_links(sets: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Return the component assignments and verified links that span each component."""
    set_signatures = _compute_signatures(sets, percent)
    links, n_links = _verify_pairs(
        _generate_initial_pairs(set_signatures, percent), sets, percent
    )
    assignments = _assign_components(sets, links, n_links)

    unresolved_sets = store(
        sets.join(_find_unresolved_ids(set_signatures, assignments, percent), "text_id")
    )
    members = _build_shingle_buckets(unresolved_sets, percent)
    pivot_schedule = chain(
        [(1, True)],
        zip(chain(_PIVOTS_PER_ROUND, repeat(_PIVOTS_PER_ROUND[-1])), repeat(False)),
    )
    while round_result := _run_pivot_round(
        members, assignments, percent, *next(pivot_schedule)
    ):
        pairs, members = round_result
        new_links, n_new_links = _verify_pairs(pairs, unresolved_sets, percent)
        if n_new_links:
            links = union_all([links, new_links])
            n_links = n_links + n_new_links
            assignments = _assign_components(sets, links, n_links)
    return assignments, links


def _find_all_links(sets: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Return the component assignments and all links. Components are only merged at the end, so no pair is skipped."""
    assignments = _singleton_components(sets.select("text_id"))
    members = _build_signature_buckets(
        _compute_signatures(sets, percent), assignments
    ).distinct()
    candidates = [sets.selectExpr("text_id AS a", "text_id AS b").limit(0)]
    while round_result := _run_pivot_round(
        members, assignments, percent, _PIVOTS_PER_ROUND[-1]
    ):
        pairs, members = round_result
        candidates.append(pairs.selectExpr("least(a, b) AS a", "greatest(a, b) AS b"))
    links, n_links = _verify_pairs(union_all(candidates).distinct(), sets, percent)
    return _assign_components(sets, links, n_links), links


def _with_link_counts(texts: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``n_links``: the number of other rows similar to a row with this text, including exact duplicates."""
    edges = union_all(
        [
            links.selectExpr("a AS text_id", "b AS other"),
            links.selectExpr("b AS text_id", "a AS other"),
        ]
    )
    neighbours = edges.join(texts.selectExpr("text_id AS other", "copies"), "other")
    link_counts = neighbours.groupBy("text_id").agg(F.sum("copies").alias("n_links"))
    n_links = when(
        col("size") > 0, col("copies") - 1 + coalesce("n_links", lit(0))
    ).otherwise(0)
    return texts.join(link_counts, "text_id", "left").withColumn("n_links", n_links)


def jaccard_join(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    percent: int = MIN_SIMILARITY_PERCENT,
    every_link: bool = False,
) -> JaccardJoinResult:
    """Link documents whose sets of ``width``-word shingles have a Jaccard similarity of ``percent`` or more.

    Words are compared after ASCII lowercasing, and shingles by their 64-bit hashes. A text shorter than
    ``width`` words is one shingle. Texts that are null or have no words match nothing, not even each
    other. ``component_id`` is the smallest id in the connected component (nulls last), and that row is
    kept. Duplicate rows each appear in ``groups`` but only once in ``kept``. Other columns are ignored.

    The components are exact in both modes. ``every_link`` also lists every similar pair of distinct texts,
    about n^2 / 2 pairs for a cluster of n near-duplicates, and adds ``n_links`` to ``groups``:
    the number of other rows that each row is similar to.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive, and percent from 1 to 100")
    with temporary_tables() as retain:
        texts, text_bytes = materialize_distinct_texts(docs)
        text_stats = retain(
            store(
                texts.drop("text").join(
                    count_shingles(texts, text_bytes, width), "text_id", "left"
                )
            )
        )
        candidates = lookup_table(
            text_stats.filter(_may_have_match(percent)).select(
                "text_id", "size", "shared"
            )
        )
        sets = store(
            with_shingle_sets(
                texts.select("text_id", "text").join(candidates, "text_id"), width
            )
        )
        release(texts)
        assignments, links = (_find_all_links if every_link else _find_spanning_links)(
            sets, percent
        )
        components, links = retain(assignments).drop("n_texts"), retain(store(links))

    if every_link:
        text_stats = _with_link_counts(text_stats, links)
    assigned_texts = text_stats.join(components, "text_id", "left").withColumn(
        "component", coalesce("component", "text_id")
    )
    sort_key = struct(
        isnull("first_id").alias("is_nameless"),
        col("first_id").alias("doc_id"),
        "digest",
    )
    aggregates = (
        F.min(sort_key).alias("leader"),
        F.sum("copies").alias("n_rows"),
        count("*").alias("n_texts"),
    )
    component_stats = (
        assigned_texts.filter("size > 0").groupBy("component").agg(*aggregates)
    )
    enriched_texts = salted_join(
        assigned_texts, component_stats, "component", "n_texts", ["text_id"]
    )
    key = struct("doc_id", sha256_digest(null_to_empty("text")).alias("digest"))
    members = salted_join(
        docs.select(key.alias("key")).select("key.*"),
        enriched_texts,
        "digest",
        "copies",
        ["doc_id"],
    )
    canonical_key = coalesce(
        col("leader").dropFields("is_nameless"), struct("doc_id", "digest")
    )
    groups = members.select(
        "doc_id",
        coalesce("size", lit(0)).alias("n_shingles"),
        canonical_key["doc_id"].alias("component_id"),
        coalesce("n_rows", lit(1)).alias("component_size"),
        *(["n_links"] if every_link else []),
    )
    ids = text_stats.select("text_id", "first_id")
    links = links.join(ids.toDF("a", "doc_id"), "a").join(
        ids.toDF("b", "other_id"), "b"
    )
    deduplicated = select_one_row_per_key(
        docs, key, members.select(canonical_key).distinct()
    )
    return JaccardJoinResult(
        groups, links.select("doc_id", "other_id", "similarity"), deduplicated
    )
