"""An exact Jaccard similarity join by prefix filtering (Xiao, Wang, Lin and Yu, 2008)."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit

from tripline.operators.joins import lookup_table
from tripline.operators.ordered import with_running_totals
from tripline.sources.folders import materialize


def find_similar_sets(
    members: DataFrame, threshold: float, min_size: int = 1
) -> DataFrame:
    """Find all pairs of sets, given as ``(owner, item)`` rows, with Jaccard similarity >= ``threshold``.

    Returns ``owner_a < owner_b``, the number of ``shared`` items and the ``similarity``.

    With items ordered by ascending frequency, similar sets must share an item in their prefixes.
    Candidate pairs are generated from the prefixes only, so an item found in nearly every set does
    not produce pairs by itself. Sets stay as rows, so a large one is never collected in one task.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    min_similarity = Fraction(str(threshold))
    ranked = materialize(_rank_items(materialize(members.distinct()), min_size))
    small = ranked.selectExpr(
        "item", "owner AS small", "size AS small_size", "rest AS small_rest"
    )
    large = ranked.selectExpr(
        "item", "owner AS large", "size AS large_size", "rest AS large_rest"
    )
    small_size = col("small_size")
    large_size = col("large_size")

    def meets_min_overlap(overlap: Column) -> Column:
        return _meets_ratio(
            overlap, min_similarity / (1 + min_similarity), small_size + large_size
        )

    pair_cols = ["small", "large", "small_size", "large_size"]
    candidates = (
        small.filter(
            _meets_ratio(
                col("small_rest"), 2 * min_similarity / (1 + min_similarity), small_size
            )
        )
        .join(
            large.filter(_meets_ratio(col("large_rest"), min_similarity, large_size)),
            "item",
        )
        .filter(
            "small_size < large_size OR (small_size = large_size AND small < large)"
        )
        .filter(meets_min_overlap(least("small_rest", "large_rest")))
        .select(*pair_cols)
        .distinct()
    )
    overlap = col("shared")
    return (
        candidates.join(small.select("small", "item"), "small")
        .join(large.select("large", "item"), ["large", "item"])
        .groupBy(*pair_cols)
        .agg(F.count("*").alias("shared"))
        .filter(meets_min_overlap(overlap))
        .select(
            least("small", "large").alias("owner_a"),
            greatest("small", "large").alias("owner_b"),
            overlap,
            (overlap / (small_size + large_size - overlap)).alias("similarity"),
        )
    )


def _meets_ratio(count: Column, ratio: Fraction, total: Column) -> Column:
    return count * ratio.denominator >= total * ratio.numerator


def _rank_items(members: DataFrame, min_size: int) -> DataFrame:
    """Add each set's ``size`` and the suffix length starting at each item (``rest``), rarest items first."""
    sizes = members.groupBy("owner").agg(F.count("*").alias("size"))
    members = members.join(lookup_table(sizes.filter(col("size") >= min_size)), "owner")
    item_counts = lookup_table(
        members.groupBy("item").agg(F.count("*").alias("popularity"))
    )
    ranked = with_running_totals(
        members.join(item_counts, "item"),
        ["owner"],
        ["popularity", "item"],
        place=(F.sum, lit(1)),
    )
    return ranked.selectExpr("owner", "item", "size", "size - place + 1 AS rest")
