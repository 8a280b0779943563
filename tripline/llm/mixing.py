"""Mix sources by temperature sampling: weights and token budgets are proportional to a power of the token shares.

An exponent of 1 keeps the natural proportions and 0 weights all sources equally. Each source's documents
are hashed into blocks, and each epoch uses its own block permutation. Full epochs include every
document; the last one stops when the budget is exhausted. Only that cutoff is computed, on a narrow
projection, so texts are never shuffled as long as the per-source plan is small enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tripline.llm.frames import WORD_PATTERN, null_to_empty, pack_row, store, unpack_row
from tripline.operators.joins import lookup_table
from tripline.operators.ordered import with_running_totals

_BISECTION_STEPS = 50


@dataclass(frozen=True)
class MixTarget:
    """The target size and constraints of a source mix.

    ``entropy`` is the minimum entropy of the weights, as a fraction of the entropy of uniform weights.
    ``max_epochs`` limits the passes over each source and takes precedence if the two conflict. With an
    entropy of 1, it alone determines the weights. ``tokens`` is the total budget and defaults to the corpus size.
    """

    entropy: float = 0.999
    max_epochs: float = 2.0
    tokens: int | None = None
    block_tokens: int = 1 << 16
    seed: int = 0


def _find_min_exponent(predicate: Callable[[float], bool]) -> float:
    """Bisect for the smallest exponent in [0, 1] that satisfies ``predicate``; return 1 if none does."""
    low, high = 0.0, 0.0 if predicate(0.0) else 1.0
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high


def choose_exponent(
    sizes: np.ndarray, counts: np.ndarray, budget: float, target: MixTarget
) -> float:
    """Return the exponent closest to 1 that the target allows, given ``counts[i]`` sources of ``sizes[i]`` tokens."""
    if budget > target.max_epochs * (sizes @ counts):
        raise ValueError("the corpus cannot fill the budget within max_epochs")

    def compute_weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (sizes**exponent @ counts)

    def is_below_min_entropy(exponent: float) -> bool:
        return -(
            compute_weights(exponent) * np.log(compute_weights(exponent))
        ) @ counts < target.entropy * np.log(counts.sum())

    def is_within_max_epochs(exponent: float) -> bool:
        return (budget * compute_weights(exponent) / sizes).max() <= target.max_epochs

    return (
        max(
            _find_min_exponent(is_below_min_entropy),
            _find_min_exponent(is_within_max_epochs),
        )
        if len(sizes) > 1
        else 1.0
    )


def _plan_sources(token_counts: DataFrame, target: MixTarget) -> DataFrame:
    """Compute the ``weight``, token ``budget`` and number of ``blocks`` for each source that has tokens."""
    sources = store(
        token_counts.groupBy("source_key")
        .agg(F.sum("tokens").alias("supply"))
        .filter("supply > 0")
    )
    # Safe to collect: distinct sizes sum to at most the corpus size, so there are fewer than sqrt(2 * total tokens).
    histogram = sources.groupBy("supply").count().collect()
    sizes, counts = np.array(sorted(histogram), float).reshape(-1, 2).T
    budget = (
        float(sizes @ counts if target.tokens is None else target.tokens)
        if histogram
        else 0.0
    )
    exponent = choose_exponent(sizes, counts, budget, target)
    weight = try_divide(F.pow("supply", exponent), lit(float(sizes**exponent @ counts)))
    return sources.select(
        "*",
        weight.alias("weight"),
        F.round(weight * budget).cast("long").alias("budget"),
        ceil(col("supply") / target.block_tokens).alias("blocks"),
    )


def _block() -> Column:
    return pmod("lot", "blocks")


def _turn(epoch: Column, seed: int) -> Column:
    """Return the sort key of a row's block in the given epoch's permutation."""
    return xxhash64(lit(seed), "source_key", epoch.cast("long"), _block())


def _compute_source_cutoffs(
    token_counts: DataFrame, plan: DataFrame, seed: int
) -> DataFrame:
    """Compute each source's cutoff, ``stop``: the ``(turn, lot)`` of the first row over budget in its last epoch."""
    keyed = token_counts.join(plan, "source_key").select(
        "source_key",
        "lot",
        "tokens",
        _turn(expr("budget div supply"), seed).alias("turn"),
        (col("budget") % col("supply")).alias("allowance"),
    )
    blocks = keyed.groupBy("source_key", "turn", "allowance").agg(
        F.sum("tokens").alias("tokens")
    )
    cutoff_blocks = (
        with_running_totals(
            store(blocks), ["source_key"], ["turn"], spent=(F.sum, col("tokens"))
        )
        .filter("allowance > 0 AND spent - tokens <= allowance AND allowance < spent")
        .select(
            "source_key", "turn", expr("allowance - (spent - tokens)").alias("left")
        )
    )
    block_window = Window.partitionBy("source_key", "turn").orderBy("lot")
    return (
        keyed.join(cutoff_blocks, ["source_key", "turn"])
        .withColumn("spent", F.sum("tokens").over(block_window))
        .filter("spent > left")
        .groupBy("source_key")
        .agg(F.min(struct("turn", "lot")).alias("stop"))
    )


def mix_sources(
    docs: DataFrame, target: MixTarget = MixTarget(), tokens: Column | None = None
) -> DataFrame:
    """Return each row once per ``epoch`` that samples it, with its ``block``, ``position`` and ``source_weight``.

    Ordering by ``position`` interleaves the blocks of all sources evenly. No source exceeds its
    budget, and any shortfall is smaller than its next document. ``tokens`` defaults to the text's word
    count; null counts as zero. A null ``source`` is treated as its own source. Rows with no tokens
    are sampled with their block, but a source with no tokens is dropped. Rows with the same
    source, id and text are included or excluded together. The result does not depend on partitioning.
    """
    tokens = (
        regexp_count(null_to_empty("text"), lit(WORD_PATTERN))
        if tokens is None
        else tokens
    )
    keys = {
        "source_key": xxhash64("source"),
        "lot": xxhash64(lit(target.seed), "doc_id", "text"),
    }
    token_counts = store(
        docs.groupBy(*(key.alias(name) for name, key in keys.items())).agg(
            F.sum(greatest(tokens, lit(0))).alias("tokens")
        )
    )
    plan = _plan_sources(token_counts, target)
    plan = lookup_table(
        plan.join(
            _compute_source_cutoffs(token_counts, plan, target.seed),
            "source_key",
            "left",
        )
    )

    full_epochs = expr("budget div supply")
    epoch = col("epoch")
    in_last_epoch = struct(_turn(full_epochs, target.seed).alias("turn"), "lot") < col(
        "stop"
    )
    n_copies = full_epochs + coalesce(in_last_epoch.cast("int"), lit(0))
    mixed = pack_row(docs, **keys).join(plan, "source_key")
    mixed = mixed.withColumn(
        "epoch", explode(when(n_copies > 0, sequence(lit(0), n_copies - 1)))
    )
    fractional_epoch = epoch + _turn(epoch, target.seed) / 2.0**64 + 0.5
    return unpack_row(
        mixed,
        epoch=epoch,
        block=_block(),
        position=fractional_epoch * col("supply") / col("budget"),
        source_weight=col("weight"),
    )
