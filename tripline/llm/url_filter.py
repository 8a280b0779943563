"""Allow or block URLs using explicit rules, falling back to logistic regression when no rule matches.

Features are hashed character n-grams of the host and path, so the model has a fixed size and needs
no vocabulary. Classification runs in a single pass with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    lit,
    struct,
    when,
    xxhash64,
)

from tripline.llm.batches import chunk_by_weight, splitmix64, values_of
from tripline.llm.frames import with_columns_evaluated_once, pack_row, unpack_row
from tripline.llm.urls import extract_host, extract_path

N_FEATURES = 1 << 18
_NGRAM_SIZES = (3, 4, 5)
_CHARS_PER_BATCH = 1 << 18


class UrlRule(NamedTuple):
    """A rule to ``allow`` or ``block`` a ``path`` prefix on a host and all its subdomains."""

    verdict: str
    host: str
    path: str


class _SparseFeatures(NamedTuple):
    """A sparse feature matrix in coordinate (COO) format, with one row per URL."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    n_rows: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.n_rows)


def _extract_features(hosts: Sequence[str], paths: Sequence[str]) -> _SparseFeatures:
    """Hash host and path n-grams separately, normalising each so that a long path cannot outweigh the host."""
    parts = []
    for field, texts in enumerate((hosts, paths)):
        padded = [f"^{text.lower()}$" for text in texts]
        code_points = np.frombuffer(
            "".join(padded).encode("utf-32-le"), np.uint32
        ).astype(np.uint64)
        lengths = np.fromiter(map(len, padded), np.int64)
        row_ids = np.repeat(np.arange(len(padded)), lengths)
        scale = (lengths * len(_NGRAM_SIZES)) ** -0.5
        hashes = np.full(len(code_points) + 1, field << 32, np.uint64)
        for size in range(1, max(_NGRAM_SIZES) + 1):
            hashes = splitmix64(hashes[:-1] + code_points[size - 1 :])
            if size in _NGRAM_SIZES:
                starts = np.flatnonzero(row_ids[: len(hashes)] == row_ids[size - 1 :])
                parts.append(
                    (
                        row_ids[starts],
                        (hashes[starts] % N_FEATURES).astype(np.int64),
                        scale[row_ids[starts]],
                    )
                )
    return _SparseFeatures(*map(np.concatenate, zip(*parts)), len(hosts))


def _logistic(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model with one weight per hashed n-gram and a bias."""

    weights: np.ndarray
    bias: float

    def block_probabilities(
        self, hosts: Sequence[str], paths: Sequence[str]
    ) -> np.ndarray:
        """Predict the probability that each URL should be blocked."""
        return _logistic(
            _extract_features(hosts, paths).times(self.weights) + self.bias
        )


def train_url_model(
    labelled: DataFrame,
    max_examples: int = 5_000,
    l2_penalty: float = 1e-4,
    steps: int = 300,
) -> UrlModel:
    """Fit the model to labelled ``(url, blocked)`` rows using accelerated gradient descent with an L2 penalty.

    Collects at most ``max_examples`` distinct examples to the driver, sampled by hash. Rows with nulls
    are ignored. With no examples, every probability is 0.5, so nothing is blocked by default.
    """
    examples = (
        labelled.filter("url IS NOT NULL AND blocked IS NOT NULL")
        .select(
            extract_host("url").alias("host"),
            extract_path("url").alias("path"),
            col("blocked").cast("int"),
        )
        .distinct()
        .orderBy(xxhash64("host", "path", "blocked"))
        .limit(max_examples)
        .collect()
    )
    weights = np.zeros(N_FEATURES)
    if not examples:
        return UrlModel(weights, 0.0)
    hosts, paths, labels = zip(*examples)
    features = _extract_features(hosts, paths)
    labels = np.array(labels)
    # Fit weights only for observed n-grams. The last parameter is the bias.
    active_features, columns = np.unique(features.columns, return_inverse=True)
    features = features._replace(columns=columns)
    params = lookahead = np.zeros(len(active_features) + 1)
    for step in range(steps):
        errors = (_logistic(features.times(lookahead) + lookahead[-1]) - labels) / len(
            labels
        )
        gradient = (
            np.bincount(
                columns, features.values * errors[features.rows], len(active_features)
            )
            + l2_penalty * lookahead[:-1]
        )
        prev_params = params
        params = lookahead - np.append(gradient, errors.sum())
        lookahead = params + step / (step + 3) * (params - prev_params)
    weights[active_features] = params[:-1]
    return UrlModel(weights, float(params[-1]))


def _best_matching_rule(rules: Sequence[UrlRule], host: Column, path: Column) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule, preferring the first on ties."""
    cases = when(lit(False), lit(None).cast("struct<name string, verdict string>"))
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        if rule.verdict not in ("allow", "block"):
            raise ValueError(
                f"a rule's verdict is allow or block, not {rule.verdict!r}"
            )
        is_match = concat(lit("."), host).endswith(
            f".{rule.host.lower()}"
        ) & path.startswith(rule.path)
        result = struct(
            lit(rule.host + rule.path).alias("name"), lit(rule.verdict).alias("verdict")
        )
        cases = cases.when(is_match, result)
    return cases


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule`` (if any), ``verdict`` and ``block_probability``.

    A matching rule determines the verdict. Without one, it is ``block`` if the probability exceeds
    ``threshold`` and ``allow`` otherwise. A URL that is null or has no ``://`` is treated as an empty
    host and path. All rows are returned, including duplicates.
    """
    model_broadcast = pages.sparkSession.sparkContext.broadcast(
        (model.weights, model.bias)
    )

    @arrow_udf("double")
    def score(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        chunks = chunk_by_weight(
            zip(values_of(hosts), values_of(paths)),
            lambda url: sum(map(len, url)),
            _CHARS_PER_BATCH,
        )
        return pa.array(
            np.concatenate(
                [
                    UrlModel(*model_broadcast.value).block_probabilities(*zip(*chunk))
                    for chunk in chunks
                ]
            )
        )

    host = col("host")
    path = col("path")
    probability = col("probability")
    parsed = with_columns_evaluated_once(
        pack_row(pages), host=extract_host("row.url"), path=extract_path("row.url")
    )
    rule = _best_matching_rule(rules, host, path)
    return unpack_row(
        parsed.withColumn("probability", score(host, path)),
        host=host,
        path=path,
        rule=rule["name"],
        verdict=coalesce(
            rule["verdict"], when(probability > threshold, "block").otherwise("allow")
        ),
        block_probability=probability,
    )
