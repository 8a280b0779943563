from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import documents, edge_case_rows, tally, with_conflicting_columns
from tripline.llm.mixing import MixTarget, choose_exponent, mix_sources

SIZES = np.array([9000.0, 1000.0, 500.0])
COUNTS = np.array([1.0, 2.0, 1.0])


def weights(exponent):
    powers = np.repeat(SIZES, COUNTS.astype(int)) ** exponent
    return powers / powers.sum()


@pytest.fixture
def uneven(spark):
    """Ten-word documents from imbalanced sources whose token totals match ``SIZES`` and ``COUNTS``."""
    sources = ["big"] * 900 + ["a"] * 100 + [None] * 100 + ["small"] * 50
    return documents(
        spark, [(i, f"w{i} " * 10, source) for i, source in enumerate(sources)]
    )


def test_exponent_meets_entropy_target_or_epoch_limit():
    actual_weights = weights(
        choose_exponent(SIZES, COUNTS, 11_500, MixTarget(entropy=0.9, max_epochs=99))
    )
    assert -actual_weights @ np.log(actual_weights) == pytest.approx(0.9 * np.log(4))
    actual_weights = weights(
        choose_exponent(SIZES, COUNTS, 11_500, MixTarget(entropy=1.0, max_epochs=3))
    )
    assert actual_weights[-1] * 11_500 / 500 == pytest.approx(3)
    assert choose_exponent(SIZES, COUNTS, 11_500, MixTarget(entropy=0.1)) == 1
    with pytest.raises(ValueError, match="budget"):
        choose_exponent(SIZES, COUNTS, 30_000, MixTarget(max_epochs=2))


def test_fills_token_budgets_in_whole_blocks_regardless_of_partitioning(uneven, sliced):
    target = MixTarget(entropy=1.0, max_epochs=2.5, block_tokens=30)
    mixed_rows = mix_sources(uneven, target).collect()
    assert Counter(mixed_rows) == Counter(
        mix_sources(uneven.repartition(5), target).collect()
    )
    expected_weights = weights(choose_exponent(SIZES, COUNTS, 11_500, target))
    for source, weight, n_docs in zip(
        ["big", "a", None, "small"], expected_weights, [900, 100, 100, 50]
    ):
        rows = [row for row in mixed_rows if row.source == source]
        assert len(rows) == round(weight * 11_500) // 10 and rows[
            0
        ].source_weight == pytest.approx(weight)
        assert set(Counter(row.doc_id for row in rows).values()) <= {
            len(rows) // n_docs,
            len(rows) // n_docs + 1,
        }
        assert 0.3 < np.mean([row.position < 0.5 for row in rows]) < 0.7
    block_sizes = Counter(
        (row.epoch, row.block) for row in mixed_rows if row.source == "small"
    )
    assert (
        sum(size != block_sizes[0, block] for (_, block), size in block_sizes.items())
        <= 1
    )
    ordered = sorted(
        (row.position, row.epoch, row.block)
        for row in mixed_rows
        if row.source == "small"
    )
    assert [block for _, epoch, block in ordered if epoch == 0] != [
        block for _, epoch, block in ordered if epoch == 1
    ]


def test_supports_smaller_budget_with_custom_token_counts(uneven):
    mixed_df = mix_sources(uneven, MixTarget(entropy=1.0, tokens=120), tokens=lit(1))
    assert set(tally(mixed_df, "source").values()) == {30}


def test_proportional_weights_keep_each_edge_case_row_once(spark):
    rows = [(*row, None) for row in edge_case_rows()] + [(1, "a b", "other")]
    docs = with_conflicting_columns(documents(spark, [*rows, (2, " ", "wordless")]))
    mixed_df = mix_sources(docs, MixTarget(entropy=0.0))
    assert tally(mixed_df, "doc_id", "text", "source", "epoch", "lot") == Counter(
        (*row, 0, "mine") for row in rows
    )


def test_handles_empty_input(no_documents):
    assert mix_sources(no_documents, MixTarget(tokens=100)).count() == 0
