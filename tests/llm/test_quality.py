import re
from collections import Counter

import numpy as np
from pyspark.sql.functions import col

from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    tally,
    with_conflicting_columns,
)
from tripline.llm.decision_list import (
    DecisionList,
    Rule,
    Threshold,
    learn_decision_list,
)
from tripline.llm.frames import WORD_PATTERN
from tripline.llm.quality import (
    apply_quality_rules,
    drop_low_quality,
    learn_quality_rules,
)
from tripline.llm.queries import quality_verdicts
from tripline.llm.tables import read_corpus

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(doc_id, text):
    words = re.findall(WORD_PATTERN, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = [*zip(words, words[1:], words[2:])]
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for i in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_corpus_metrics_match_reference_without_python_udfs_or_shuffle(
    spark, corpus_dir, corpus_rows
):
    verdicts = quality_verdicts(spark, corpus_dir)
    assert tally(verdicts, *METRIC_COLUMNS) == Counter(
        reference_counts(*row) for row in corpus_rows
    )
    assert not re.search(
        "Python|Exchange", verdicts._jdf.queryExecution().executedPlan().toString()
    )


def test_metrics_match_reference_for_edge_cases_and_boundary_values(spark):
    distinct_words = [f"w{i}" for i in range(50)]
    boundary_rows = [
        (1, " ".join(distinct_words[:49])),
        (2, " ".join(distinct_words)),
        (3, " ".join(["a"] * 25 + distinct_words[:25])),
        (4, " ".join(["a"] * 26 + distinct_words[:24])),
        (5, "a b\n\n \na b\na b\r\n \n#|<a>"),
    ]
    rows = edge_case_rows() + boundary_rows
    docs = with_conflicting_columns(documents(spark, rows))
    assert tally(apply_quality_rules(docs, DecisionList()), *METRIC_COLUMNS) == Counter(
        reference_counts(*row) for row in rows
    )
    filtered_df = drop_low_quality(docs, DecisionList())
    assert filtered_df.columns == docs.columns
    assert tally(filtered_df.filter("doc_id BETWEEN 1 AND 5"), "doc_id", "kept") == {
        (2, "mine"): 1,
        (3, "mine"): 1,
    }


def test_rules_generalise_to_held_out_labels(spark, corpus_dir):
    docs = read_corpus(spark, corpus_dir, "documents")
    labels = read_corpus(spark, corpus_dir, "labels")
    rules = learn_quality_rules(docs, labels.filter("doc_id % 2 = 0"))
    holdout_df = (
        apply_quality_rules(docs, rules)
        .filter("NOT base_failed")
        .join(labels.filter("doc_id % 2 = 1"), "doc_id")
    )
    outcomes = tally(holdout_df, "quality", "kept")
    assert (
        outcomes[1, False] == 0
        and outcomes[0, False] >= 9 * outcomes[0, True]
        and outcomes[0, False] > 5
    )


def test_learns_conjunctions_and_prunes_noise():
    rng = np.random.default_rng(0)
    features = dict(zip("abcd", rng.random((4, 3000))))
    is_low_quality = ((features["a"] > 0.7) & (features["b"] <= 0.4)) | (
        features["c"] > 0.9
    )
    model = learn_decision_list(features, ~is_low_quality ^ (rng.random(3000) < 0.02))
    predictions = np.select(
        [rule.covers(features) for rule in model.rules],
        [rule.keep for rule in model.rules],
        True,
    )
    assert (predictions == ~is_low_quality).mean() > 0.99
    assert any(
        {"a", "b"} <= {threshold.feature for threshold in rule.thresholds}
        for rule in model.rules
    )
    assert sum(len(rule.thresholds) for rule in model.rules) < 15


def test_first_matching_rule_takes_precedence(spark):
    rules = DecisionList(
        (
            Rule((Threshold("x", True, 2),), True),
            Rule((Threshold("x", True, 1),), False),
        )
    )
    decisions_df = (
        spark.range(4)
        .select(rules.decide({"x": col("id")}).alias("decision"))
        .select("decision.*")
    )
    assert decisions_df.collect() == [
        (True, None),
        (True, None),
        (False, "reject if x > 1"),
        (True, "keep if x > 2"),
    ]


def test_learns_no_rules_from_invalid_labels_or_empty_input(spark, no_documents):
    labels = spark.createDataFrame(
        [(None, 0), (1, None), (2, 0), (2, 1), (77, 0)], "doc_id bigint, quality int"
    )
    assert (
        learn_quality_rules(
            documents(spark, [(1, generate_text(1, 60)), (2, generate_text(2, 60))]),
            labels,
        )
        == DecisionList()
    )
    assert (
        apply_quality_rules(
            no_documents, learn_quality_rules(no_documents, labels.limit(0))
        ).count()
        == 0
    )
