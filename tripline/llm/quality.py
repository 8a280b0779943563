"""Quality filtering with fixed base thresholds, followed by a decision list learned from labelled documents.

Statistics and filter decisions use built-in expressions, evaluated in one pass without a shuffle.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    arrays_zip,
    avg,
    broadcast,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from tripline.llm.decision_list import DecisionList, learn_decision_list
from tripline.llm.frames import (
    WORD_PATTERN,
    with_columns_evaluated_once,
    null_to_empty,
    pack_row,
    unpack_row,
    split_words,
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _count_characters(text: Column, character_class: str) -> Column:
    return (
        length(text) - length(regexp_replace(text, f"{character_class}+", ""))
    ).cast("long")


def _count_words_in_repeated_windows(windows: Column) -> Column:
    """Count the words covered by duplicate windows, given a sorted array of ``(window, start)`` structs."""

    def is_duplicate(entry: Column, index: Column) -> Column:
        prev_entry = get(windows, index - 1)
        next_entry = get(windows, index + 1)
        return (entry["window"] == prev_entry["window"]) | (
            entry["window"] == next_entry["window"]
        )

    word_indices = transform(
        F.filter(windows, is_duplicate),
        lambda entry: sequence(entry["start"], entry["start"] + 2),
    )
    return array_size(array_distinct(flatten(word_indices)))


def _with_counts(df: DataFrame) -> DataFrame:
    """Add the count columns and ``base_failed``. The ``text`` column must not contain nulls."""
    text, words, lines, windows = map(col, ("text", "words", "lines", "window"))
    df = with_columns_evaluated_once(
        df,
        words=split_words(text),
        lines=F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
    )
    word_trigrams = transform(
        F.slice(words, 1, greatest(size(words) - 2, lit(0))),
        lambda word, index: concat_ws(" ", word, words[index + 1], words[index + 2]),
    )
    df = with_columns_evaluated_once(
        df, window=word_trigrams, start=sequence(lit(0), size(words) - 3)
    )
    # Most texts have no duplicate windows, and checking with a hash set is cheaper than sorting.
    has_duplicates = size(array_distinct(windows)) < size(windows)
    df = with_columns_evaluated_once(
        df, in_order=when(has_duplicates, sort_array(arrays_zip("window", "start")))
    )
    df = with_columns_evaluated_once(
        df,
        n_words=size(words).cast("long"),
        word_chars=length(concat_ws("", words)).cast("long"),
        n_symbols=_count_characters(text, "[#*$%&|<>]"),
        n_capitals=_count_characters(text, r"\p{Lu}"),
        n_lines=size(lines),
        n_dup_lines=(size(lines) - size(array_distinct(lines))).cast("long"),
        n_repeat_words=coalesce(
            _count_words_in_repeated_windows(col("in_order")), lit(0)
        ).cast("long"),
    )
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return df.withColumn("base_failed", (col("n_words") < MIN_WORDS) | too_repetitive)


def _feature_columns() -> dict[str, Column]:
    """Return the features available to rules, most informative first. A ratio with a zero denominator is 0."""

    def safe_ratio(numerator: str, denominator: str) -> Column:
        return col(numerator) / greatest(denominator, lit(1))

    return {
        "symbols_per_word": safe_ratio("n_symbols", "n_words"),
        "capital_share": safe_ratio("n_capitals", "word_chars"),
        "repeat_share": safe_ratio("n_repeat_words", "n_words"),
        "dup_line_share": safe_ratio("n_dup_lines", "n_lines"),
        "word_length": safe_ratio("word_chars", "n_words"),
        "words_per_line": safe_ratio("n_words", "n_lines"),
        "n_words": col("n_words").cast("double"),
    }


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 10_000
) -> DecisionList:
    """Learn rules from ``labels (doc_id, quality)``, where 0 is bad and 1 is good.

    Features are collected for at most ``max_examples`` labelled documents, sampled by a hash of their
    id. Documents that fail the base thresholds are excluded, since rules never apply to them. Labels
    with a null or no matching document are ignored, and an id with multiple labels is bad if the
    majority are bad. With no bad examples, the decision list is empty and keeps every document.
    """
    sampled_labels = (
        labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL")
        .groupBy("doc_id")
        .agg((avg(col("quality").cast("int")) >= 0.5).alias("good"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    labelled_docs = docs.select("doc_id", null_to_empty("text").alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    features = _feature_columns()
    examples = (
        _with_counts(labelled_docs)
        .filter("NOT base_failed")
        .select(
            xxhash64("doc_id", "text").alias("lot"),
            "good",
            array(*features.values()).alias("values"),
        )
        .orderBy("lot")
        .limit(max_examples)
        .collect()
    )
    feature_matrix = np.array([example["values"] for example in examples]).reshape(
        -1, len(features)
    )
    is_good = np.array([example["good"] for example in examples], bool)
    return learn_decision_list(dict(zip(features, feature_matrix.T)), is_good)


def apply_quality_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add counts and a filter decision to every row, including duplicates. Null text is treated as empty.

    Counts are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines``
    (lines that contain a word and duplicate an earlier line) and ``n_repeat_words`` (words in three-word
    windows that occur more than once). ``base_failed`` flags texts with fewer than 50 words, including
    empty ones, and texts where over half the words are repeats. ``kept`` is false for these rows and is
    otherwise decided by the rules. ``quality_rule`` is the deciding rule, if any.
    """
    docs_with_counts = _with_counts(pack_row(docs, text=null_to_empty("text")))
    decision = rules.decide(_feature_columns())
    base_passed = ~col("base_failed")
    return unpack_row(
        docs_with_counts,
        **{name: col(name) for name in (*_COUNT_COLUMNS, "base_failed")},
        kept=base_passed & decision["keep"],
        quality_rule=when(base_passed, decision["rule"]),
    )


def drop_low_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows that pass ``apply_quality_rules``, with their original columns unchanged."""
    return unpack_row(
        apply_quality_rules(pack_row(docs, text=col("text")), rules).filter("kept")
    )
