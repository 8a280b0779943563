"""Helpers for building small synthetic test corpora."""

import random
from collections import Counter

from pyspark.sql.functions import lit

from tripline.llm.tables import CORPUS_SCHEMAS

SYLLABLES = "an be cé do er fu gi ho ik jü ka lo mi no or pa qu re so tu".split()
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row key digest kept words tokens lot epoch n_words ids host path secrets matches rules spans size text_id "
    "component window start Verdict lines page cut encoded"
).split()


def generate_text(seed, n_words):
    """Generate sentences and lines of random words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ". ", ".\n"], [30, 3, 1])[0] for word in words
    ).rstrip()


def replace_random_words(text, seed, n_edits):
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def edge_case_rows():
    """Return ``(doc_id, text)`` rows covering nulls, blanks, ties, duplicate rows and ids, and very long texts."""
    base_text = generate_text("plain", 120)
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c"),
        (None, None),
        (None, generate_text("nameless", 70)),
        (None, base_text),
        (903, base_text),
        (903, base_text),
        (903, generate_text("same id", 90)),
        (904, base_text.replace(" ", "  ")),
        (905, "one"),
        (906, "😀 a\u00a0b\u2028c\x85d\x1c İß\x00 e"),
        (907, generate_text("long", 30_000)),
        (908, "z" * 5_000),
        (-1, "ab " * 700),
    ]


def documents(spark, rows):
    """Build a documents DataFrame of up to three partitions from ``(doc_id, text[, source])`` rows."""
    padded_rows = [
        (row[0], row[1], None, row[2] if len(row) > 2 else None, None) for row in rows
    ]
    return spark.createDataFrame(padded_rows, CORPUS_SCHEMAS["documents"]).coalesce(3)


def with_conflicting_columns(df):
    return df.withColumns({name: lit("mine") for name in [*CONFLICTING_COLUMNS, "a.b"]})


def tally(df, *columns):
    """Count the occurrences of each combination of column values, converting arrays to tuples."""

    def to_hashable(value):
        return (
            tuple(map(to_hashable, value))
            if isinstance(value, (list, tuple))
            else value
        )

    return Counter(map(to_hashable, df.select(*columns or "*").collect()))
