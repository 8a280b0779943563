import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    tally,
    with_conflicting_columns,
)
from tripline.llm.prefix_free import PrefixFreeParser, sort_suffixes
from tripline.llm.queries import repeated_passages
from tripline.llm.substring_dedup import remove_repeated_passages


def reference_substring_dedup(rows, length):
    """Yield ``(doc_id, removed_spans, kept_bytes)`` using a brute-force count of every byte window."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        hash(text[i : i + length])
        for _, text in texts
        for i in range(len(text) - length + 1)
    )
    for doc_id, text in texts:
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if window_counts[hash(text[i : i + length])] > 1:
                duplicate_mask[i : i + length] = b"x" * length
        spans = tuple(match.span() for match in re.finditer(b"x+", duplicate_mask))
        yield doc_id, spans, bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )


def run_substring_dedup(spark, rows, *dedup_args):
    result_df = remove_repeated_passages(
        with_conflicting_columns(documents(spark, rows)), *dedup_args
    )
    return tally(result_df, "doc_id", "removed_spans", "kept_bytes")


@pytest.mark.parametrize(
    "text", [generate_text(0, 200_000), "ab" * 2000, "the same line\n" * 500], ids=len
)
def test_triggers_have_bounded_gaps_and_are_shift_invariant(text):
    parser = PrefixFreeParser(400)
    data = text.encode()
    triggers = parser.triggers(data)
    assert np.diff([-1, *triggers, len(data) - parser.window + 1]).max() <= parser.gap
    assert [pos + 77 for pos in parser.triggers(data[77:])] == [
        pos for pos in triggers if pos >= 77
    ]


def test_sort_suffixes_matches_lexicographic_byte_order():
    parser = PrefixFreeParser(24)
    text = b"".join(
        random.Random(0).choices([b"abcabcabd", b"abcabd", b"x"], [9, 3, 1], k=800)
    )
    triggers = parser.triggers(text)
    positions = [pos for pos in triggers if pos + parser.stem <= len(text)]
    stem_ranks = np.unique(
        [text[pos : pos + parser.stem] for pos in positions], return_inverse=True
    )[1]
    heads = [
        text[prev_pos + 1 : pos] for prev_pos, pos in zip([-1, *positions], positions)
    ]
    tails = [text[pos + parser.stem : pos + parser.depth] for pos in positions]
    cuts = [
        parser.tail_cuts(triggers, pos, tail) for pos, tail in zip(positions, tails)
    ]
    suffix_starts = []
    for offset, context_ids, is_new in sort_suffixes(
        stem_ranks, heads, tails, cuts, parser.gap
    ):
        suffixes = [text[positions[i] - offset :][: parser.depth] for i in context_ids]
        assert suffixes == sorted(suffixes)
        assert is_new.tolist() == [
            current != previous
            for current, previous in zip(suffixes, [None, *suffixes])
        ]
        suffix_starts += [positions[i] - offset for i in context_ids]
    assert sorted(suffix_starts) == [*range(len(text) - parser.depth + 1)]


@pytest.mark.parametrize("length, shard_contexts", [(4, 2048), (13, 2), (40, 3)])
def test_dedup_matches_brute_force_on_repetitive_texts(spark, length, shard_contexts):
    rng = random.Random(length)
    parts = [
        "".join(rng.choices("abcdefgé", k=rng.randint(1, length))) for _ in range(25)
    ]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(0, 12)))) for i in range(120)]
    assert run_substring_dedup(spark, rows, length, shard_contexts) == Counter(
        reference_substring_dedup(rows, length)
    )


def test_dedup_handles_edge_case_rows_and_min_length_boundary(spark):
    letters = "".join(random.Random(0).choices("abcdefghij", k=1200))
    below_min = letters[:399]
    at_min = letters[399:799]
    split_text = letters[799:]
    boundary_rows = [
        (1, f"<{below_min}>"),
        (2, f"[{below_min}]"),
        (3, f"<{at_min}>"),
        (4, at_min),
        (5, split_text),
        (6, split_text[:200]),
    ]
    rows = edge_case_rows() + boundary_rows + [(7, split_text[200:])]
    actual = run_substring_dedup(spark, rows)
    assert actual == Counter(reference_substring_dedup(rows, 400))
    assert (3, ((1, 401),), b"<>") in actual and (
        1,
        (),
        f"<{below_min}>".encode(),
    ) in actual


def test_dedup_matches_brute_force_on_corpus(spark, corpus_dir, corpus_rows):
    expected = Counter(
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for (_, text), (doc_id, spans, kept_bytes) in zip(
            corpus_rows, reference_substring_dedup(corpus_rows, 400)
        )
    )
    assert tally(repeated_passages(spark, corpus_dir)) == expected


def test_dedup_handles_empty_input(no_documents):
    assert remove_repeated_passages(no_documents).collect() == []
