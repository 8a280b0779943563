import operator
import random
from collections import Counter

import duckdb
import pytest

from tests.llm.corpora import documents, edge_case_rows, tally, with_conflicting_columns
from tripline.llm.exact_dedup import (
    TRIE_BYTES,
    drop_exact_duplicates,
    mark_exact_duplicates,
)
from tripline.llm.patricia import PatriciaTrie
from tripline.llm.queries import exact_copies, load_sql_statement
from tripline.llm.tables import read_corpus


def run_reference_sql(docs):
    with duckdb.connect() as conn:
        conn.register("documents", docs.select("doc_id", "text").toArrow())
        return Counter(conn.sql(load_sql_statement("exact_copies")).fetchall())


def test_trie_matches_dict_and_detaches_largest_keys():
    rng = random.Random(0)
    trie = PatriciaTrie(operator.add)
    keys = [bytes(rng.choices(b"ab\x00\xff", k=rng.randint(0, 7))) for _ in range(2000)]
    for key in keys:
        trie.insert(key, 1)
    expected = dict(Counter(keys))
    while trie.n_keys > 1:
        assert dict(trie.items()) == expected and trie.n_keys == len(expected)
        prefix, removed = trie.detach_last_subtree()
        assert (
            dict(removed)
            == {key: expected.pop(key) for key in [*expected] if key >= prefix}
            != {}
        )
    assert len(expected) == 1


def test_corpus_matches_reference_sql(spark, corpus_dir):
    assert tally(exact_copies(spark, corpus_dir)) == run_reference_sql(
        read_corpus(spark, corpus_dir, "documents")
    )


@pytest.mark.parametrize("trie_bytes", [TRIE_BYTES, 60_000])
def test_handles_edge_cases_and_hot_key_with_and_without_spilling(spark, trie_bytes):
    skewed_rows = [
        (1000 + i, "hot  text" if i % 3 == 0 else f"{i % 700} " + "filler " * 40)
        for i in range(1500)
    ]
    docs = with_conflicting_columns(documents(spark, edge_case_rows() + skewed_rows))
    assert tally(mark_exact_duplicates(docs, trie_bytes)) == run_reference_sql(docs)


def test_keeps_one_row_by_longest_text_then_smallest_id(spark):
    rows = [
        (1, "ab"),
        (3, "a b"),
        (2, "a\nb"),
        (2, "a\nb"),
        (None, "ab "),
        (4, "a\u00a0b"),
        (5, None),
        (6, " "),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert tally(deduped_df, "doc_id", "text") == {
        (2, "a\nb"): 1,
        (4, "a\u00a0b"): 1,
        (6, " "): 1,
    }


def test_handles_empty_input(no_documents):
    assert (
        mark_exact_duplicates(no_documents).count()
        == drop_exact_duplicates(no_documents).count()
        == 0
    )
