"""Check that indexed searches return the same results as a full scan of the messages."""

import json
from itertools import groupby

from tests.support import records, read_table_rows, collect_tuples
from tripline.plans.search import SEARCHES, LogIndex, log_search
from tripline.sources.folders import Folder


def terms(text):
    runs = groupby(text, lambda character: character.isalpha() or character.isdecimal())
    return " " + "".join(f"{''.join(run).lower()} " for is_term, run in runs if is_term)


def extract_leaf_values(value):
    if isinstance(value, (dict, list)):
        return [
            leaf
            for child in (value.values() if isinstance(value, dict) else value)
            for leaf in extract_leaf_values(child)
        ]
    return [str(value)] if type(value) in (str, int) else []


def texts(payload):
    try:
        parsed = json.loads(payload or "")
    except ValueError:
        parsed = None
    return extract_leaf_values(parsed if isinstance(parsed, dict) else payload)


def test_saved_searches_match_full_scan(spark, company_logs):
    rows = sorted(
        read_table_rows(company_logs, "topic_records"),
        key=lambda row: (row["arrived_at"], row["record_id"]),
    )
    documents = [
        (row["record_id"], "|".join(map(terms, texts(row["payload"]))))
        for row in reversed(rows)
    ]
    expected = []
    for search_no, phrases in enumerate(SEARCHES, 1):
        hits = (
            record_id
            for record_id, text in documents
            if all(terms(phrase) in text for phrase in phrases)
        )
        expected += [
            (search_no, hit_no, record_id) for hit_no, record_id in enumerate(hits, 1)
        ]
    assert (
        collect_tuples(
            log_search(spark, company_logs), "search_no", "hit_no", "record_id"
        )
        == expected
        != []
    )


def test_text_extraction_and_phrase_matching(spark, tmp_path):
    payloads = [
        {"a": "queue", "b": "full", "name": 1.5},
        {"deep": [{"x": "Queue\nFULL", "n": -15}, True, 2.5e30], "city": "São"},
        '{"a": "hidden", "a": "full queue full"}',
        '["name\\nsao", queue, full',
        None,
    ]
    index = LogIndex(Folder(spark, tmp_path))
    index.build(records(spark, "any", payloads))
    cases = {
        ("queue full",): [1, 2, 3],
        ("queue", "full", "full"): [0, 1, 2, 3],
        ("full queue full",): [2],
        ("name",): [3],
        ("15", "SÃO"): [1],
        **{
            (phrase,): []
            for phrase in ("hidden", "5", "30", "true", "deep", "x", "sao", "que", "--")
        },
    }
    expected = [
        (search_no, record_id)
        for search_no, hits in enumerate(cases.values(), 1)
        for record_id in hits
    ]
    assert collect_tuples(index.search([*cases]), "search_no", "record_id") == expected
