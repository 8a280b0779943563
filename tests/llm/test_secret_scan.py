import random
import re
from collections import Counter
from hashlib import sha256

import pytest

from tests.llm.corpora import documents, edge_case_rows, tally, with_conflicting_columns
from tripline.llm.queries import document_secrets
from tripline.llm.secret_scan import (
    RULES,
    SecretRule,
    find_secrets,
    build_trigram_postings,
)
from tripline.llm.trigram_query import MATCH_ALL, build_trigram_query

# These credentials are made up for the test.
FRAGMENTS = [
    *"password PassWd secret TOKEN apikey API_KEY token=token ſecret toKen".split(),
    *[
        "=",
        ":",
        " = ",
        '"',
        "'",
        " ",
        "\n",
        "😀",
        "İ",
        "abcde",
        "abcdef",
        "AKIA",
        "Q" * 15,
        "7",
        "0a" * 11,
    ],
    *[
        "ghp_" + "x" * 36,
        " xoxb-" + "1" * 12,
        " sk_live_" + "x" * 20,
        " AIza" + "x" * 35,
    ],
    *[
        "-----BEGIN RSA PRIVATE KEY-----",
        " " + ".".join(["eyJxxxxxxxx"] * 3),
        "db://user:madeup@host.example",
    ],
]


def reference_spans(text):
    spans = (
        (*match.span(0 if rule.kind == "assign" else rule.group), rule_index)
        for rule_index, rule in enumerate(RULES)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    )
    sorted_spans = sorted(spans, key=lambda span: (span[0], span[2]))
    return tuple(
        (RULES[rule_index].kind, start, end) for start, end, rule_index in sorted_spans
    )


@pytest.mark.parametrize(
    "pattern, trigrams",
    [
        ("AKIA[A-Z]+", "aki kia"),
        ("(?i)api_?key", "api pik ike key pi_ i_k _ke"),
        ("gh[po]_x*end", "ghp hp_ gho ho_ end"),
        ("(ab){2,}", "aba bab"),
    ],
)
def test_extracts_trigrams_from_pattern(pattern, trigrams):
    assert build_trigram_query(pattern).trigrams() == set(trigrams.split())


@pytest.mark.parametrize(
    "pattern",
    ["[0-9a-f]+", "abc|de", "(abc)?x", "(abc)*", "a[^b]c", r"\p{L}abc", "[a[b]]cde"],
)
def test_pattern_without_required_trigram_returns_match_all(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


def test_trigram_query_has_no_false_negatives():
    rng = random.Random(0)
    atoms = [
        "a",
        "b",
        "ab",
        "Ba",
        "abc",
        "[ab]",
        "[^a]",
        ".",
        "(ab|c)",
        "(abc|bca)",
        "(?:a|)",
        "(?i:ab)",
        "(?:(?=a).)",
    ]
    texts = ["".join(rng.choices("aabbcB", k=14)) for _ in range(300)]
    for _ in range(400):
        pattern = "".join(
            rng.choice(atoms) + rng.choice(["", "", "", "?", "*", "+", "{2}"])
            for _ in range(4)
        )
        if (query := build_trigram_query(pattern)) != MATCH_ALL:
            assert all(
                query.evaluate(text.lower().__contains__)
                for text in texts
                if re.search(pattern, text)
            )


def test_find_secrets_matches_full_scan_on_random_and_edge_case_rows(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 30))) for _ in range(800)]
    rows = (
        edge_case_rows()
        + [*enumerate(texts)]
        + [(None, "é token: made-up " * 5000)] * 2
    )
    actual = tally(
        find_secrets(with_conflicting_columns(documents(spark, rows))),
        "doc_id",
        "secrets",
        "rules",
    )
    assert actual == Counter(
        (doc_id, reference_spans(text), "mine") for doc_id, text in rows
    )
    assert {span[0] for _, spans, _ in actual for span in spans} == {
        rule.kind for rule in RULES
    }


def test_document_secrets_matches_full_scan_without_python_udfs(
    spark, corpus_dir, corpus_rows
):
    def build_expected_row(doc_id, text):
        spans = reference_spans(text)
        base_kinds = ("assign", "access", "hex")
        entries = [":".join(map(str, span)) for span in spans]
        digest = sha256(
            ",".join(
                entry for entry in entries if entry.startswith(base_kinds)
            ).encode()
        ).hexdigest()
        return (
            doc_id,
            *(sum(span[0] == kind for span in spans) for kind in base_kinds),
            digest,
            ",".join(entries),
        )

    result_df = document_secrets(spark, corpus_dir)
    assert tally(result_df) == Counter(build_expected_row(*row) for row in corpus_rows)
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_assignment_span_includes_name_but_min_length_applies_to_value(spark, tmp_path):
    # These credentials are made up for the test.
    cases = {
        "password=abcdef": (1, 0, 0, "assign:0:15"),
        "password=abcde": (0, 0, 0, ""),
        "secret=token : abcdef": (0, 0, 0, ""),
        f'😀 "Api_Key" : "{"0a" * 12}"': (1, 0, 1, "assign:3:39,hex:15:39"),
        f"token=AKIA{'Q' * 16} passwd:made-up": (
            2,
            1,
            0,
            "assign:0:26,access:6:26,assign:27:41",
        ),
    }
    documents(spark, [*enumerate(cases)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert tally(document_secrets(spark, str(tmp_path))) == Counter(
        (doc_id, *counts, sha256(spans.encode()).hexdigest(), spans)
        for doc_id, (*counts, spans) in enumerate(cases.values())
    )


def test_postings_rules_without_trigrams_and_empty_input(spark, no_documents):
    docs_df = documents(spark, [(1, "é ABCd 12"), (2, None)])
    assert tally(build_trigram_postings(docs_df, {"abc", "bcd", "xyz"}), "trigram") == {
        ("abc",): 1,
        ("bcd",): 1,
    }
    assert find_secrets(docs_df, [SecretRule("pin", "[0-9]+")]).first().secrets == [
        ("pin", 7, 9)
    ]
    assert find_secrets(no_documents).count() == 0
