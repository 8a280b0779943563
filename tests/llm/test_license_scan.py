import random
import re
from collections import Counter

import pytest

from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    tally,
    with_conflicting_columns,
)
from tripline.llm.license_scan import compute_required_bands, scan_licenses
from tripline.llm.license_templates import TEMPLATES, LicenseTemplate
from tripline.llm.queries import document_licenses


def word_bigrams(text):
    words = re.findall(r"[^\W\d_]+|[0-9]+(?:\.[0-9]+)?", (text or "").lower())
    return set(zip(words, words[1:]))


def reference_license_scan(rows):
    """Yield the expected license matches by comparing every text with every template."""
    templates = [
        (template.license, index, word_bigrams(template.text))
        for index, template in enumerate(TEMPLATES)
    ]
    for doc_id, text in rows:
        doc_bigrams = word_bigrams(text)
        scores = [
            (name, index, len(bigrams & doc_bigrams) / len(bigrams))
            for name, index, bigrams in templates
        ]
        matches = tuple(sorted(match for match in scores if match[2] >= 0.85))
        yield doc_id, tuple(dict.fromkeys(match[0] for match in matches)), matches


def test_corpus_matches_brute_force_without_python_udfs(spark, corpus_dir, corpus_rows):
    licenses_df = document_licenses(spark, corpus_dir)
    actual = tally(licenses_df)
    assert actual == Counter(reference_license_scan(corpus_rows)) and any(
        licenses for _, licenses, _ in actual
    )
    assert "Python" not in licenses_df._jdf.queryExecution().executedPlan().toString()


def test_handles_verbatim_notices_edited_notices_and_edge_cases(spark):
    rng, texts = random.Random(0), []
    for template in TEMPLATES:
        texts += [template.text, template.text.upper().replace(" ", "\n * ")]
        for seed in range(12):
            words = template.text.split()
            for index in rng.sample(range(len(words)), min(seed % 4, len(words))):
                words[index] = rng.choice(["changed", "", f"{words[index]} added"])
            texts.append(
                f"{generate_text(seed, seed)} {' '.join(words)} {generate_text(-seed, seed % 3)}"
            )
    rows = (
        edge_case_rows()
        + [*enumerate(texts)]
        + [(None, "All rights reserved. " * 3000)] * 2
    )
    assert tally(
        scan_licenses(with_conflicting_columns(documents(spark, rows)))
    ) == Counter(reference_license_scan(rows))


def test_distinguishes_similar_licenses(spark):
    texts = [
        "under CC BY-NC 4.0.",
        "CC BY 4.0",
        "GNU General Public License, version 2",
        "All rights waived",
    ]
    actual = tally(
        scan_licenses(documents(spark, [*enumerate(texts)])), "doc_id", "licenses"
    )
    assert sorted(actual) == [
        (0, ("CC-BY-NC-4.0",)),
        (1, ("CC-BY-4.0",)),
        (2, ("GPL-2.0",)),
        (3, ()),
    ]


def test_band_count_meets_target_false_negative_rate():
    assert (
        compute_required_bands(40, 1.0, 0.001)
        == compute_required_bands(10, 0.85, 0.001)
        == 1
    )
    n_bands = compute_required_bands(40, 0.85, 0.001)
    assert (1 - (7 / 9) ** 2) ** n_bands <= 0.001 < (1 - (7 / 9) ** 2) ** (n_bands - 1)


def test_handles_empty_input_and_rejects_short_templates(no_documents):
    assert scan_licenses(no_documents).count() == 0
    with pytest.raises(ValueError, match="three words"):
        scan_licenses(no_documents, [LicenseTemplate("MIT", "MIT License")])
