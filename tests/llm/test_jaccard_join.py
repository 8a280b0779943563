import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    documents,
    replace_random_words,
    edge_case_rows,
    generate_text,
    tally,
    with_conflicting_columns,
)
from tests.support import total_shuffle_bytes
from tripline.llm import overlaps
from tripline.llm.jaccard_join import (
    _compute_signatures,
    _find_unresolved_ids,
    _verify_pairs,
    jaccard_join,
)
from tripline.llm.partenum import signatures
from tripline.llm.queries import near_copies
from tripline.llm.shingles import count_shingles, with_shingle_sets


def reference_shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    } - {()}


def reference_components(rows, width=5, percent=75):
    """Compute ``(doc_id, set size, component id, component size)`` by comparing all pairs that share a shingle."""
    sets = [reference_shingles(text, width) for _, text in rows]
    inverted_index = defaultdict(list)
    for i, shingles in enumerate(sets):
        for shingle in shingles:
            inverted_index[shingle].append(i)
    groups = [{i} for i in range(len(rows))]
    for (a, b), overlap in Counter(
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    ).items():
        if (
            100 * overlap >= percent * (len(sets[a]) + len(sets[b]) - overlap)
            and a not in groups[b]
        ):
            for i in (merged := groups[a] | groups[b]):
                groups[i] = merged
    return Counter(
        (
            row[0],
            len(shingles),
            min((rows[i][0] for i in group if rows[i][0] is not None), default=None),
            len(group),
        )
        for row, shingles, group in zip(rows, sets, groups)
    )


@pytest.mark.parametrize("percent", [50, 75, 90, 100])
def test_sets_at_threshold_share_a_required_signature(percent):
    rng = np.random.default_rng(percent)

    def get_required_signatures(elements):
        bands = signatures(elements, len(elements), percent)
        return {
            signature
            for _, n_skip, hashes in bands
            for signature in np.sort(hashes)[max(n_skip, 0) :].tolist()
        }

    for union_size in [*range(1, 40)] * 60 + [*range(40, 2000, 13)]:
        elements = rng.integers(0, 2**64, union_size, np.uint64)
        n_differences = union_size * (100 - percent) // 100
        offset = rng.integers(n_differences + 1)
        assert get_required_signatures(elements[offset:]) & get_required_signatures(
            elements[: union_size - n_differences + offset]
        )


def test_counts_shared_shingles_within_and_across_partitions(spark):
    rows = [
        (i, f"{generate_text(i, i)} {generate_text(-1 - i % 25, 30)}")
        for i in range(60)
    ]
    sets = [reference_shingles(text, 5) for _, text in rows]
    doc_frequency = Counter(shingle for shingles in sets for shingle in shingles)
    texts = spark.createDataFrame(
        rows + [(99, " ")], "text_id bigint, text string"
    ).repartition(3)
    assert tally(count_shingles(texts, 0, 5)) == Counter(
        (i, len(shingles), sum(doc_frequency[shingle] > 1 for shingle in shingles))
        for i, shingles in enumerate(sets)
    )


def test_corpus_matches_brute_force(spark, corpus_dir, corpus_rows):
    assert tally(near_copies(spark, corpus_dir)) == reference_components(corpus_rows)


def test_handles_clusters_chains_boilerplate_and_edge_cases(spark):
    cluster = [
        replace_random_words(generate_text("family", 200), seed, seed % 9)
        for seed in range(120)
    ]
    chain = [
        " ".join(generate_text("chain", 600).split()[start : start + 100])
        for start in range(0, 400, 12)
    ]
    boilerplate = [
        f"{generate_text('common', 60)} {generate_text(seed, 6 + seed % 25)}"
        for seed in range(100)
    ]
    at_threshold = [
        "a b c d e f g",
        "A B C D E F G H",
        "k l m n o p",
        "k l m n o p q",
        "É x",
        "é x",
        "é  X",
    ]
    rows = edge_case_rows() + [*enumerate(cluster + chain + boilerplate + at_threshold)]
    docs = with_conflicting_columns(documents(spark, rows))
    result = jaccard_join(docs)
    expected = reference_components(rows)
    assert tally(result.groups) == expected
    assert result.kept.columns == docs.columns
    representatives = {
        (doc_id,): 1
        for doc_id, _, component_id, _ in expected
        if doc_id == component_id and doc_id in range(900)
    }
    assert (
        tally(result.kept.filter("doc_id BETWEEN 0 AND 899"), "doc_id")
        == representatives
    )
    assert tally(
        result.kept.filter("doc_id IS NULL OR doc_id IN (903, 904)"), "doc_id"
    ) == {(None,): 2, (903,): 2}
    texts = dict(rows)
    links = result.links.filter("doc_id < 900").collect()
    assert len(links) < 3 * len(rows)
    for left_id, right_id, similarity in links:
        a = reference_shingles(texts[left_id], 5)
        b = reference_shingles(texts[right_id], 5)
        assert similarity == len(a & b) / len(a | b) >= 0.75


def test_large_buckets_of_dissimilar_sets_preserve_components(spark):
    rng = random.Random(0)
    rows = [
        (i, " ".join(rng.sample("abcdefghijklmnopqrst", rng.randint(5, 9))))
        for i in range(600)
    ]
    assert tally(
        jaccard_join(documents(spark, rows), width=1).groups
    ) == reference_components(rows, width=1)


def test_every_link_between_distinct_texts_is_returned_once(spark):
    rows = [
        (i, replace_random_words(generate_text(i % 3, 100), i, 1 + i % 4))
        for i in range(90)
    ]
    sets = [reference_shingles(text, 5) for _, text in rows]
    similar_pairs = {
        (a, b)
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
        if 4 * len(x & y) >= 3 * len(x | y)
    }
    rows += [(100, rows[0][1]), (101, None), (102, "")]
    result = jaccard_join(documents(spark, rows), every_link=True)
    assert (
        sorted(tuple(sorted(link[:2])) for link in result.links.collect())
        == sorted(similar_pairs)
        != []
    )
    duplicate_doc_pairs = {(100, 0)} | {(100, b) for a, b in similar_pairs if a == 0}
    n_links = Counter(
        endpoint for link in similar_pairs | duplicate_doc_pairs for endpoint in link
    )
    assert tally(result.groups, "doc_id", "n_links") == Counter(
        (doc_id, n_links[doc_id]) for doc_id, _ in rows
    )


@pytest.mark.parametrize("block_shingles", [20_000, overlaps._BLOCK_SHINGLES])
def test_verifies_large_cluster_without_shuffling_a_set_per_pair(
    spark, configure, monkeypatch, block_shingles
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(overlaps, "_BLOCK_SHINGLES", block_shingles)
    rows = [
        (i, replace_random_words(generate_text("family", 400), i, i % 16))
        for i in range(1500)
    ]
    sets_df = with_shingle_sets(
        spark.createDataFrame(rows, "text_id bigint, text string"), 5
    )
    pairs = spark.range(100, 1500).crossJoin(spark.range(100))
    shuffle_bytes_before = total_shuffle_bytes(spark)
    links, _ = _verify_pairs(pairs, sets_df.withColumn("size", F.size("shingles")), 75)
    assert total_shuffle_bytes(spark) - shuffle_bytes_before < 200 * 1400 * 100
    reference_sets = [{*map(hash, reference_shingles(text, 5))} for _, text in rows]
    overlap_sizes = (
        (a, b, len(reference_sets[a] & reference_sets[b]))
        for a in range(100, 1500)
        for b in range(100)
    )
    scored_pairs = (
        (a, b, n / (len(reference_sets[a]) + len(reference_sets[b]) - n))
        for a, b, n in overlap_sizes
    )
    assert (
        tally(links) == Counter(link for link in scored_pairs if link[2] >= 0.75) != {}
    )


def test_open_bucket_membership_is_bounded_for_large_cluster(spark, n_open_members):
    original = generate_text("family", 200)
    cluster = [replace_random_words(original, seed, 1) for seed in range(250)]
    nearby_cluster = [
        replace_random_words(replace_random_words(original, "relative", 7), seed, 1)
        for seed in range(250, 255)
    ]
    rows = [*enumerate(cluster + nearby_cluster)]
    expected = reference_components(rows)
    assert {size for *_, size in expected} == {250, 5}
    assert tally(jaccard_join(documents(spark, rows)).groups) == expected
    assert 0 < sum(n_open_members) < 5 * len(rows)


@pytest.mark.parametrize("n_texts", [1, 3, 100])
def test_components_stay_unresolved_when_one_cross_pair_is_at_threshold(spark, n_texts):
    rng, rows = np.random.default_rng(n_texts), []

    def generate_shingles(count):
        return rng.integers(-(2**63), 2**63, count).tolist()

    shared_shingles = generate_shingles(30)
    for pair_index in range(12):
        union = shared_shingles + generate_shingles(10 + 8 * pair_index)
        rng.shuffle(union)
        for matching_set in union[len(union) // 8 :], union[: -len(union) // 8]:
            sets = [
                shared_shingles + generate_shingles(rng.integers(1, 90))
                for _ in range(n_texts - 1)
            ] + [matching_set]
            rows += [
                (
                    len(rows) + i,
                    len(shingles),
                    len(shingles),
                    shingles,
                    len(rows),
                    n_texts,
                )
                for i, shingles in enumerate(sets)
            ]
    singleton_row = (-1, 50, 50, generate_shingles(50), -1, 1)
    schema = "text_id bigint, size bigint, shared bigint, shingles array<bigint>, component bigint, n_texts bigint"
    sets = spark.createDataFrame([*rows, singleton_row], schema)
    unresolved_df = _find_unresolved_ids(
        _compute_signatures(sets, 75),
        sets.select("text_id", "component", "n_texts"),
        75,
    )
    assert tally(unresolved_df) == Counter(row[:1] for row in rows)


def test_handles_empty_input(no_documents):
    assert [df.count() for df in jaccard_join(no_documents)] == [0, 0, 0]
