import os
import random
from collections import Counter
from itertools import cycle, islice
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    tally,
    with_conflicting_columns,
)
from tripline.llm.lockstep import LockstepViterbi
from tripline.llm.piece_model import PieceModel
from tripline.llm.queries import token_ids
from tripline.llm.tokenization import DEFAULT_MODEL, decode_ids, encode_texts
from tripline.llm.viterbi import StreamingViterbi


@pytest.fixture(scope="module")
def serialized():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()


def random_vocabulary(rng):
    pieces = {"".join(rng.choices("ab", k=rng.randint(2, 5))) for _ in range(15)}
    return {piece: -float(rng.randint(1, 9)) for piece in sorted(pieces | {"a", "b"})}


def test_viterbi_finds_highest_scoring_segmentation():
    rng = random.Random(0)
    for _ in range(200):
        scores, text = random_vocabulary(rng), "".join(
            rng.choices("ab", k=rng.randint(0, 80))
        )
        best_scores = [0.0]
        for end in range(1, len(text) + 1):
            best_scores.append(
                max(
                    best_scores[start] + scores[text[start:end]]
                    for start in range(end)
                    if text[start:end] in scores
                )
            )
        pieces = [*StreamingViterbi(scores, by_merges=False).pieces(text)]
        assert (
            "".join(pieces) == text and sum(map(scores.get, pieces)) == best_scores[-1]
        )


def test_viterbi_matches_greedy_bpe_merges():
    rng = random.Random(1)
    for _ in range(200):
        scores, text = random_vocabulary(rng), "".join(
            rng.choices("aabbc", k=rng.randint(0, 80))
        )
        pieces = [*text]
        while candidates := [
            (-scores[a + b], pos)
            for pos, (a, b) in enumerate(zip(pieces, pieces[1:]))
            if a + b in scores
        ]:
            pos = min(candidates)[1]
            pieces[pos : pos + 2] = [pieces[pos] + pieces[pos + 1]]
        assert [*StreamingViterbi(scores, by_merges=True).pieces(text)] == pieces


@pytest.mark.parametrize("by_merges", [False, True])
def test_lockstep_viterbi_matches_streaming_viterbi(by_merges):
    rng = random.Random(3)
    for _ in range(20):
        viterbi = StreamingViterbi(random_vocabulary(rng), by_merges)
        text = "".join(rng.choices("abc", [20, 20, 1], k=2000))
        _, end_positions = LockstepViterbi(viterbi).pieces(text, np.array([0]))
        assert np.diff(end_positions, prepend=-1).tolist() == [
            *map(len, viterbi.pieces(text))
        ]


@pytest.mark.parametrize("by_merges", [False, True])
def test_streaming_viterbi_yields_pieces_from_unbounded_input(by_merges):
    viterbi = StreamingViterbi({"a": -2.0, "b": -2.0, "c": -2.0, "ab": -1.0}, by_merges)
    assert [*islice(viterbi.pieces(cycle("abc")), 1000)] == ["ab", "c"] * 500


def test_encode_and_decode_match_sentencepiece_on_edge_cases(serialized):
    model = PieceModel(serialized)
    reference = SentencePieceProcessor(model_proto=serialized)
    rng = random.Random(2)
    alphabet = [
        *"aaeeinst  .,-=\n\t09éßжд中文😀\x00▁",
        "    ",
        "<s>",
        "<unk>",
        "the",
        ".....",
    ]
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 60))) for _ in range(500)]
    texts += [
        "".join(rng.choices("aeinst", k=300)),
        " " * 333,
        "=" * 1001,
        generate_text(0, 200_000),
    ]
    encoded = model.encode(texts)
    assert [ids.tolist() for ids in encoded] == reference.encode(texts)
    assert [*map(model.decode, encoded)] == [
        reference.decode(ids) for ids in reference.encode(texts)
    ]


def test_unigram_token_ids_match_sentencepiece(serialized):
    # Append a protobuf field that overrides the model type to unigram.
    unigram_proto = serialized + b"\x12\x02\x18\x01"
    model = PieceModel(unigram_proto)
    reference = SentencePieceProcessor(model_proto=unigram_proto)
    texts = [generate_text(seed, 30) for seed in range(50)]
    assert [ids.tolist() for ids in model.encode(texts)] == reference.encode(texts)


def test_corpus_token_ids_match_sentencepiece(
    spark, corpus_dir, corpus_rows, serialized
):
    reference = SentencePieceProcessor(model_proto=serialized)
    expected = Counter(
        (doc_id, tuple(reference.encode(text)), True) for doc_id, text in corpus_rows
    )
    assert (
        tally(token_ids(spark, corpus_dir), "doc_id", "ids", "round_trip") == expected
    )


def test_edge_case_rows_round_trip(spark):
    encoded_df = encode_texts(
        with_conflicting_columns(documents(spark, edge_case_rows()))
    )
    actual = tally(
        decode_ids(encoded_df.drop("text")), "doc_id", "text", "round_trip", "row"
    )
    assert actual == Counter(
        (doc_id, text or "", True, "mine") for doc_id, text in edge_case_rows()
    )


def test_flags_lossy_encoding_and_decodes_invalid_ids_as_unknown(spark, no_documents):
    assert not encode_texts(documents(spark, [(1, "a▁b")])).first().round_trip
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([None],), ([10**9],)], "ids array<int>"
    )
    assert [row.text.strip() for row in decode_ids(ids_df).collect()] == [
        "",
        "",
        "⁇",
        "⁇",
    ]
    assert decode_ids(encode_texts(no_documents)).collect() == []
