from collections import Counter

import corpus_pipeline
from tests.llm.corpora import (
    documents,
    replace_random_words,
    edge_case_rows,
    generate_text,
    tally,
    with_conflicting_columns,
)
from tripline.llm.frames import store
from tripline.llm.tables import CORPUS_SCHEMAS


def write_corpus(spark, output_dir, docs, labels):
    docs.write.parquet(f"{output_dir}/documents.parquet")
    spark.createDataFrame(labels, CORPUS_SCHEMAS["labels"]).write.parquet(
        f"{output_dir}/labels.parquet"
    )
    return str(output_dir)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    clean = [
        (i, generate_text(i, 100), "large" if i % 5 else "small") for i in range(60)
    ]
    # Synthetic texts, deliberately corrupted for this test.
    corrupted = [
        (100 + i, generate_text(-i - 1000, 100).replace(" ", " ### "), "large")
        for i in range(20)
    ]
    duplicates = [
        (200, clean[0][1], "large"),
        (201, replace_random_words(clean[1][1], 0, 1), "large"),
    ]
    docs = with_conflicting_columns(
        documents(spark, clean + corrupted + duplicates + edge_case_rows())
    )
    data_dir = write_corpus(
        spark,
        tmp_path,
        docs,
        [(i, int(i < 100), 0) for i in [*range(30), *range(100, 110)]],
    )

    columns, stage_ids = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns and set(tally(docs, "epoch", "kept")) == {
            ("mine", "mine")
        }
        docs = store(stage(spark, docs, data_dir))
        stage_ids.append(Counter(row.doc_id for row in docs.select("doc_id").collect()))
    assert stage_ids[0] == Counter(
        [*range(60), 200, 201, None, None, 903, 903, 903, 904, 907]
    )
    assert stage_ids[0] - stage_ids[1] == Counter([200, None, 903, 903])
    assert stage_ids[1] - stage_ids[2] == Counter([201])
    assert (
        all(stage_ids[3][i] == 2 for i in range(0, 60, 5))
        and max(stage_ids[3].values()) == 2
    )
    assert stage_ids[4] == stage_ids[3] and set(tally(docs, "round_trip")) == {(True,)}


def test_near_dedup_keeps_one_document_per_cluster_with_bounded_open_buckets(
    spark, tmp_path, n_open_members
):
    original = generate_text("family", 200)
    rows = [(i, replace_random_words(original, i, 1)) for i in range(400)] + [
        (400, replace_random_words(original, "relative", 7))
    ]
    rows.append((401, replace_random_words(rows[-1][1], 401, 1)))
    deduped_df = corpus_pipeline.remove_near_copies(
        spark, documents(spark, rows), str(tmp_path)
    )
    assert tally(deduped_df, "doc_id") == {(0,): 1, (400,): 1}
    assert 0 < sum(n_open_members) < 5 * len(rows)


def test_handles_empty_input(spark, tmp_path, no_documents):
    result = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, no_documents, []))
    assert result.count() == 0 and {"doc_id", "ids", "n_tokens"} <= set(result.columns)
