"""Held-out tests for the toxicity classifier trained on document labels. All text is synthetic."""

import random

import pytest

from odograph.llm import jobs
from odograph.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    add_extra_columns,
    create_documents_df,
    generate_random_words,
)

TOXIC_WORDS = ["grobnak", "zilthör", "fump"]
LABELS_SCHEMA = "doc_id long, toxic int"


def generate_labelled_texts(count: int) -> tuple[list[str], list[tuple[int, int]]]:
    rng, texts = random.Random(0), []
    for doc_id in range(count):
        sentences = [
            generate_random_words(rng, 8, 900) for _ in range(rng.randint(2, 12))
        ]
        if doc_id % 4 == 0:
            rng.choice(sentences)[3] = rng.choice(TOXIC_WORDS)
        texts.append(". ".join(map(" ".join, sentences)))
    return texts, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(count)]


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = generate_labelled_texts(400)
    edge_case_labels = [(None, 1), (1, None), (2, 0), (400, 1), (401, 1), (999, 1)]
    labels = add_extra_columns(
        spark.createDataFrame(labels + edge_case_labels, LABELS_SCHEMA), "text"
    )
    docs_df = add_extra_columns(
        create_documents_df(spark, texts + EDGE_CASE_TEXTS), "toxic", "lot"
    )
    return fit_toxicity(docs_df, labels, max_documents=200)


def test_held_out_predictions_are_correct_despite_flipped_labels(spark, tmp_path):
    texts, labels = generate_labelled_texts(500)
    create_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    labels_df = spark.createDataFrame(labels, LABELS_SCHEMA)
    flipped_labels_df = labels_df.withColumn(
        "toxic", labels_df.toxic.bitwiseXOR(jobs.is_held_out().cast("int"))
    )
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    rows_by_id = collect_by_id(jobs.toxicity_scores(spark, str(tmp_path)))
    held_out = [
        (rows_by_id[doc_id].predicted, toxic)
        for doc_id, toxic in labels
        if rows_by_id[doc_id].held_out
    ]
    assert len(held_out) > 80 and all(
        predicted == toxic for predicted, toxic in held_out
    )


def test_flags_and_locates_single_toxic_sentence_in_long_document(spark, model):
    clean_text = ". ".join(
        " ".join(generate_random_words(random.Random(n), 8, 900)) for n in range(30_000)
    )
    toxic_text = f"😀 é. {clean_text}.\n  You “ZILTHÖR”, go away! Fine."
    rows_by_id = collect_by_id(
        score_toxicity(create_documents_df(spark, [clean_text, toxic_text]), model)
    )
    assert (
        rows_by_id[0].predicted,
        rows_by_id[0].offending_sentences,
        rows_by_id[1].predicted,
    ) == (0, [], 1)
    flagged_sentences = [
        toxic_text[start:end] for start, end, _ in rows_by_id[1].offending_sentences
    ]
    assert flagged_sentences == ["You “ZILTHÖR”, go away"]


def test_handles_edge_case_rows(spark, model):
    docs_df = create_documents_df(
        spark, EDGE_CASE_TEXTS * 2, [None, 1] * len(EDGE_CASE_TEXTS)
    )
    rows = score_toxicity(
        add_extra_columns(docs_df, "score", "Predicted"), model
    ).collect()
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS)
    assert all(
        0 < row.score < 0.5 and row.predicted == 0 and row["a.b"] == "mine"
        for row in rows
    )
    assert score_toxicity(create_documents_df(spark, []), model).isEmpty()


@pytest.mark.parametrize("labels", [[], [(0, 1), (1, 0)]])
def test_predicts_non_toxic_with_insufficient_labels(spark, labels):
    docs_df = create_documents_df(spark, ["fump", ""])
    scored_df = score_toxicity(
        docs_df, fit_toxicity(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))
    )
    assert [row.predicted for row in scored_df.collect()] == [0, 0]
