"""End-to-end pipeline tests on a synthetic corpus with one injected case per stage."""

import random

import corpus_pipeline
from tests.llm.corpora import (
    add_extra_columns,
    create_documents_df,
    generate_random_words,
)
from tests.llm.test_toxicity import LABELS_SCHEMA, generate_labelled_texts


def write_corpus(spark, corpus_dir, docs_df, labels: list, items: list) -> str:
    docs_df.write.parquet(f"{corpus_dir}/documents.parquet")
    spark.createDataFrame(labels, LABELS_SCHEMA).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    create_documents_df(spark, items).toDF("item_id", "text").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = random.Random(5)
    texts, labels = generate_labelled_texts(200)
    base_text = " ".join(generate_random_words(rng, 200))
    benchmark_item = " ".join(generate_random_words(rng, 20))
    injected_texts = [
        "a\nb\nc",
        "a\nb\nc",
        "a\nb\nc\nd",
        base_text,
        base_text + " more",
        f"see {benchmark_item}",
        None,
        "",
    ]
    injected_texts.append(" ".join(generate_random_words(rng, 100_000, 900)))
    docs_df = create_documents_df(
        spark, [*texts, *injected_texts, "", "x"], [*range(209), 207, None]
    )
    docs_df = add_extra_columns(
        docs_df, "score", "kept", "n_removed", "others", "length"
    )
    docs_df = docs_df.withColumn("n_chars", docs_df.doc_id * 0)
    corpus_dir = write_corpus(spark, tmp_path, docs_df, labels, [benchmark_item])

    removed_by_stage = {}
    input_ids = {row.doc_id for row in docs_df.collect()}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, corpus_dir).write.parquet(f"{tmp_path}/{name}")
        result_df = spark.read.parquet(f"{tmp_path}/{name}")
        rows_by_id = {row.doc_id: row for row in result_df.collect()}
        if name != "packing":
            assert (
                result_df.dtypes == docs_df.dtypes
                and rows_by_id[1].score == rows_by_id[1].kept == "mine"
            )
        if name == "line_dedup":
            assert (rows_by_id[202].text, rows_by_id[202].n_chars) == ("d", 1)
        removed_by_stage[name], input_ids, docs_df = (
            input_ids - set(rows_by_id),
            set(rows_by_id),
            result_df,
        )
    assert removed_by_stage == {
        "toxicity": set(range(0, 200, 4)),
        "line_dedup": {201, None},
        "near_dedup": {204},
        "decontamination": {205},
        "packing": set(),
    }


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    corpus_dir = write_corpus(spark, tmp_path, create_documents_df(spark, []), [], [])
    assert corpus_pipeline.run(spark, corpus_dir).isEmpty()
