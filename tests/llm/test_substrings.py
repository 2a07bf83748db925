"""Tests for substring deduplication against brute-force sliding-window counts."""

import random
from collections import Counter
from hashlib import sha256

import pytest

from odograph.llm import jobs
from odograph.llm.substrings import remove_repeated_substrings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    add_extra_columns,
    create_documents_df,
    replace_random_words,
    generate_random_words,
    split_words,
)


def deduplicate_substrings(texts: list, window_size: int) -> list[list[str]]:
    tokenized_docs = [split_words(text) for text in texts]
    windows = [
        [tuple(w[n : n + window_size]) for n in range(len(w) - window_size + 1)]
        for w in tokenized_docs
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    deduplicated = []
    for words, doc_windows in zip(tokenized_docs, windows):
        removed_positions = {
            n + k
            for n, window in enumerate(doc_windows)
            if counts[window] > 1
            for k in range(window_size)
        }
        deduplicated.append(
            [word for n, word in enumerate(words) if n not in removed_positions]
        )
    return deduplicated


@pytest.mark.parametrize("size, anchor", [(9, 3), (6, 6), (7, 1)])
def test_matches_brute_force_on_small_vocabulary(spark, as_if_large, size, anchor):
    rng = random.Random(size)
    texts = [
        " ".join(generate_random_words(rng, rng.randrange(60), 3)) for _ in range(60)
    ] + EDGE_CASE_TEXTS
    rows_by_id = collect_by_id(
        remove_repeated_substrings(create_documents_df(spark, texts), size, anchor)
    )
    assert [
        split_words(rows_by_id[n].text) for n in range(len(texts))
    ] == deduplicate_substrings(texts, size)


def test_job_returns_word_counts_and_hash_of_deduplicated_text(spark, tmp_path):
    rng = random.Random(1)
    passage = generate_random_words(rng, 80)
    long_doc_words = generate_random_words(rng, 250_000)
    texts = [
        " ".join(
            generate_random_words(rng, 9) + passage[:n] + generate_random_words(rng, 9)
        )
        for n in range(30, 50)
    ]
    texts += [
        "\n \t".join(replace_random_words(rng, passage, 0.03)) + "\v" for _ in range(30)
    ]
    texts += [
        " ".join(long_doc_words),
        " ".join(long_doc_words[-35:]),
        " ".join(long_doc_words[:34]),
        *EDGE_CASE_TEXTS,
    ]
    create_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows_by_id = collect_by_id(jobs.repeated_passages(spark, str(tmp_path)))
    for doc_id, expected_words in enumerate(deduplicate_substrings(texts, 35)):
        n_words = len(split_words(texts[doc_id]))
        digest = sha256(" ".join(expected_words).encode()).hexdigest()
        assert rows_by_id[doc_id][1:4] == (
            n_words,
            n_words - len(expected_words),
            digest,
        )


def test_finds_maximal_repeats_and_handles_edge_case_rows(spark):
    texts = [
        "x\ty  a b c d\nz",
        "b c d q a b c",
        "zz",
        "zz",
        None,
        "a b c",
        "k l m",
        "k l m",
    ]
    docs_df = create_documents_df(spark, texts, [1, 2, 2, 2, 3, None, 4, 4])
    rows_by_id = collect_by_id(
        remove_repeated_substrings(
            add_extra_columns(docs_df, "repeats", "n_words", "start", "row"), 3, 2
        )
    )
    assert {
        doc_id: (row.text, row.n_removed, row.repeats)
        for doc_id, row in rows_by_id.items()
    } == {
        1: ("x\ty  z", 4, [(2, 4)]),
        2: ("q ", 6, [(0, 3), (4, 3)]),
        3: (None, 0, []),
        4: ("k l m", 0, []),
    }
    assert (
        rows_by_id[1]["start"] == rows_by_id[1]["row"] == rows_by_id[1]["a.b"] == "mine"
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_input_without_words(spark, texts):
    rows = remove_repeated_substrings(create_documents_df(spark, texts)).collect()
    assert [row.n_words for row in rows] == [0] * len(texts)
