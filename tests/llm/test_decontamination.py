"""Tests for benchmark contamination detection against a brute-force sliding-window reference."""

import random
import re
from hashlib import sha256

import pytest

from odograph.llm import jobs
from odograph.llm.decontamination import find_contamination
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_id,
    add_extra_columns,
    create_documents_df,
    generate_random_words,
)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def compute_expected_contamination(
    text: str | None,
    items: list,
    window_size: int,
    shingle_size: int = 1,
    min_match_percent: int = 100,
) -> tuple:
    words = split(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item_words in enumerate(map(split, items)):
        length = min(window_size, len(item_words))
        shingle_slices = [
            slice(n, n + shingle_size) for n in range(max(1, length - shingle_size + 1))
        ]
        for window in (
            item_words[n : n + length]
            for n in range(len(item_words) - length + 1)
            if item_words
        ):
            for start in range(len(words) - length + 1):
                passage = words[start : start + length]
                if 100 * sum(
                    passage[s] == window[s] for s in shingle_slices
                ) >= min_match_percent * len(shingle_slices):
                    matched_positions.update(range(start, start + length))
                    item_ids.add(item_id)
    return len(words), len(matched_positions), sorted(item_ids)


def create_items_df(spark, texts: list, ids: list | None = None):
    return create_documents_df(spark, texts, ids).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize(
    "percent, max_broadcast", [(100, 10**6), (100, 0), (60, 10**6)]
)
def test_matches_brute_force_on_small_vocabulary(spark, percent, max_broadcast):
    rng = random.Random(percent)
    items = [
        " ".join(generate_random_words(rng, n, 3)) for n in (3, 5, 6, 7, 12, 12)
    ] + ["ONE", "é", None, "?"]
    texts = [
        ", ".join(generate_random_words(rng, rng.randrange(50), 3)) for _ in range(50)
    ] + EDGE_CASE_TEXTS
    input_dfs = create_documents_df(spark, texts), create_items_df(spark, items)
    rows_by_id = collect_by_id(
        find_contamination(*input_dfs, 6, 2, percent, 5, max_broadcast)
    )
    for doc_id, text in enumerate(texts):
        row = rows_by_id[doc_id]
        assert (row.n_words, row.n_hit, row.item_ids) == compute_expected_contamination(
            text, items, 6, 2, percent
        )


def test_job_applies_threshold_and_sorts_ids_as_strings(spark, tmp_path):
    item = " ".join(f"Éq{n}" for n in range(13))
    texts = [
        f"{item.upper()}{' pad' * 247}",
        f"{'pad_' * 248}{item}",
        item.lower(),
        item[:-1],
    ]
    texts.append("pad " * 300_000 + item)
    create_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    create_items_df(spark, [item] * 3, [9, 10, 10]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    both_ids_hash = sha256(b"10,9").hexdigest()
    empty_hash = sha256(b"").hexdigest()
    assert sorted(jobs.benchmark_contamination(spark, str(tmp_path)).collect()) == [
        (0, 260, 13, 2, both_ids_hash, True),
        (1, 261, 13, 2, both_ids_hash, False),
        (2, 13, 0, 0, empty_hash, False),
        (3, 13, 0, 0, empty_hash, False),
        (4, 300_013, 13, 2, both_ids_hash, False),
    ]


def test_handles_edge_case_rows(spark):
    docs_df = create_documents_df(spark, ["a b", "a b", "a b", None], [1, 1, None, 2])
    docs_df = add_extra_columns(docs_df, "words", "n_words", "contaminated")
    items_df = add_extra_columns(
        create_items_df(spark, ["b"], [None]), "words", "window"
    )
    rows_by_id = collect_by_id(find_contamination(docs_df, items_df))
    assert {
        doc_id: (row.occurrences, row.item_ids, row.contaminated)
        for doc_id, row in rows_by_id.items()
    } == {
        1: ([(1, 1)], [], True),
        2: ([], [], False),
    }
    assert rows_by_id[1].words == "mine"


def test_handles_empty_inputs(spark):
    assert find_contamination(
        create_documents_df(spark, []), create_items_df(spark, ["a"])
    ).isEmpty()
    assert (
        find_contamination(
            create_documents_df(spark, ["a"]), create_items_df(spark, [])
        )
        .first()
        .n_hit
        == 0
    )
