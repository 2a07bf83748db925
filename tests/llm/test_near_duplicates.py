"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from odograph.llm.near_duplicates import group_near_duplicates
from odograph.llm.odd_sketches import Similarity
from tests.llm import corpora
from tests.llm.corpora import (
    collect_by_id,
    add_extra_columns,
    create_documents_df,
    replace_random_words,
    generate_random_words,
)


def get_shingles(text: str | None, shingle_size: int) -> set:
    words = corpora.split_words(corpora.ascii_lower(text))
    return {
        tuple(words[n : n + shingle_size])
        for n in range(max(1, len(words) - shingle_size + 1))
        if words
    }


def compute_expected_components(texts: list, shingle_size: int) -> list[int]:
    shingles, labels = [get_shingles(text, shingle_size) for text in texts], list(
        range(len(texts))
    )
    for a, b in combinations(range(len(texts)), 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 80 * len(
            shingles[a] | shingles[b]
        ):
            min_label, max_label = sorted([labels[a], labels[b]])
            labels = [min_label if label == max_label else label for label in labels]
    return labels


@pytest.mark.parametrize("size, block_words", [(2, 3_000), (5, 250_000)])
def test_groups_match_brute_force_near_threshold(
    spark, as_if_large, configure, size, block_words
):
    configure(corpora.NO_BROADCAST_CONF)
    rng = random.Random(size)
    base_words, mutated_words, shared_prefix = (
        generate_random_words(rng, 100) for _ in range(3)
    )
    texts = [
        " ".join(replace_random_words(rng, base_words, rng.random() * 0.2 / size))
        for _ in range(200)
    ]
    texts += [
        " ".join(mutated_words := replace_random_words(rng, mutated_words, 0.08 / size))
        for _ in range(60)
    ]
    texts += [
        " ".join(shared_prefix + generate_random_words(rng, rng.randrange(10, 30)))
        for _ in range(60)
    ]
    texts += [texts[0].upper(), "a B", "A\nb", "b a", *corpora.EDGE_CASE_TEXTS * 2]
    rng.shuffle(texts)
    rows_by_id = collect_by_id(
        group_near_duplicates(
            create_documents_df(spark, texts), Similarity(size), block_words
        )
    )
    assert [
        rows_by_id[n].component_id for n in range(len(texts))
    ] == compute_expected_components(texts, size)
    assert all(
        row.n_shingles == len(get_shingles(row.text, size))
        for row in rows_by_id.values()
    )


def test_uses_inclusive_threshold_and_handles_edge_case_rows(spark):
    long_doc_words = generate_random_words(random.Random(0), 200_000, 10**6)
    texts = ["a b c d e", "a b c d e", "a b c d", "p q r s", "p q r", None, "a b c d e"]
    texts += [" ".join(long_doc_words), " ".join(long_doc_words[9_000:])]
    docs_df = create_documents_df(spark, texts, [5, 5, -2, 3, 4, 6, None, 8, 9])
    rows_by_id = collect_by_id(
        group_near_duplicates(
            add_extra_columns(docs_df, "kept", "bands", "group"), Similarity(1)
        )
    )
    expected = {-2: -2, 5: -2, 3: 3, 4: 4, 6: 6, 8: 8, 9: 8}
    assert {doc_id: row.component_id for doc_id, row in rows_by_id.items()} == expected
    assert {doc_id for doc_id, row in rows_by_id.items() if row.kept is True} == set(
        expected.values()
    )
    assert rows_by_id[3].bands == "mine"


def test_handles_empty_input(spark):
    assert group_near_duplicates(create_documents_df(spark, [])).isEmpty()


def test_odd_sketches_accurately_estimate_high_jaccard_similarity():
    rng = random.Random(0)
    similarity = Similarity(shingle_words=1)
    errors = []
    for _ in range(100):
        words = generate_random_words(rng, 300, 10**6)
        pair = [
            " ".join(words),
            " ".join(replace_random_words(rng, words, rng.random() * 0.12)),
        ]
        shingles_a, shingles_b = (get_shingles(text, 1) for text in pair)
        sketches = np.array(
            similarity.sketch(pa.array(pair)).field("sketch").to_pylist()
        )
        hamming_distance = np.bitwise_count(
            (sketches[0] ^ sketches[1]).view(np.uint64)
        ).sum()
        errors.append(
            similarity.estimate(hamming_distance)
            - len(shingles_a & shingles_b) / len(shingles_a | shingles_b)
        )
    assert abs(np.mean(errors)) < 0.005 and np.std(errors) < 0.02
