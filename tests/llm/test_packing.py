"""Round-trip tests for tokenization and sequence packing."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from odograph.llm import jobs, tokenizing
from odograph.llm.packing import assemble_sequences, place_chunks
from odograph.llm.packing_plan import (
    count_sequences,
    integer_partitions,
    non_negative_least_squares,
    plan_sequences,
)
from odograph.llm.tokenizing import tokenize_and_chunk, get_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    add_extra_columns,
    create_documents_df,
    generate_random_words,
)

TOKENIZER_EDGE_CASE_TEXTS = [
    "It's  ΟΔΟΣ e\u0301 \u0301a\u2003b\x1cc",
    "a<|endoftext|>b <|startoftext|>",
    "12.5%!'s",
]


def compute_expected_token_ids(vocabulary: str, texts: list) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(vocabulary))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for text in texts
    ]


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packed_sequences_round_trip_all_documents(
    spark, as_if_large, monkeypatch, vocabulary
):
    monkeypatch.setattr(tokenizing, "_MAX_REMEMBERED_IDS", 2_000)
    rng = random.Random(0)
    texts = [
        " ".join(generate_random_words(rng, rng.randrange(40))) for _ in range(200)
    ]
    texts += ["the same length"] * 100 + EDGE_CASE_TEXTS + TOKENIZER_EDGE_CASE_TEXTS
    chunks_df = tokenize_and_chunk(
        create_documents_df(spark, texts), get_tokenizer_path(vocabulary), 64, 2
    )
    packed_df = place_chunks(chunks_df, 64)
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, 64, pad_id=7).collect()
    }

    restored_ids = defaultdict(list)
    for chunk in sorted(packed_df.drop("ids").collect()):
        assert chunk.start == len(restored_ids[chunk.doc_id])
        token_ids = np.frombuffer(sequences[chunk.sequence_id].ids, "<u4")
        restored_ids[chunk.doc_id] += token_ids[
            chunk.offset : chunk.offset + chunk.length
        ].tolist()
    assert list(restored_ids.values()) == compute_expected_token_ids(vocabulary, texts)
    assert sorted(sequences) == list(range(len(sequences)))
    assert 64 * len(sequences) < 1.02 * sum(map(len, restored_ids.values()))
    for row in sequences.values():
        n_tokens = sum(row.lengths)
        assert np.frombuffer(row.ids, "<u4")[n_tokens:].tolist() == [7] * (
            64 - n_tokens
        )


def test_job_handles_edge_case_rows(spark, tmp_path):
    docs_df = create_documents_df(spark, ["hello", "hello", None, "x"], [1, 1, 2, None])
    add_extra_columns(docs_df, "ids", "length").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    hello_crc, empty_crc = (
        zlib.crc32(np.array(token_ids, "<u4"))
        for token_ids in compute_expected_token_ids(jobs.VOCABULARY_FILE, ["hello", ""])
    )
    packed_df = jobs.packed_pieces(spark, str(tmp_path))
    assert sorted(packed_df.collect()) == [
        (1, 0, 2, hello_crc, 2, 0, 0),
        (2, 0, 1, empty_crc, 1, 0, 2),
    ]
    repacked_df = place_chunks(
        add_extra_columns(packed_df, "rank", "salt", "piece", "offset"), 4096
    )
    assert sorted(repacked_df.select("rank", "offset").collect()) == [
        ("mine", 0),
        ("mine", 2),
    ]
    assert place_chunks(
        jobs.build_training_chunks(create_documents_df(spark, [])), 4096
    ).isEmpty()


@pytest.mark.parametrize("seed", range(12))
def test_plan_places_each_chunk_once_without_gaps_or_overflow(seed):
    rng = random.Random(seed)
    sequence_length = rng.choice([1, 7, 100, 1000])
    histogram = {
        rng.randint(1, sequence_length): rng.choice([1, 3, 200])
        for _ in range(3 * seed + 1)
    }
    ranks = defaultdict(list)
    sequences = defaultdict(list)
    for slot in plan_sequences(histogram, sequence_length, bins=32):
        for n in range(slot.pieces):
            sequence_index, position = divmod(n, slot.per_sequence)
            ranks[slot.length].append(slot.first_rank + n)
            offset = slot.first_offset + position * slot.length
            sequences[slot.first_sequence + sequence_index] += range(
                offset, offset + slot.length
            )
    assert ranks == {length: list(range(count)) for length, count in histogram.items()}
    assert sorted(sequences) == list(range(len(sequences)))
    assert all(
        sorted(offsets) == list(range(sequence_length))[: len(offsets)]
        for offsets in sequences.values()
    )


@pytest.mark.parametrize("seed", range(12))
def test_plan_with_chunk_splitting_has_no_gaps_or_overlaps(seed):
    rng = random.Random(seed)
    sequence_length = rng.choice([1, 7, 100, 1000])
    histogram = {
        rng.randint(1, sequence_length): rng.choice([1, 3, 50]) for _ in range(seed + 1)
    }
    slots = plan_sequences(histogram, sequence_length, bins=32, cut=True)
    sequences = defaultdict(list)
    for slot in slots:
        for n in range(slot.pieces // slot.per_sequence):
            for offset in range(slot.first_offset, slot.end_offset):
                sequences[slot.first_sequence + n + offset // sequence_length].append(
                    offset % sequence_length
                )
    assert sum(map(len, sequences.values())) == sum(
        length * count for length, count in histogram.items()
    )
    assert sorted(sequences) == list(range(count_sequences(slots, sequence_length)))
    assert all(
        sorted(offsets) == list(range(len(offsets))) for offsets in sequences.values()
    )


def test_documents_just_over_half_sequence_length_are_split_instead_of_padded(
    spark, tmp_path
):
    rng = random.Random(1)
    words = ["red", "green", "blue", "white"]
    texts = [" ".join(rng.choices(words, k=2100 + n % 3)) for n in range(30)] + [None]
    docs_df = create_documents_df(spark, texts)
    token_ids = compute_expected_token_ids(jobs.VOCABULARY_FILE, texts)
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    chunks = jobs.packed_pieces(spark, str(tmp_path)).collect()

    tokens_per_doc = Counter()
    tokens_per_sequence = Counter()
    for chunk in sorted(chunks):
        expected_ids = np.array(
            token_ids[chunk.doc_id][chunk.start : chunk.start + chunk.length], "<u4"
        )
        assert (chunk.start, chunk.ids_crc32) == (
            tokens_per_doc[chunk.doc_id],
            zlib.crc32(expected_ids),
        )
        tokens_per_doc[chunk.doc_id] += chunk.length
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert (
            chunk.offset == tokens_per_sequence[chunk.sequence_id] and chunk.length > 0
        )
        tokens_per_sequence[chunk.sequence_id] += chunk.length
    assert tokens_per_doc == dict(enumerate(map(len, token_ids)))
    assert tokens_per_sequence == dict(
        enumerate([4096] * 15 + [tokens_per_doc.total() - 15 * 4096])
    )
    assert place_chunks(
        jobs.build_training_chunks(docs_df), 4096, max_excess=math.inf
    ).count() == len(texts)


def test_least_squares_finds_packing_missed_by_greedy_longest_first():
    slots = plan_sequences({4: 10**12, 3: 2 * 10**12}, 10)
    assert (
        max(slot.first_sequence + slot.pieces // slot.per_sequence for slot in slots)
        == 10**12
    )


def test_nnls_solution_satisfies_kkt_conditions():
    rng = np.random.default_rng(0)
    matrix = rng.random((20, 60))
    target = rng.standard_normal(20) + 0.5
    solution = non_negative_least_squares(matrix, target)
    negative_gradient = (target - matrix @ solution) @ matrix
    assert solution.min() >= 0 and negative_gradient.max() < 1e-4
    assert np.abs(negative_gradient[solution > 0]).max() < 1e-8


def test_enumerates_all_integer_partitions_up_to_max_parts():
    assert Counter(map(len, integer_partitions(8, 3, 8))) == {1: 1, 2: 4, 3: 5}
