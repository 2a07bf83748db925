"""Tests for PII patterns, semi-Markov CRF inference and held-out accuracy on synthetic data."""

import random
import re
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col

from odograph.llm.personal_data import find_personal_data, fit_personal_data, mask_spans
from odograph.llm.personal_patterns import pattern_spans
from odograph.llm.semi_markov import Candidates, SemiMarkovModel
from odograph.llm.span_features import signs_in, extract_token_sequences
from tests.llm.corpora import EDGE_CASE_TEXTS, add_extra_columns, create_documents_df

LABELLED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: bigint, end: bigint>>"
)


def labelled_text(seed: int) -> tuple[str, list[tuple]]:
    rng, text, spans = random.Random(seed), "", []

    def generate_word() -> str:
        return "".join(rng.choices("aeénrst", k=5))

    def generate_digits(length: int) -> str:
        return "".join(rng.choices("0123456789", k=length))

    for _ in range(2):
        kind, context_word, value = rng.choice(
            [
                ("name", "dear", f"{generate_word()} {generate_word()}".title()),
                (None, "visit", f"{generate_word()} {generate_word()}".title()),
                (
                    "address",
                    generate_word(),
                    f"{generate_digits(2)} {generate_word().title()} Street",
                ),
                (
                    "tax_id",
                    generate_word(),
                    f"{generate_digits(3)}-{generate_digits(2)}-{generate_digits(4)}",
                ),
                (
                    None,
                    generate_word(),
                    f"{generate_digits(4)}-{generate_digits(2)}-{generate_digits(2)}",
                ),
                (None, generate_word(), generate_digits(2)),
            ]
        )
        text += f"{generate_word()} {generate_word()} {context_word} "
        spans += [(kind, len(text), len(text) + len(value))] if kind else []
        text += f"{value} {generate_word()}. "
    return text, sorted(spans)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *map(labelled_text, range(500)),
        (None, []),
        ("7", None),
        ("7", [None]),
        ("@", []),
    ]
    return fit_personal_data(
        add_extra_columns(spark.createDataFrame(rows, LABELLED_SCHEMA), "lot")
    )


def test_held_out_spans_have_correct_boundaries_and_entity_types(spark, model):
    texts, spans = zip(*map(labelled_text, range(1000, 1200)))
    rows = find_personal_data(create_documents_df(spark, list(texts)), model).collect()
    assert (
        sum([span[:3] for span in row.spans] == spans[row.doc_id] for row in rows)
        >= 196
    )


def test_finds_all_spans_across_chunk_boundaries_in_long_text(model):
    sentence = "stare near 123-45-6789 tears. "
    (spans,) = model.find([sentence * 3000])
    assert [span["start"] for span in spans] == list(
        range(11, 3000 * len(sentence), len(sentence))
    )


@pytest.mark.parametrize(
    "key", ["k" * 90 + "7", "7" + "k" * 90, "7" * 90, "7k" * 100_000], ids=range(4)
)
def test_context_window_around_trigger_contains_whole_tokens(key):
    words = [f"{letter}é" * 10 for letter in "abcdefghij"]
    text = " ".join([*words, key, *words])
    (sequence,) = extract_token_sequences(text, signs_in(text), [], 4)
    tokens = [text[slice(*sequence.span(n, 1))] for n in range(len(sequence.tokens))]
    assert tokens == [*words[-6:], key, *words[:6]]


def test_masks_entire_long_secret_key(spark):
    # These keys are synthetic test data, not real credentials.
    def generate_labelled_key(seed: int) -> tuple[str, list[tuple]]:
        rng = random.Random(seed)
        alphabet = rng.choice(["abcdef012", "0123456789"])
        key = "".join(rng.choices(alphabet, k=rng.randint(25, 50)))
        return f"the key {key} opens door {seed}", [("secret", 8, 8 + len(key))]

    model = fit_personal_data(
        spark.createDataFrame(
            [*map(generate_labelled_key, range(300))], LABELLED_SCHEMA
        )
    )
    keys = ["k" * 90 + "7", "7" + "k" * 90, "7" * 90]
    docs_df = create_documents_df(
        spark, [f"the key {key} opens door 5" for key in keys]
    )
    masked_df = find_personal_data(docs_df, model).select(
        mask_spans(col("text"), col("spans"))
    )
    assert [row[0] for row in masked_df.collect()] == [
        "the key [SECRET] opens door 5"
    ] * 3


def test_masks_spans_and_handles_edge_case_rows(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        *["😀 to +15550100123@example.com near 123-45-6789 rest"] * 2,
    ]
    docs_df = add_extra_columns(
        create_documents_df(spark, texts, [None] * len(texts)), "spans"
    )
    result_df = find_personal_data(docs_df, model)
    masked_texts = [
        row[0]
        for row in result_df.select(mask_spans(col("text"), col("spans"))).collect()
    ]
    assert masked_texts == [*EDGE_CASE_TEXTS, *["😀 to [PHONE] near [TAX_ID] rest"] * 2]
    assert find_personal_data(create_documents_df(spark, []), model).isEmpty()
    untrained_model = fit_personal_data(spark.createDataFrame([], LABELLED_SCHEMA))
    assert [
        span["kind"] for span in untrained_model.find(["12 Elm Street, 10.0.0.1"])[0]
    ] == ["ip"]


def test_patterns_drop_invalid_matches_without_retrying():
    text = "4111 1111-1111 1111, 4111111111111112, 04111111111111111 9, "
    text += "1.2.3.256.4 +1 (2) 3, +12.345.6789"
    matches = [(kind, text[start:end]) for kind, start, end in pattern_spans(text)]
    assert matches == [("card", "4111 1111-1111 1111"), ("phone", "+12.345.6789")]
    assert pattern_spans("1" * 300_000 + ".1.1.1 @") == []


def test_linear_time_patterns_match_reference_regexes():
    reference_patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+){3}",
    }
    rng = random.Random(0)
    for _ in range(3000):
        text = "".join(rng.choices(["a", "0", "0.", ".", "@", "_", " ", "a.b"], k=25))
        expected = [
            (kind, *m.span())
            for kind in reference_patterns
            for m in re.finditer(reference_patterns[kind], text)
        ]
        assert pattern_spans(text) == expected


def test_inference_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    segments = [
        (start, size)
        for start, size in product(range(5), (1, 2, 3))
        if start + size <= 5
    ]
    segment_ids = np.arange(len(segments))
    candidates = Candidates(
        0 * segment_ids, *np.array(segments).T, segment_ids[:, None]
    )
    crf = SemiMarkovModel(rng.normal(size=(len(segments), 2)), rng.normal(size=(3, 3)))

    def enumerate_labellings(
        position: int, previous_label: int
    ) -> list[tuple[float, list]]:
        if position == 5:
            return [(crf.transitions[previous_label, 0], [])]
        steps = [(0, 1, 0.0, [])] + [
            (label, size, crf.weights[segment_id, label - 1], [(segment_id, label)])
            for segment_id, (start, size) in enumerate(segments)
            for label in (1, 2)
            if start == position
        ]
        return [
            (
                crf.transitions[previous_label, label] + segment_score + suffix_score,
                entity + suffix_entities,
            )
            for label, size, segment_score, entity in steps
            for suffix_score, suffix_entities in enumerate_labellings(
                position + size, label
            )
        ]

    labellings = enumerate_labellings(0, 0)
    expected_marginals = np.zeros((len(segments), 2))
    normalizer = sum(np.exp(score) for score, _ in labellings)
    for score, entities in labellings:
        for segment_id, label in entities:
            expected_marginals[segment_id, label - 1] += np.exp(score) / normalizer
    assert crf.marginals(candidates)[0] == pytest.approx(expected_marginals, abs=1e-5)
    _, best_labelling = max(labellings)
    assert list(crf.decode(candidates)) == [
        (0, *segments[n], label) for n, label in best_labelling
    ]
