"""Tests for line-level deduplication against a brute-force reference."""

import random
from collections import defaultdict

import pytest

import corpus_pipeline
from odograph.llm.lines import remove_repeated_lines
from tests.llm.corpora import (
    NO_BROADCAST_CONF,
    EDGE_CASE_TEXTS,
    collect_by_id,
    add_extra_columns,
    create_documents_df,
    split_words,
)


def deduplicate_line_spans(texts: list, span_size: int) -> list:
    seen, deduplicated = set(), []
    for text in texts:
        lines, removed_lines = (text or "").split("\n"), set()
        non_blank_lines = [
            (n, stripped)
            for n, line in enumerate(lines)
            if (stripped := line.strip(" \t\v\f\r"))
        ]
        for start in range(len(non_blank_lines) - span_size + 1):
            line_indices, span = zip(*non_blank_lines[start : start + span_size])
            if span in seen:
                removed_lines.update(range(line_indices[0], line_indices[-1] + 1))
            seen.add(span)
        deduplicated.append(
            text
            and "\n".join(
                line for n, line in enumerate(lines) if n not in removed_lines
            )
        )
    return deduplicated


def without_later_repeats(
    texts: list, span_size: int, min_words: int, min_documents: int
) -> list:
    occurrences_by_span = defaultdict(list)
    removed_lines = set()
    for doc_id, text in enumerate(texts):
        lines = enumerate((text or "").split("\n"))
        non_blank_lines = [
            (n, stripped) for n, line in lines if (stripped := line.strip(" \t\v\f\r"))
        ]
        for length in range(1, span_size + 1):
            for start in range(len(non_blank_lines) - length + 1):
                line_indices, span = zip(*non_blank_lines[start : start + length])
                occurrences_by_span[span].append(
                    (doc_id, range(line_indices[0], line_indices[-1] + 1))
                )
    for span, occurrences in occurrences_by_span.items():
        word_counts = [max(len(split_words(line)), len(line) // 10) for line in span]
        is_frequent = (
            max(word_counts) > 1
            and len({doc_id for doc_id, _ in occurrences}) >= min_documents
        )
        if len(span) == span_size or sum(word_counts) >= min_words or is_frequent:
            removed_lines.update(
                (doc_id, n)
                for doc_id, line_indices in occurrences[1:]
                for n in line_indices
            )
    return [
        text
        and "\n".join(
            line
            for n, line in enumerate(text.split("\n"))
            if (doc_id, n) not in removed_lines
        )
        for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize("size", [1, 3, 5])
def test_matches_brute_force_on_few_distinct_lines(spark, configure, size):
    configure(NO_BROADCAST_CONF)
    rng = random.Random(size)
    lines = ["a", "b", "c", "d", " a\r", "", "  "]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(25))) for _ in range(70)]
    texts += EDGE_CASE_TEXTS
    rows_by_id = collect_by_id(
        remove_repeated_lines(create_documents_df(spark, texts), size)
    )
    assert [rows_by_id[n].text for n in range(len(texts))] == deduplicate_line_spans(
        texts, size
    )


@pytest.mark.parametrize("size", [2, 3, 4])
def test_matches_brute_force_on_mixed_length_lines(spark, configure, size):
    configure(NO_BROADCAST_CONF)
    rng = random.Random(size)
    lines = ["", " a\t b\r", *(f"w{n} " * (1 + n % 6) for n in range(40))]
    weights = [1 / (n + 2) for n in range(len(lines))]
    texts = [
        "\n".join(rng.choices(lines, weights, k=rng.randrange(15))) for _ in range(90)
    ]
    texts += EDGE_CASE_TEXTS * 2
    rows_by_id = collect_by_id(
        remove_repeated_lines(create_documents_df(spark, texts), size)
    )
    assert [rows_by_id[n].text for n in range(len(texts))] == without_later_repeats(
        texts, size, 5, 20
    )


def test_removes_long_one_or_two_line_duplicates_and_keeps_short_ones(spark):
    paragraph = "one line of five words"
    line_pair = "three words here\n\nand two"
    cjk_line = "文" * 50
    texts = [paragraph, line_pair, f"{cjk_line}\nThank you.", paragraph, line_pair]
    texts += [f"x\n{paragraph}\ny\n{line_pair}", f"Thank you.\n{cjk_line}\nand two"]
    rows_by_id = collect_by_id(
        corpus_pipeline.cut_repeated_lines(spark, create_documents_df(spark, texts), "")
    )
    expected = {**dict(enumerate(texts[:3])), 5: "x\ny", 6: "Thank you.\nand two"}
    assert {doc_id: row.text for doc_id, row in rows_by_id.items()} == expected


def test_removes_short_phrase_only_at_high_document_frequency(spark):
    texts = [f"}}\n{n}\nAll rights reserved." for n in range(20)]
    texts += [f"Thank you.\nt{n}\nThank you." for n in range(19)]
    docs_df = create_documents_df(spark, texts)
    rows_by_id = collect_by_id(remove_repeated_lines(docs_df))
    assert [rows_by_id[n].removed_lines for n in range(39)] == [[]] + [[3]] * 19 + [
        []
    ] * 19
    assert (
        remove_repeated_lines(docs_df, min_share=0.6).filter("n_removed > 0").isEmpty()
    )


def test_removes_entire_long_duplicate_and_keeps_first_occurrence(spark):
    text = "\n".join(map(str, range(60_000)))
    rows_by_id = collect_by_id(
        remove_repeated_lines(create_documents_df(spark, [text, text + "\nnew"]))
    )
    assert (rows_by_id[0].text, rows_by_id[1].text, rows_by_id[1].n_removed) == (
        text,
        "new",
        60_000,
    )


def test_handles_edge_case_rows(spark):
    texts = ["a\nb\nc", "a\nb\nc", "a\nb\nc", "x\na\n\nb\nc\n", None]
    docs_df = create_documents_df(spark, texts, [None, 1, 1, 2, 3])
    rows_by_id = collect_by_id(
        remove_repeated_lines(
            add_extra_columns(docs_df, "lines", "removed_lines", "n_lines")
        )
    )
    assert {
        doc_id: (row.text, row.n_lines, row.removed_lines)
        for doc_id, row in rows_by_id.items()
    } == {
        1: ("a\nb\nc", 3, []),
        2: ("x\n", 6, [2, 3, 4, 5]),
        3: (None, 0, []),
    }
    assert rows_by_id[2].lines == "mine"
    assert remove_repeated_lines(create_documents_df(spark, [])).isEmpty()
