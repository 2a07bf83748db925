"""Detect and mask personal data (PII) with a semi-Markov conditional random field (CRF).

The CRF scores whole segments by their shape, digits, punctuation and context, and predicts their
boundaries and entity types jointly. It learns any entity types in the training labels, such as
names, addresses and keys. Matches of the four built-in regex patterns are used as a feature and
are always reported.
"""

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    concat_ws,
    format_string,
    greatest,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
)

from odograph.llm.frames import bounded_sample, with_arrow_columns
from odograph.llm.personal_patterns import PATTERN_KINDS, Span, pattern_spans
from odograph.llm.semi_markov import Candidates, SemiMarkovModel
from odograph.llm.span_features import (
    FEATURE_COUNT,
    TokenSequence,
    generate_candidates,
    signs_in,
    extract_token_sequences,
)

_FIELDS = (
    "spans array<struct<kind: string, start: bigint, end: bigint, by_pattern: boolean>>"
)
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "by_pattern": pa.bool_(),
    }
)
_MAX_BUFFERED_SEQUENCES = 4096


@dataclass(frozen=True)
class PersonalDataModel:
    """A trained personal data detector.

    Attributes:
        field: The semi-Markov CRF.
        kinds: Entity types in label order, starting at label 1.
        longest: Maximum entity length in tokens.
    """

    field: SemiMarkovModel
    kinds: tuple[str, ...]
    longest: int

    def find(self, texts: list[str]) -> list[list[dict]]:
        """Return the spans detected in each text, as described in `find_personal_data`."""
        triggers = [signs_in(text) for text in texts]
        matches = [
            pattern_spans(text) if offsets else []
            for text, offsets in zip(texts, triggers)
        ]
        predictions: list[list[Span]] = [[] for _ in texts]
        for text_indices, batch, candidates in _iter_batches(
            texts, triggers, matches, self.longest, 128
        ):
            for seq_idx, start, length, label in self.field.decode(candidates):
                if start in batch[seq_idx].own:
                    char_range = batch[seq_idx].span(start, length)
                    predictions[text_indices[seq_idx]].append(
                        Span(self.kinds[label - 1], *char_range)
                    )
        return [self._combined(*span_lists) for span_lists in zip(matches, predictions)]

    def _combined(self, matches: list[Span], predictions: list[Span]) -> list[dict]:
        sorted_matches = sorted(matches, key=lambda span: span.start)
        starts = [span.start for span in sorted_matches]
        max_ends = [0, *accumulate((span.end for span in sorted_matches), max)]
        non_overlapping = [
            span
            for span in predictions
            if max_ends[bisect_left(starts, span.end)] <= span.start
        ]
        spans = [{**span._asdict(), "by_pattern": True} for span in matches]
        spans += [{**span._asdict(), "by_pattern": False} for span in non_overlapping]
        return sorted(
            spans, key=lambda span: (self.kinds.index(span["kind"]), span["start"])
        )


def fit_personal_data(
    labelled_docs: DataFrame,
    max_rows: int = 20_000,
    max_characters: int = 4_000_000,
    max_span_tokens: int = 16,
    epochs: int = 3,
) -> PersonalDataModel:
    """Train a model on ``text`` and its ``spans`` (kind, start and exclusive end in code points).

    The CRF is fitted on a sample capped at ``max_rows`` distinct texts and ``max_characters``.
    An entity has at most ``max_span_tokens`` tokens (alphanumeric runs or single punctuation
    characters) and contains a digit, an at sign or two capitalised words. Other spans, and rows
    containing a null, are ignored. With no training examples, only regex matches are detected.
    """
    valid_docs = labelled_docs.select(
        make_valid_utf8("text").alias("text"), "spans"
    ).dropna()
    rows = bounded_sample(
        valid_docs, max_rows, F.length("text"), max_characters
    ).collect()
    rows.sort(key=lambda row: row.lot)
    annotations = [
        {(s.start, s.end): s.kind for s in row.spans if s and s.kind} for row in rows
    ]
    extra_kinds = sorted(
        {kind for span_kinds in annotations for kind in span_kinds.values()}
        - {*PATTERN_KINDS}
    )
    kinds = (*PATTERN_KINDS, *extra_kinds)
    texts = [row.text for row in rows]
    label_by_kind = {kind: label for label, kind in enumerate(kinds, 1)}

    examples = []
    triggers = list(map(signs_in, texts))
    matches = list(map(pattern_spans, texts))
    for text_indices, batch, candidates in _iter_batches(
        texts, triggers, matches, max_span_tokens, 24
    ):
        segments = zip(candidates.sequences, candidates.starts, candidates.lengths)
        true_kinds = [
            annotations[text_indices[i]].get(batch[i].span(*token_span))
            for i, *token_span in segments
        ]
        examples.append(
            (candidates, np.array([label_by_kind.get(kind, 0) for kind in true_kinds]))
        )
    order = np.random.default_rng(0).permutation(len(examples))
    crf = SemiMarkovModel.fit(
        [examples[i] for i in order], FEATURE_COUNT, len(kinds), epochs
    )
    return PersonalDataModel(crf, kinds, max_span_tokens)


def find_personal_data(docs: DataFrame, model: PersonalDataModel) -> DataFrame:
    """Add a ``spans`` column of the personal data in each full ``text``, sorted by kind and start.

    Each span has ``kind``, ``start`` and exclusive ``end`` in code points. ``by_pattern`` flags the
    validated matches from `pattern_spans`; CRF predictions are added only if they overlap none of
    those. Null and empty texts have no spans. Rows are processed independently, so duplicate rows
    and null ids are preserved. An existing ``spans`` column is replaced. No shuffle is required.
    """

    def detect_spans(texts: pa.Array) -> pa.StructArray:
        spans = pa.array(
            model.find(texts.fill_null("").to_pylist()), pa.list_(_SPAN_TYPE)
        )
        return pa.StructArray.from_arrays([spans], ["spans"])

    return with_arrow_columns(docs, detect_spans, _FIELDS, make_valid_utf8("text"))


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with its kind in brackets. Overlapping spans share one mask."""

    def append_mask(acc: Column, span: Column) -> Column:
        preceding_text = substring(
            text, (acc["end"] + 1).cast("int"), span["start"] - acc["end"]
        )
        fragment = when(
            span["start"] >= acc["end"], concat(preceding_text, span["mask"])
        )
        end = greatest(acc["end"], span["end"])
        return struct(
            concat_ws("", acc["text"], fragment).alias("text"), end.alias("end")
        )

    def append_remainder(acc: Column) -> Column:
        return concat(acc["text"], substr(text, acc["end"] + 1))

    def to_sortable_mask(span: Column) -> Column:
        mask = format_string("[%s]", upper(span["kind"])).alias("mask")
        return struct(span["start"].alias("start"), span["end"].alias("end"), mask)

    initial = struct(lit("").alias("text"), lit(0).cast("long").alias("end"))
    return aggregate(
        sort_array(transform(spans, to_sortable_mask)),
        initial,
        append_mask,
        append_remainder,
    )


def _iter_batches(
    texts: list[str],
    triggers: list[list[int]],
    matches: list[list[Span]],
    max_span_tokens: int,
    batch_size: int,
) -> Iterator[tuple[tuple[int, ...], tuple[TokenSequence, ...], Candidates]]:
    """Yield (text indices, token sequences, candidates) in batches bucketed by sequence length."""
    indexed_sequences = (
        (text_idx, sequence)
        for text_idx, inputs in enumerate(zip(texts, triggers, matches))
        for sequence in extract_token_sequences(*inputs, max_span_tokens)
    )
    while buffer := sorted(
        islice(indexed_sequences, _MAX_BUFFERED_SEQUENCES),
        key=lambda x: len(x[1].tokens),
    ):
        for offset in range(0, len(buffer), batch_size):
            text_indices, batch = zip(*buffer[offset : offset + batch_size])
            candidates = generate_candidates(batch, max_span_tokens)
            if len(candidates.starts):
                yield text_indices, batch, candidates
