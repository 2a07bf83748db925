"""Candidate generation and span-level feature extraction for personal data detection."""

import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from typing import NamedTuple
from zlib import crc32

import numpy as np

from odograph.llm.personal_patterns import PATTERN_KINDS, Span
from odograph.llm.semi_markov import Candidates
from odograph.llm.words import RollingHash, counts_to_offsets, mix64, concat_ranges

FEATURE_COUNT = 1 << 17

# Every entity contains a trigger: a digit, an at sign, or a capitalised word or title followed by
# another capitalised word.
_TRIGGER = re.compile(
    r"[0-9@\[(A-ZÀ-Þ](?:(?<=[0-9@])[0-9]*|(?<=[\[(])at[\])]"
    r"|(?<=[A-ZÀ-Þ])(?:[a-zß-ÿ]+|(?<=[MD])(?:r|rs|s)\.) (?=[A-ZÀ-Þ][a-zß-ÿ.]))"
)
_TOKEN = re.compile(r"[^\W_]+|\S")
# Number of context tokens that features use on each side of a segment.
_NEIGHBOURS = 2
_TOKENS_PER_SEQUENCE = 96
_PUNCTUATION = "@.,-:/([+"


class TokenSequence(NamedTuple):
    """Consecutive tokens from one text, labelled as a single sequence.

    Attributes:
        tokens: One row per token, with the fields of `_Token`.
        own: Token indices at which this sequence's entities may start. The remaining tokens
            overlap adjacent sequences.
    """

    tokens: np.ndarray
    own: range

    def span(self, start: int, length: int) -> tuple[int, int]:
        """Convert a token range to start and end offsets in code points."""
        return int(self.tokens[start, 0]), int(self.tokens[start + length - 1, 1])


class _Token(NamedTuple):
    """Token attributes. ``gap`` encodes preceding whitespace: 0 none, 1 inline, 2 line break."""

    start: int
    end: int
    gap: int
    word: int
    shape: int
    outline: int
    digits: int
    mark: int
    signs: int
    match_end: int
    match_kind: int


def signs_in(text: str) -> list[int]:
    """Return the offsets of triggers, which indicate possible personal data nearby."""
    return [match.start() for match in _TRIGGER.finditer(text)]


def extract_token_sequences(
    text: str, triggers: list[int], matches: list[Span], max_span_tokens: int
) -> Iterator[TokenSequence]:
    """Yield the token sequences surrounding ``triggers``.

    Long regions are split into sequences with enough overlap to fit any entity.
    """
    matches_by_start = {
        start: (end, PATTERN_KINDS.index(kind) + 1) for kind, start, end in matches
    }
    for start, end in _find_context_regions(
        text, triggers, max_span_tokens + _NEIGHBOURS
    ):
        tokens = np.array(
            list(_iter_tokens(text, start, end, triggers, matches_by_start)), np.int64
        )
        for offset in range(0, len(tokens), _TOKENS_PER_SEQUENCE):
            overlap = min(offset, 2 * max_span_tokens)
            valid_starts = range(overlap, overlap + _TOKENS_PER_SEQUENCE)
            yield TokenSequence(
                tokens[
                    offset - overlap : offset + len(valid_starts) + 2 * max_span_tokens
                ],
                valid_starts,
            )


def _find_context_regions(
    text: str, triggers: list[int], context_tokens: int
) -> list[list[int]]:
    """Return merged ranges covering each trigger token and ``context_tokens`` on either side."""
    if not triggers:
        return []
    # Token boundaries are the same in reversed text, so one regex can scan in both directions.
    context_regex = re.compile(
        rf"(?:\s*(?:{_TOKEN.pattern})){{1,{context_tokens + 1}}}"
    )
    reversed_text = text[::-1]
    regions: list[list[int]] = []
    token_end = 0
    for trigger in triggers:
        if trigger < token_end:
            continue
        token_end = _TOKEN.match(text, trigger).end()
        start = (
            len(text)
            - context_regex.match(reversed_text, len(text) - 1 - trigger).end()
        )
        if not regions or start > regions[-1][1]:
            regions.append([start, 0])
        regions[-1][1] = context_regex.match(text, trigger).end()
    return regions


def _iter_tokens(
    text: str,
    region_start: int,
    region_end: int,
    triggers: list[int],
    matches_by_start: dict,
) -> Iterator[_Token]:
    previous_end = region_start
    for match in _TOKEN.finditer(text, region_start, region_end):
        word, (start, end) = match[0], match.span()
        gap = (
            2
            if start == region_start or "\n" in text[previous_end:start]
            else int(start > previous_end)
        )
        char_class, subtype = _word_shape(word)
        yield _Token(
            start,
            end,
            gap,
            crc32((char_class if char_class in "9x" else word.lower()).encode()),
            crc32((char_class + subtype).encode()),
            ord(char_class),
            sum(map(str.isdigit, word)) if char_class in "9x" else 0,
            _PUNCTUATION.find(char_class) + 1,
            bisect_right(triggers, end - 1) - bisect_right(triggers, start - 1),
            *matches_by_start.get(start, (0, 0)),
        )
        previous_end = end


def _word_shape(word: str) -> tuple[str, str]:
    """Return a word's character class and subtype (letter case or length bucket).

    The class is "9" for digits, "a" for letters, "x" for both, or the punctuation character itself.
    """
    if word.isdigit():
        return "9", str(min(len(word), 20))
    if word.isalpha():
        return "a", (
            "lower" if word.islower() else "upper" if word.isupper() else "title"
        )
    return ("x", str(min(len(word) // 5, 5))) if word.isalnum() else (word[0], "")


def generate_candidates(
    batch: Sequence[TokenSequence], max_span_tokens: int
) -> Candidates:
    """Generate candidate segments of up to ``max_span_tokens`` tokens, with their features.

    A candidate lies on a single line, contains a trigger and ends with an alphanumeric token.
    """
    seq_lengths = np.array([len(sequence.tokens) for sequence in batch])
    # Pad each sequence with two zero rows on either side so that every segment has context tokens.
    padding = np.zeros((2, len(_Token._fields)), np.int64)
    rows = np.concatenate(
        [part for sequence in batch for part in (padding, sequence.tokens)] + [padding]
    )
    tokens = _Token(*rows.T.copy())
    seq_offsets = counts_to_offsets(seq_lengths + 2)[:-1] + 2

    positions = concat_ranges(seq_offsets, seq_lengths)
    seq_indices = np.repeat(np.arange(len(batch)), seq_lengths)
    span_counts = np.minimum(
        (seq_offsets + seq_lengths)[seq_indices] - positions, max_span_tokens
    )
    first = positions.repeat(span_counts)
    last = concat_ranges(positions, span_counts)
    seq_indices = seq_indices.repeat(span_counts)
    is_word = np.isin(tokens.outline, list(b"9ax"))
    is_candidate = (
        (is_word | np.isin(tokens.outline, list(b"+(")))[first]
        & is_word[last]
        & (_range_sum(tokens.signs, first, last) > 0)
        & (_range_sum(tokens.gap == 2, first + 1, last) == 0)
    )
    first = first[is_candidate]
    last = last[is_candidate]
    seq_indices = seq_indices[is_candidate]
    features = _extract_features(tokens, first, last)
    return Candidates(
        seq_indices, first - seq_offsets[seq_indices], last - first + 1, features
    )


def _range_sum(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    prefix_sums = counts_to_offsets(values)
    return prefix_sums[last + 1] - prefix_sums[first]


def _extract_features(
    tokens: _Token, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    def hash_segments(values: np.ndarray) -> np.ndarray:
        """Hash each segment's token values together with the gaps between its tokens."""
        token_hashes = mix64((3 * values + tokens.gap).view(np.uint64))
        return (
            RollingHash(token_hashes)(first + 1, last - first).view(np.int64)
            + values[first]
        )

    shape_hashes = hash_segments(tokens.shape)
    class_hashes = hash_segments(tokens.outline)
    digit_counts = _range_sum(tokens.digits, first, last)
    space_counts = _range_sum(tokens.gap, first + 1, last)
    char_counts = tokens.end[last] - tokens.start[first]
    punctuation_mask = sum(
        (_range_sum(tokens.mark == n + 1, first, last) > 0) << n
        for n in range(len(_PUNCTUATION))
    )
    word = tokens.word
    shape = tokens.shape
    char_class = tokens.outline
    gap = tokens.gap
    templates = [
        [
            np.where(
                tokens.match_end[first] == tokens.end[last], tokens.match_kind[first], 0
            )
        ],
        [shape_hashes],
        [class_hashes],
        [punctuation_mask, space_counts],
        [np.minimum(digit_counts, 24), 4 * digit_counts // char_counts],
        [np.minimum(char_counts // 4, 16), space_counts],
        [last - first, word[first] == word[last]],
        [word[first]],
        [word[last]],
        [word[first], shape_hashes],
        [word[first - 1]],
        [word[first - 1], shape_hashes],
        [word[first - 2], char_class[first - 1]],
        [word[last + 1]],
        [shape[first - 1], gap[first], shape[first]],
        [shape[last], gap[last + 1], shape[last + 1]],
        [char_class[first - 2], gap[first - 1], char_class[first - 1], gap[first]],
        [gap[last + 1], char_class[last + 1], gap[last + 2], char_class[last + 2]],
    ]
    features = np.empty((len(first), len(templates)), np.int32)
    for template_idx, components in enumerate(templates):
        feature_hash = mix64(np.array([template_idx + 1], np.uint64))
        for component in components:
            feature_hash = mix64(feature_hash + component.astype(np.uint64))
        features[:, template_idx] = feature_hash & (FEATURE_COUNT - 1)
    return features
