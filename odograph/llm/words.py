"""Vectorised tokenisation of text batches into NumPy arrays, avoiding per-word Python loops."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\v\f\r"

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` values starting at ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - step * offsets[:-1], counts) + np.arange(
        0, step * offsets[-1], step
    )


def slice_by_bytes(*columns: pa.Array, max_bytes: int = 1 << 20) -> Iterator[slice]:
    """Yield row slices of roughly ``max_bytes`` of text, without splitting any text."""
    row_sizes = sum(
        pc.binary_length(texts).fill_null(0).to_numpy() for texts in columns
    )
    chunk_idx = counts_to_offsets(row_sizes)[:-1] // max_bytes
    boundaries = [
        *np.flatnonzero(np.diff(chunk_idx, prepend=-1)).tolist(),
        len(chunk_idx),
    ]
    return (slice(start, stop) for start, stop in zip(boundaries, boundaries[1:]))


@dataclass(frozen=True)
class Words:
    """A tokenised batch of texts, with words indexed across the batch.

    Attributes:
        data: The UTF-8 bytes of the texts, each followed by a line feed.
        text_bounds: Text ``t`` and its line feed are ``data[text_bounds[t]:text_bounds[t + 1]]``.
        starts: The start byte offset of each word.
        ends: The end byte offset of each word (exclusive).
        bounds: Text ``t`` spans word indices ``bounds[t]`` to ``bounds[t + 1]`` (exclusive).
    """

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITE_SPACE) -> "Words":
        """Split on ASCII ``separators``, which must include the line feed. Nulls yield no words."""
        lines = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        text_bounds = counts_to_offsets(pc.binary_length(lines).to_numpy())
        # Pad the buffer so an 8-byte read from any offset in a word stays in bounds.
        raw = lines.buffers()[2].to_pybytes()[: text_bounds[-1]] + b"\n" * 8
        in_word = np.frombuffer(
            raw.translate(bytes(b not in separators for b in range(256))), bool
        )
        starts, ends = (
            np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
        )
        bounds = np.searchsorted(starts, text_bounds)
        return cls(np.frombuffer(raw, np.uint8), text_bounds, starts, ends, bounds)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``max_bytes`` bytes."""
        ends = (
            np.minimum(self.ends, self.starts + max_bytes) if max_bytes else self.ends
        )
        block_counts = (ends - self.starts + 7) >> 3
        block_offsets = concat_ranges(self.starts, block_counts, 8)
        remaining_bytes = (np.repeat(ends, block_counts) - block_offsets).view(
            np.uint64
        )
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        blocks = uint64_view[block_offsets] << (64 - 8 * np.minimum(remaining_bytes, 8))
        prefix_sums = np.cumsum(mix64(blocks + remaining_bytes * np.uint64(_HASH_BASE)))
        return np.diff(prefix_sums[np.cumsum(block_counts) - 1], prepend=np.uint64(0))

    def strings(self, selection: np.ndarray | slice = slice(None)) -> pa.Array:
        """Return the selected words as an Arrow string array."""
        starts = self.starts[selection]
        lengths = self.ends[selection] - self.starts[selection]
        return strings_from_buffer(
            self.data[concat_ranges(starts, lengths)], counts_to_offsets(lengths)
        )


def strings_from_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from UTF-8 ``data`` and byte ``offsets``."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int32))
    return pa.StringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(data)
    )


class RollingHash:
    """Position-independent, constant-time hashing of any window in a sequence of hashes."""

    def __init__(self, hashes: np.ndarray) -> None:
        powers = np.cumprod(np.full(len(hashes), _HASH_BASE, np.uint64))
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(hashes * powers)]
        )
        self._inverse_powers = np.cumprod(
            np.full(len(hashes) + 1, _HASH_BASE_INVERSE, np.uint64)
        )

    def __call__(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        window_sums = self._sums[starts + lengths] - self._sums[starts]
        return mix64(window_sums * self._inverse_powers[starts])
