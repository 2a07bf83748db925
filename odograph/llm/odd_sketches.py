"""MinHash bands and odd sketches for word shingle sets.

An odd sketch (Mitzenmacher et al., 2014) flips one bit for each MinHash sample. Shared samples
cancel when two sketches are XORed, so the Hamming distance estimates how many samples differ. For
similar sets, a 128-byte sketch of 512 samples is nearly as accurate as the full MinHash signature.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from odograph.llm.words import (
    RollingHash,
    Words,
    counts_to_offsets,
    mix64,
    concat_ranges,
)

SKETCH_FIELDS = "n_words long, n_shingles long, digest array<long>, bands array<long>, sketch array<long>"


@dataclass(frozen=True)
class Similarity:
    """Similarity threshold, LSH and sketch settings for near-duplicate detection.

    With the defaults, a pair exactly at the threshold shares no band once in two million times, and
    fails the sketch filter about as rarely. False negatives are far rarer for more similar pairs.

    Attributes:
        shingle_words: Number of words per shingle. A shorter text is a single shingle.
        min_percent: Minimum Jaccard similarity of the shingle sets, as a percentage.
        samples: Number of MinHash samples per text.
        bands: Number of LSH bands, taken from the leading samples.
        band_rows: Number of samples per band.
        sketch_bits: Size of the odd sketch in bits, a multiple of 64.
        tolerance: Number of standard deviations by which a sketch may underestimate similarity.
    """

    shingle_words: int = 5
    min_percent: int = 80
    samples: int = 512
    bands: int = 48
    band_rows: int = 6
    sketch_bits: int = 1024
    tolerance: float = 5.0

    def __post_init__(self) -> None:
        if self.bands * self.band_rows > self.samples or self.sketch_bits % 64:
            raise ValueError(
                "the bands must fit the samples, and a sketch whole 64-bit words"
            )

    def odd_bits(self, deviations: float = 0.0) -> float:
        """Return the mean Hamming distance at the threshold plus ``deviations`` standard deviations."""
        bits = self.sketch_bits
        threshold = self.min_percent / 100
        flips = 2 * self.samples * (1 - threshold)
        slope = math.exp(-2 * flips / bits)
        collision_var = bits / 4 * (1 - slope**2) - flips * slope**2
        sampling_var = 2 * flips * threshold * slope**2
        return bits / 2 * (1 - slope) + deviations * math.sqrt(
            collision_var + sampling_var
        )

    def estimate(self, hamming_distance: int) -> float:
        """Estimate the Jaccard similarity of two sets from their sketches' Hamming distance."""
        parity_bias = max(1 - 2 * hamming_distance / self.sketch_bits, 1e-300)
        return max(
            0.0, 1 + self.sketch_bits / (4 * self.samples) * math.log(parity_bias)
        )

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Compute `SKETCH_FIELDS` for each text. Equal shingle sets share a 128-bit ``digest``."""
        words = Words.of(pc.ascii_lower(texts))
        text_indices, starts, lengths = self._shingles(words)
        hashes = RollingHash(words.hashes())(starts, lengths)
        hashes_by_text = np.split(
            hashes, np.searchsorted(text_indices, np.arange(1, len(texts)))
        )
        hashes = np.concatenate(
            [np.sort(text_hashes) for text_hashes in hashes_by_text]
        )
        is_new = np.diff(text_indices, prepend=-1) > 0
        is_new[1:] |= hashes[1:] != hashes[:-1]
        hashes = hashes[is_new]
        sizes = np.bincount(text_indices[is_new], minlength=len(texts))

        non_empty = sizes > 0
        offsets = counts_to_offsets(sizes[sizes > 0])[:-1]
        digests = np.zeros((len(texts), 2), np.uint64)
        digests[non_empty] = np.add.reduceat(
            np.stack([hashes, mix64(hashes)]), offsets, axis=1
        ).T
        minhashes = np.zeros((len(texts), self.samples), np.uint64)
        minhashes[non_empty] = self._minima((hashes >> 32).astype(np.uint32), offsets)
        samples = mix64(minhashes << 32 | np.arange(self.samples, dtype=np.uint64))

        banded = samples[:, : self.bands * self.band_rows].reshape(
            len(texts), self.bands, -1
        )
        bit_indices = (samples % self.sketch_bits).view(np.int64)
        bit_indices += np.arange(len(texts))[:, None] * self.sketch_bits
        parities = (
            np.bincount(bit_indices.ravel(), minlength=len(texts) * self.sketch_bits)
            & 1
        )
        columns = {
            "n_words": words.counts,
            "n_shingles": sizes,
            "digest": _to_list_array(digests),
            "bands": _to_list_array(banded.sum(axis=2)),
            "sketch": _to_list_array(
                np.packbits(parities.astype(bool)).reshape(len(texts), -1)
            ),
        }
        return pa.record_batch(columns).to_struct_array()

    def exact_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's shingle set, dictionary-encoded as small collision-free integers."""
        words = Words.of(pc.ascii_lower(texts))
        text_indices, starts, lengths = self._shingles(words)
        word_ids = np.append(
            words.strings().dictionary_encode().indices.to_numpy() + 1, 0
        )
        codes = np.zeros(len(starts), np.int64)
        for i in range(self.shingle_words):
            codes = codes << 32 | word_ids[np.where(i < lengths, starts + i, -1)]
            codes = (
                pa.array(codes).dictionary_encode().indices.to_numpy().astype(np.int64)
            )
        unique_pairs = pa.array(text_indices << 32 | codes).unique().to_numpy()
        split_indices = np.searchsorted(unique_pairs >> 32, np.arange(1, len(texts)))
        return np.split(unique_pairs & 0xFFFFFFFF, split_indices)

    def _shingles(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, first word index and word count of every shingle."""
        sizes = np.minimum(words.counts, self.shingle_words)
        counts = np.where(sizes > 0, words.counts - sizes + 1, 0)
        text_indices = np.repeat(np.arange(len(counts)), counts)
        return (
            text_indices,
            concat_ranges(words.bounds[:-1], counts),
            sizes[text_indices],
        )

    def _minima(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each set's MinHash signature. Each permutation multiplies by an odd factor."""
        factors = (
            mix64(np.arange(1, self.samples + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        minhashes = np.empty((self.samples, len(offsets)), np.uint32)
        permuted = np.empty_like(hashes)
        for factor, row in zip(factors, minhashes):
            np.minimum.reduceat(
                np.multiply(hashes, factor, out=permuted), offsets, out=row
            )
        return minhashes.T


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Reinterpret the bytes of each row of ``matrix`` as a list of 64-bit integers."""
    values = np.ascontiguousarray(matrix).view(np.int64)
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(offsets, values.ravel())
