"""Exact substring deduplication using seed-and-extend matching.

Each window of ``min_words`` words is anchored at its minimum-hash n-gram of ``anchor_words`` words
(winnowing; Schleimer et al., 2003). The anchor depends only on the window's words, so identical
windows share an anchor. Adjacent windows usually do too, giving about one seed per fourteen words.
Seeds are joined on their anchors, and only those that share an anchor are extended.

A passage may occur in a third of all documents, so seeds are never compared pairwise. All seeds
with the same anchor are extended at once, and those with equal extension hashes match. A false
positive requires collisions in two 64-bit hashes: the anchor's and the extension's.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, struct

from odograph.llm.frames import join_doc_results, deduplicate_by_key, with_arrow_columns
from odograph.llm.words import (
    RollingHash,
    Words,
    counts_to_offsets,
    slice_by_bytes,
    concat_ranges,
    strings_from_buffer,
)
from odograph.primitives.joins import lookup
from odograph.primitives.ranking import filter_duplicate_keys
from odograph.scratch import materialize_with_cleanup, materialize

_SEED_SCHEMA = "doc_id long, start int, length int, anchor long, extension long"
_FIELDS = (
    "text string, n_words long, n_removed long, "
    "repeats array<struct<start: bigint, length: bigint>>"
)


def remove_repeated_substrings(
    docs: DataFrame, min_words: int = 35, anchor_words: int = 10
) -> DataFrame:
    """Remove from ``text`` every sequence of ``min_words`` words that occurs more than once.

    All occurrences are removed, including those within one document, and duplicates are detected
    on the original input. Words are split on ASCII whitespace and compared exactly; the remaining
    text keeps its spacing. Adds ``n_words``, ``n_removed`` and ``repeats``, the maximal repeated
    spans in zero-based word offsets. ``anchor_words`` affects only performance: short anchors
    cause more chance matches, and long ones produce more seeds.

    A null text stays null and has no words. Ids are handled as in `deduplicate_by_key`, and
    existing columns with the same names are replaced.
    """
    if not 1 <= anchor_words <= min_words:
        raise ValueError("anchor_words must lie between 1 and min_words")
    docs = deduplicate_by_key(docs)
    texts = docs.select("doc_id", "text")
    find_seeds = partial(_find_shared_seeds, texts, min_words, anchor_words)
    seeds = materialize_with_cleanup(docs.sparkSession, "seeds", find_seeds)
    matches = (
        seeds.filter("unanimous")
        .select("doc_id", "start", "length")
        .union(_find_partial_matches(texts, seeds.filter("NOT unanimous"), min_words))
        .groupBy("doc_id")
        .agg(collect_list(struct("start", "length")).alias("repeats"))
    )
    return with_arrow_columns(
        join_doc_results(docs, matches), _remove_matches, _FIELDS, "text", "repeats"
    )


def _find_shared_seeds(
    texts: DataFrame, min_words: int, anchor_words: int
) -> DataFrame:
    """Return seeds with a repeated anchor, each extended to cover all the windows it anchors.

    ``unanimous`` is true if all seeds of an anchor have the same extension hash, as in exact
    duplicates.
    """
    generate_seeds = partial(
        _generate_seeds, min_words=min_words, anchor_words=anchor_words
    )
    seeds = materialize(texts.mapInArrow(generate_seeds, _SEED_SCHEMA), "all-seeds")
    all_extensions_match = F.min("extension") == F.max("extension")
    shared_anchors = (
        seeds.groupBy("anchor")
        .agg(count("*").alias("seeds"), all_extensions_match.alias("unanimous"))
        .filter("seeds > 1")
        .drop("seeds")
    )
    return lookup(seeds.drop("extension"), shared_anchors, ["anchor"], "inner")


def _find_partial_matches(
    texts: DataFrame, seeds: DataFrame, min_words: int
) -> DataFrame:
    """Find matching windows of ``min_words`` words among seeds whose full extensions differ."""
    seeds_by_doc = seeds.groupBy("doc_id").agg(
        collect_list(struct("start", "length", "anchor")).alias("seeds")
    )
    extend_seeds = partial(_extend_seeds, min_words=min_words)
    extensions = texts.join(seeds_by_doc, "doc_id").mapInArrow(
        extend_seeds, _SEED_SCHEMA
    )
    matches = filter_duplicate_keys(extensions, ["anchor", "extension"])
    return matches.select("doc_id", "start", "length")


def _sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window of ``window_size``."""
    packed_mins = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        packed_mins = np.minimum(packed_mins[:-step], packed_mins[step:])
        covered = covered + step
    return (packed_mins & 0xFFFFFFFF).view(np.int64)


def _generate_seeds(
    batches: Iterator[pa.RecordBatch], min_words: int, anchor_words: int
) -> Iterator[pa.RecordBatch]:
    for docs in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"])
    ):
        words = Words.of(docs["text"])
        rolling_hash = RollingHash(words.hashes())
        ngram_hashes = rolling_hash(
            np.arange(len(words.starts) - anchor_words + 1), anchor_words
        )
        window_starts = concat_ranges(
            words.bounds[:-1], np.maximum(words.counts - min_words + 1, 0)
        )
        anchor_indices = _sliding_argmin(ngram_hashes, min_words - anchor_words + 1)[
            window_starts
        ]
        run_starts = np.flatnonzero(np.diff(anchor_indices, prepend=-1))
        starts = window_starts[run_starts]
        lengths = np.diff(run_starts, append=len(anchor_indices)) + min_words - 1
        hashes = ngram_hashes[anchor_indices[run_starts]], rolling_hash(starts, lengths)
        yield _build_seed_batch(docs, words, starts, lengths, *hashes)


def _extend_seeds(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    """Expand each seed into one row per window of ``min_words`` words that it anchors."""
    for docs in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"])
    ):
        words = Words.of(docs["text"])
        doc_indices, seed_starts, lengths, anchors = _flatten_struct_lists(
            docs["seeds"]
        )
        window_counts = lengths - min_words + 1
        starts = concat_ranges(words.bounds[doc_indices] + seed_starts, window_counts)
        hashes = np.repeat(anchors, window_counts), RollingHash(words.hashes())(
            starts, min_words
        )
        yield _build_seed_batch(
            docs, words, starts, np.full(len(starts), min_words), *hashes
        )


def _build_seed_batch(
    docs: pa.RecordBatch,
    words: Words,
    starts: np.ndarray,
    lengths: np.ndarray,
    anchors: np.ndarray,
    extensions: np.ndarray,
) -> pa.RecordBatch:
    doc_indices = np.searchsorted(words.bounds, starts, "right") - 1
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].cast(pa.int64()).take(doc_indices),
            "start": (starts - words.bounds[doc_indices]).astype(np.int32),
            "length": lengths.astype(np.int32),
            "anchor": anchors.view(np.int64),
            "extension": extensions.view(np.int64),
        }
    )


def _flatten_struct_lists(lists: pa.ListArray) -> list[np.ndarray]:
    """Flatten lists of structs into parent row indices followed by one array per struct field."""
    columns = [pc.list_parent_indices(lists), *lists.flatten().flatten()]
    return [column.to_numpy() for column in columns]


def _remove_matches(texts: pa.Array, matches: pa.ListArray) -> pa.StructArray:
    """Merge overlapping or adjacent matches into maximal repeats and remove them from the texts."""
    words = Words.of(texts)
    doc_indices, starts, lengths = _flatten_struct_lists(matches)
    # Pad each text by one position so that repeats in adjacent texts are not merged.
    padded_offsets = words.bounds + np.arange(len(words.bounds))
    start_counts = np.bincount(
        padded_offsets[doc_indices] + starts, minlength=padded_offsets[-1]
    )
    end_counts = np.bincount(
        padded_offsets[doc_indices] + starts + lengths, minlength=padded_offsets[-1]
    )
    boundaries = np.flatnonzero(
        np.diff(np.cumsum(start_counts - end_counts) > 0, prepend=False)
    )
    doc_indices = np.searchsorted(padded_offsets, boundaries[::2], "right") - 1
    repeat_starts = boundaries[::2] - doc_indices
    repeat_ends = boundaries[1::2] - doc_indices

    # Drop each repeat with its trailing whitespace, as well as the newlines separating the texts.
    text_ends = words.text_bounds[1:] - 1
    next_word_starts = np.append(words.starts, len(words.data))[repeat_ends]
    gap_starts = np.sort(np.concatenate([words.starts[repeat_starts], text_ends]))
    gap_ends = np.sort(
        np.concatenate(
            [np.minimum(next_word_starts, text_ends[doc_indices]), text_ends + 1]
        )
    )
    retained_starts = np.concatenate([[0], gap_ends[:-1]])
    output_bytes = np.concatenate(
        [words.data[start:end] for start, end in zip(retained_starts, gap_starts)]
    )
    repeat_offsets = counts_to_offsets(np.bincount(doc_indices, minlength=len(texts)))
    output_offsets = counts_to_offsets(gap_starts - retained_starts)[
        repeat_offsets + np.arange(len(texts) + 1)
    ]

    repeats = pa.StructArray.from_arrays(
        [repeat_starts - words.bounds[doc_indices], repeat_ends - repeat_starts],
        ["start", "length"],
    )
    columns = {
        "text": pc.if_else(
            texts.is_valid(), strings_from_buffer(output_bytes, output_offsets), None
        ),
        "n_words": words.counts,
        "n_removed": np.diff(
            counts_to_offsets(repeat_ends - repeat_starts)[repeat_offsets]
        ),
        "repeats": pa.ListArray.from_arrays(repeat_offsets.astype(np.int32), repeats),
    }
    return pa.record_batch(columns).to_struct_array()
