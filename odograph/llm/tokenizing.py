"""Tokenize documents and split the token ids into chunks that fit a training context window."""

import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer

from odograph.llm.frames import deduplicate_by_key
from odograph.llm.words import Words, counts_to_offsets, slice_by_bytes, concat_ranges

_CHUNK_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_SPACING_PROBE = " One  word,\tit's 12\n\nor\r\nmore. \v\fEnd "
_MAX_REMEMBERED_IDS = 12_000_000
_ENCODE_BATCH_SIZE = 2_000


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, chunk_size: int, eos_id: int
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and split into chunks of up to ``chunk_size`` ids.

    Each chunk has ``doc_id``, ``start`` (its token offset in the document), ``length``,
    ``doc_tokens`` and ``ids``, packed as little-endian unsigned 32-bit integers. Null and empty
    texts produce only ``eos_id``. Document ids are handled as in `deduplicate_by_key`, and other
    columns are ignored. The tokenizer file, in the ``tokenizers`` library's format, is read on the
    driver and broadcast to the executors.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    # Workers reuse broadcast values across tasks, so the encoder's word cache is reused too.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = _Encoder(
                broadcast_state.value["definition"]
            )
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], max_bytes=2 << 20):
                ids, offsets = broadcast_state.value["encoder"].encode(
                    batch["text"][row_slice]
                )
                ids_with_eos = np.insert(ids, offsets[1:], eos_id)
                yield _build_chunk_batch(
                    batch["doc_id"][row_slice],
                    ids_with_eos,
                    np.diff(offsets) + 1,
                    chunk_size,
                )

    texts = deduplicate_by_key(docs).select(
        col("doc_id").cast("long"), make_valid_utf8("text")
    )
    return texts.toDF("doc_id", "text").mapInArrow(tokenize, _CHUNK_SCHEMA)


def _build_chunk_batch(
    doc_ids: pa.Array, ids: np.ndarray, token_counts: np.ndarray, chunk_size: int
) -> pa.RecordBatch:
    chunk_counts = -(-token_counts // chunk_size)
    doc_indices = np.repeat(np.arange(len(token_counts)), chunk_counts)
    starts = concat_ranges(np.zeros_like(chunk_counts), chunk_counts, chunk_size)
    lengths = np.minimum(token_counts[doc_indices] - starts, chunk_size)
    buffers = [
        None,
        pa.py_buffer(counts_to_offsets(4 * lengths).astype(np.int32)),
        pa.py_buffer(ids),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": token_counts[doc_indices],
            "ids": pa.Array.from_buffers(pa.binary(), len(doc_indices), buffers),
        }
    )


class _Encoder:
    """Text encoder that caches token ids per word when the tokenizer discards whitespace."""

    def __init__(self, definition: str) -> None:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        full_text_ids, _ = self._encode_each([_SPACING_PROBE])
        per_word_ids, _ = self._encode_each(_SPACING_PROBE.split())
        self._drops_spacing = np.array_equal(full_text_ids, per_word_ids)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets that delimit each text."""
        if not self._drops_spacing:
            return self._encode_each(texts.fill_null("").to_pylist())
        if len(self._ids) + len(self._hashes) > _MAX_REMEMBERED_IDS:
            self._forget()
        words = Words.of(texts)
        entries = self._entries_of(words)
        starts = self._bounds[entries]
        counts = self._bounds[entries + 1] - self._bounds[entries]
        return (
            self._ids[concat_ranges(starts, counts)],
            counts_to_offsets(counts)[words.bounds],
        )

    def _forget(self) -> None:
        self._hashes, self._entries = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self._ids, self._bounds = np.zeros(0, "<u4"), np.zeros(1, np.int64)

    def _entries_of(self, words: Words) -> np.ndarray:
        """Return each word's cache entry index, encoding and caching any missing words."""
        dict_encoded = pa.array(words.hashes()).dictionary_encode()
        order = np.argsort(dict_encoded.dictionary.to_numpy())
        hashes = dict_encoded.dictionary.to_numpy()[order]
        codes = dict_encoded.indices.to_numpy()
        positions = np.searchsorted(self._hashes, hashes)
        is_miss = positions == np.searchsorted(self._hashes, hashes, "right")
        entries = np.empty(len(order), np.int32)
        word_indices = np.empty(len(order), np.int64)
        entries[order[~is_miss]] = self._entries[positions[~is_miss]]
        entries[order[is_miss]] = len(self._hashes) + np.arange(is_miss.sum())
        word_indices[codes] = np.arange(len(codes))
        ids, offsets = self._encode_each(
            words.strings(word_indices[order[is_miss]]).to_pylist()
        )
        self._hashes = np.insert(self._hashes, positions[is_miss], hashes[is_miss])
        self._entries = np.insert(
            self._entries, positions[is_miss], entries[order[is_miss]]
        )
        self._bounds = np.concatenate([self._bounds, offsets[1:] + len(self._ids)])
        self._ids = np.concatenate([self._ids, ids])
        return entries[codes]

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = []
        for offset in range(0, len(texts), _ENCODE_BATCH_SIZE):
            batch = texts[offset : offset + _ENCODE_BATCH_SIZE]
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids += [encoding.ids for encoding in encodings]
        return np.fromiter(chain.from_iterable(ids), "<u4"), counts_to_offsets(
            list(map(len, ids))
        )
