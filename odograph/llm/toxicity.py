"""Toxicity classification with multiple-instance learning: sentence scores from document labels.

A sentence is toxic with probability sigmoid(bias + sum of its cue weights), or 0 if it has no
cues. A cue is a selected word or word-prefix feature. A document is toxic if any sentence is,
with a small leak probability for causes the model does not capture. This noisy-OR pooling lets a
single toxic sentence flag a long document, whereas mean pooling would dilute it.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    expr,
    length,
    make_valid_utf8,
    xxhash64,
)

from odograph.llm.frames import bounded_sample, with_arrow_columns
from odograph.llm.words import Words, counts_to_offsets, slice_by_bytes
from odograph.primitives.joins import union_by_name
from odograph.scratch import materialize, temporary_scratch

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_OTHER_PUNCTUATION = r"[^\pL\pN\pM\x00-\x7F]"
_ENDS_SENTENCE = np.isin(np.arange(256), list(b".!?\n"))
_STEM_BYTES = (4, 5, 6, 7)
_FIELDS = (
    "score double, predicted int, "
    "offending_sentences array<struct<start: bigint, end: bigint, score: double>>"
)
_MODEL_SCHEMA = "cues binary, weights binary, bias double, leak double"


@dataclass(frozen=True)
class ToxicityModel:
    """Model parameters: cue hashes, cue weights, the sentence bias and the leak logit."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float
    leak: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 8_000,
    max_characters: int = 16_000_000,
    max_cues: int = 20_000,
) -> ToxicityModel:
    """Train on ``docs.text`` and ``labels.toxic`` (0 or 1), joined on ``doc_id``.

    Each class is sampled to at most ``max_documents`` distinct, untruncated texts and
    ``max_characters`` in total, then reweighted to its true proportion. Training runs in a single
    task and only the model parameters are collected. Rows with a null id, text or label are
    ignored. If either class has no examples, the model predicts non-toxic for every document.
    """
    spark = docs.sparkSession
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).filter(
        "toxic IN (0, 1)"
    )
    with temporary_scratch(spark):
        valid_labels = materialize(
            valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi"), "labels"
        )
        class_counts = valid_labels.select(
            count_if(expr("toxic = 0")), count_if(expr("toxic = 1"))
        )
        clean, toxic = (
            valid_labels.filter(col("toxic") == label)
            .sort(xxhash64("doc_id"))
            .limit(max_documents)
            for label in (0, 1)
        )
        candidates = docs.select("doc_id", "text").join(
            broadcast(clean.union(toxic)), "doc_id"
        )
        candidates = materialize(
            candidates.select("toxic", make_valid_utf8("text").alias("text")), "drawn"
        )
        sample = union_by_name(
            bounded_sample(class_docs, max_documents, length("text"), max_characters)
            for class_docs in (
                candidates.filter("toxic = 0"),
                candidates.filter("toxic = 1"),
            )
        )
        fit = partial(
            _fit_sample,
            class_sizes=np.array(class_counts.first(), float),
            max_cues=max_cues,
        )
        model_rows = sample.repartition(1).mapInArrow(fit, _MODEL_SCHEMA).collect()
    cues, weights, bias, leak = model_rows[0] if model_rows else (b"", b"", 0.0, -5.0)
    return ToxicityModel(
        np.frombuffer(cues, np.uint64), np.frombuffer(weights), bias, leak
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add a toxicity ``score`` for ``text``, and ``predicted`` (1 if ``score >= threshold``).

    ``offending_sentences`` holds the spans (code points, end exclusive) of sentences that reach
    the threshold individually. If none does in a toxic text, its top-scoring sentences are used.
    Rows are scored independently and without truncation, so duplicates and null ids are preserved.
    Null and empty texts get the leak probability. Existing columns with the same names are
    overwritten. No shuffle is required.
    """

    def score_batch(texts: pa.Array) -> pa.StructArray:
        return _score_documents(_Sentences(texts), model, threshold)

    return with_arrow_columns(docs, score_batch, _FIELDS, make_valid_utf8("text"))


class _Sentences:
    """Sentences of a batch of texts, indexed across the batch. A sentence may have no words."""

    def __init__(self, texts: pa.Array) -> None:
        # Both steps map one code point to one, so code point offsets match the original text.
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), _OTHER_PUNCTUATION, " "
        )
        self.words = Words.of(normalized, _SEPARATORS)
        data = self.words.data[: self.words.text_bounds[-1]]
        self.ends = np.flatnonzero(_ENDS_SENTENCE.take(data))
        self.word_bounds = np.concatenate(
            [[0], np.searchsorted(self.words.starts, self.ends)]
        )
        self.owners = np.searchsorted(self.words.text_bounds, self.ends, "right") - 1

    def features(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's sentence index and a row of hashes for the word and its prefixes."""
        prefix_hashes = [
            self.words.hashes(size) + np.uint64(size) for size in _STEM_BYTES
        ]
        sentence_idx = np.repeat(np.arange(len(self.ends)), np.diff(self.word_bounds))
        return sentence_idx, np.column_stack([self.words.hashes(), *prefix_hashes])

    def find(self, cues: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (sentence index, cue index) matches as two parallel arrays."""
        sentence_idx, hashes = self.features()
        cue_idx = (
            pc.index_in(pa.array(hashes.ravel()), pa.array(cues))
            .fill_null(-1)
            .to_numpy()
        )
        matches = np.flatnonzero(cue_idx >= 0)
        pairs = np.unique(
            sentence_idx[matches // hashes.shape[1]] << 32 | cue_idx[matches]
        )
        return pairs >> 32, pairs & 0xFFFFFFFF

    def locate(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end code point offsets spanning each given sentence's words."""
        continuation_offsets = np.flatnonzero(self.words.data >> 6 == 2)
        text_starts, starts, ends = (
            byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
            for byte_offsets in (
                self.words.text_bounds[self.owners[indices]],
                self.words.starts[self.word_bounds[indices]],
                self.words.ends[self.word_bounds[indices + 1] - 1],
            )
        )
        return starts - text_starts, ends - text_starts


def _hazard(logits: np.ndarray | float) -> np.ndarray:
    """Return -log(1 - sigmoid(logits)), i.e. softplus. Hazards are additive under noisy-OR."""
    return np.logaddexp(0, logits)


def _probability(hazards: np.ndarray) -> np.ndarray:
    return -np.expm1(-hazards)


def _score_documents(
    sentences: _Sentences, model: ToxicityModel, threshold: float
) -> pa.StructArray:
    num_docs = len(sentences.words.counts)
    doc_idx = sentences.owners
    sentence_idx, cue_idx = sentences.find(model.cues)
    weight_sums = np.bincount(sentence_idx, model.weights[cue_idx], len(doc_idx))
    hazards = np.where(weight_sums > 0, _hazard(model.bias + weight_sums), 0)
    doc_scores = _probability(
        _hazard(model.leak) + np.bincount(doc_idx, hazards, num_docs)
    )
    is_toxic = doc_scores >= threshold
    sentence_scores = _probability(hazards)
    max_scores = np.zeros(num_docs)
    np.maximum.at(max_scores, doc_idx, sentence_scores)
    flagged_idx = np.flatnonzero(
        is_toxic[doc_idx]
        & (weight_sums > 0)
        & (sentence_scores >= np.minimum(max_scores[doc_idx], threshold))
    )
    spans = pa.StructArray.from_arrays(
        [*sentences.locate(flagged_idx), sentence_scores[flagged_idx]],
        ["start", "end", "score"],
    )
    offsets = counts_to_offsets(
        np.bincount(doc_idx[flagged_idx], minlength=num_docs)
    ).astype(np.int32)
    return pa.StructArray.from_arrays(
        [
            doc_scores,
            is_toxic.astype(np.int32),
            pa.ListArray.from_arrays(offsets, spans),
        ],
        ["score", "predicted", "offending_sentences"],
    )


def _fit_sample(
    batches: Iterator[pa.RecordBatch], class_sizes: np.ndarray, max_cues: int
) -> Iterator[pa.RecordBatch]:
    """Fit a model on the sample and yield it as one row. Yield nothing if a class is missing."""
    texts = _texts_by_class(list(batches))
    if texts and all(map(len, texts)):
        model = _fit_weights(texts, class_sizes, _select_cues(*texts, max_cues))
        serialized_arrays = {
            "cues": model.cues.tobytes(),
            "weights": model.weights.tobytes(),
        }
        yield pa.RecordBatch.from_pylist([vars(model) | serialized_arrays])


def _texts_by_class(batches: list[pa.RecordBatch]) -> list[pa.Array]:
    """Split texts into clean and toxic, sorted so that a retried task fits the same model."""
    if not batches:
        return []
    table = pa.Table.from_batches(batches).sort_by("lot")
    return [
        table.filter(pc.equal(table["toxic"], label))["text"].combine_chunks()
        for label in (0, 1)
    ]


def _distinct_features(texts: pa.Array) -> np.ndarray:
    """Return the feature hashes of all texts, deduplicated within each text."""
    sentences = _Sentences(texts)
    _, hashes = sentences.features()
    dedup_keys = hashes + (sentences.words.owners.astype(np.uint64)[:, None] << 32)
    return hashes.ravel()[np.unique(dedup_keys, return_index=True)[1]]


def _recurring_features(
    texts: pa.Array, min_doc_freq: int = 3
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return frequent features, their document frequencies, and the total before filtering."""
    chunks = [
        _distinct_features(texts[row_slice]) for row_slice in slice_by_bytes(texts)
    ]
    frequent = []
    # Count one of 16 hash shards at a time to avoid a second copy of all the hashes.
    for shard in range(16):
        shard_hashes = np.concatenate([chunk[chunk >> 60 == shard] for chunk in chunks])
        features, counts = np.unique(shard_hashes, return_counts=True)
        frequent.append(
            (features[counts >= min_doc_freq], counts[counts >= min_doc_freq])
        )
    return *map(np.concatenate, zip(*frequent)), sum(map(len, chunks))


def _select_cues(
    clean_texts: pa.Array, toxic_texts: pa.Array, max_cues: int
) -> np.ndarray:
    """Select the features overrepresented in toxic texts, by lift and z-score."""
    features, toxic_counts, toxic_total = _recurring_features(toxic_texts)
    clean_counts = np.zeros(len(features))
    clean_total = 0
    for row_slice in slice_by_bytes(clean_texts):
        hashes = np.sort(_distinct_features(clean_texts[row_slice]))
        clean_counts += np.searchsorted(hashes, features, "right") - np.searchsorted(
            hashes, features
        )
        clean_total += len(hashes)
    base_rate = (toxic_total + 1) / (toxic_total + clean_total + 2)
    lift = toxic_counts / (clean_counts + 0.5) * (1 - base_rate) / base_rate
    doc_freqs = toxic_counts + clean_counts
    z_scores = (toxic_counts - doc_freqs * base_rate) / np.sqrt(
        doc_freqs * base_rate * (1 - base_rate)
    )
    candidate_idx = np.flatnonzero((lift >= 4) & (z_scores >= 2.5))
    return features[
        candidate_idx[np.argsort(-z_scores[candidate_idx], kind="stable")[:max_cues]]
    ]


def _build_cue_table(texts: list[pa.Array], cues: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the sparse sentence-cue matrix as COO indices, plus each row's document index."""
    entries, doc_offset, row_offset = [], 0, 0
    for chunk in (
        column[row_slice] for column in texts for row_slice in slice_by_bytes(column)
    ):
        sentences = _Sentences(chunk)
        sentence_idx, cue_idx = sentences.find(cues)
        unique_idx, row_idx = np.unique(sentence_idx, return_inverse=True)
        entries.append(
            (row_idx + row_offset, cue_idx, sentences.owners[unique_idx] + doc_offset)
        )
        doc_offset = doc_offset + len(chunk)
        row_offset = row_offset + len(unique_idx)
    return tuple(np.concatenate(column) for column in zip(*entries))


def _fit_weights(
    texts: list[pa.Array],
    class_sizes: np.ndarray,
    cues: np.ndarray,
    l1_penalty: float = 0.1,
    l2_penalty: float = 0.2,
    dropout: float = 0.4,
    num_steps: int = 200,
) -> ToxicityModel:
    """Maximise the noisy-OR likelihood of the clean and toxic ``texts`` using Adam.

    Weights are constrained to be non-negative, so benign words cannot offset toxic ones, and are
    regularised by ``l1_penalty`` and ``l2_penalty``. Each step masks a ``dropout`` fraction of the
    sentences in toxic texts; otherwise a cue that always co-occurs with others would get no weight.
    """
    row_idx, cue_idx, doc_idx = _build_cue_table(texts, cues)
    sample_sizes = np.array([len(column) for column in texts])
    is_toxic = np.repeat([False, True], sample_sizes)
    sample_weights = np.repeat(class_sizes / sample_sizes, sample_sizes)
    sample_weights /= sample_weights.min()
    parameters = np.concatenate([[-4.0, -4.0], np.ones(len(cues))])
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    rng = np.random.default_rng(0)
    for step in range(1, num_steps + 1):
        (bias, leak), weights = parameters[:2], parameters[2:]
        hazards = _hazard(bias + np.bincount(row_idx, weights[cue_idx], len(doc_idx)))
        hazards *= ~is_toxic[doc_idx] | (rng.random(len(doc_idx)) >= dropout)
        doc_hazards = _hazard(leak) + np.bincount(doc_idx, hazards, len(is_toxic))
        doc_grad = sample_weights * np.where(
            is_toxic, 1 - 1 / _probability(doc_hazards), 1
        )
        sentence_grad = doc_grad[doc_idx] * _probability(hazards)
        cue_grad = (
            np.bincount(cue_idx, sentence_grad[row_idx], len(cues))
            + l1_penalty
            + l2_penalty * weights
        )
        leak_grad = doc_grad.sum() * _probability(_hazard(leak))
        gradient = np.concatenate([[sentence_grad.sum(), leak_grad], cue_grad])
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-8)
        )
        parameters -= 0.3 * (1 - step / num_steps) * direction
        # Clip the bias and leak so that sentences and documents without cues keep low scores.
        parameters[:2] = np.clip(parameters[:2], -12, [-6, -1])
        parameters[2:] = np.maximum(parameters[2:], 0)
    is_nonzero = parameters[2:] > 0
    return ToxicityModel(
        cues[is_nonzero], parameters[2:][is_nonzero], *parameters[:2].tolist()
    )
