"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) over batches of sequences.

A segmentation splits a sequence into labelled segments. Its score is the sum of each segment's
span-level feature weights for its label, plus the transition weights between labels. Label 0 is
the outside (non-entity) label and always covers one token. Entity labels apply to candidate
segments of bounded length, so dynamic programming is linear in the number of tokens.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np

_LOG_ZERO = -1e6


@dataclass(frozen=True)
class Candidates:
    """Candidate entity segments for a batch of sequences.

    Attributes:
        sequences: Sequence index of each segment.
        starts: Index of each segment's first token within its sequence.
        lengths: Length of each segment in tokens.
        features: One row of feature indices per segment.
    """

    sequences: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    features: np.ndarray

    @property
    def cells(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Indices of the segments in an array with axes (start token, length, sequence)."""
        return self.starts, self.lengths - 1, self.sequences


@dataclass(frozen=True)
class SemiMarkovModel:
    """A semi-Markov CRF with feature weights per entity label and label transition weights."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        batches: Sequence[tuple[Candidates, np.ndarray]],
        num_features: int,
        num_entity_labels: int,
        epochs: int,
        learning_rate: float = 0.4,
    ) -> "SemiMarkovModel":
        """Maximise the conditional likelihood with AdaGrad, given each candidate's true label."""
        num_labels = num_entity_labels + 1
        model = cls(
            np.zeros((num_features, num_entity_labels), np.float32),
            np.zeros((num_labels, num_labels)),
        )
        weight_grad_sq = np.full_like(model.weights, 0.1)
        transition_grad_sq = np.full((num_labels, num_labels), 0.1)
        for candidates, true_labels in list(batches) * epochs:
            residuals, expected_transitions = model.marginals(candidates)
            entity_indices = np.flatnonzero(true_labels)
            residuals[entity_indices, true_labels[entity_indices] - 1] -= 1
            transition_grad = expected_transitions - _count_transitions(
                candidates, true_labels, num_labels
            )
            error_indices = np.flatnonzero(np.abs(residuals).max(axis=1) > 1e-4)
            active_features, inverse = np.unique(
                candidates.features[error_indices], return_inverse=True
            )
            errors = residuals[error_indices].repeat(
                candidates.features.shape[1], axis=0
            )
            weight_grad = np.column_stack(
                [np.bincount(inverse.ravel(), column) for column in errors.T]
            )
            weight_grad_sq[active_features] += weight_grad**2
            model.weights[active_features] -= (
                learning_rate * weight_grad / np.sqrt(weight_grad_sq[active_features])
            )
            transition_grad_sq += transition_grad**2
            model.transitions[:] -= (
                learning_rate * transition_grad / np.sqrt(transition_grad_sq)
            )
        return model

    def decode(self, candidates: Candidates) -> Iterator[tuple[int, int, int, int]]:
        """Yield (sequence index, start token, length, label) for each Viterbi-decoded entity."""
        scores = self._scores(candidates)
        beta_start, beta_end = self._backward(scores, np.max)
        next_labels = (self.transitions + beta_start[:, :, None]).argmax(axis=3)
        for seq_idx in np.flatnonzero(next_labels[:, :, 0].any(axis=0)).tolist():
            position, label = 0, 0
            while position < len(scores):
                label = next_labels[position, seq_idx, label]
                suffix_scores = beta_end[
                    position + 1 : position + 1 + scores.shape[1], seq_idx, label
                ]
                length = (
                    int((scores[position, :, seq_idx, label] + suffix_scores).argmax())
                    + 1
                )
                if label:
                    yield seq_idx, position, length, int(label)
                position += length

    def marginals(self, candidates: Candidates) -> tuple[np.ndarray, np.ndarray]:
        """Return each candidate's entity label marginals and the expected transition counts."""
        scores = self._scores(candidates)
        beta_start, beta_end = self._backward(scores, _log_sum_exp)
        end_probs = np.zeros_like(beta_end)
        segment_probs = np.zeros_like(scores)
        expected_transitions = 0
        end_probs[0, :, 0] = 1
        for t in range(len(scores)):
            ends = slice(t + 1, t + 1 + scores.shape[1])
            transition_probs = np.exp(
                self.transitions + beta_start[t, :, None] - beta_end[t, :, :, None]
            )
            joint_probs = end_probs[t, :, :, None] * transition_probs
            segment_probs[t] = joint_probs.sum(axis=1) * np.exp(
                scores[t] + beta_end[ends] - beta_start[t]
            )
            end_probs[ends] += segment_probs[t]
            expected_transitions += joint_probs.sum(axis=0)
        return segment_probs[candidates.cells][:, 1:], expected_transitions

    def _scores(self, candidates: Candidates) -> np.ndarray:
        """Return all segment scores, with axes (start token, length, sequence, label)."""
        scores = np.full(
            (*_batch_dimensions(candidates), len(self.transitions)),
            _LOG_ZERO,
            np.float32,
        )
        scores[:, 0, :, 0] = 0
        candidate_scores = sum(
            self.weights.take(column, axis=0) for column in candidates.features.T
        )
        scores[(*candidates.cells, slice(1, None))] = candidate_scores
        return scores

    def _backward(
        self, scores: np.ndarray, reduce_fn: Callable
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the backward pass, scoring the suffix that starts at each token.

        Returns ``beta_start``, indexed by the label of the segment starting at that token, and
        ``beta_end``, indexed by the label of the segment ending just before it.
        """
        num_tokens, max_span_tokens, *other_dims = scores.shape
        beta_start = np.empty((num_tokens, *other_dims), np.float32)
        beta_end = np.full(
            (num_tokens + max_span_tokens, *other_dims), _LOG_ZERO, np.float32
        )
        beta_end[num_tokens] = 0
        for t in reversed(range(num_tokens)):
            beta_start[t] = reduce_fn(
                scores[t] + beta_end[t + 1 : t + 1 + max_span_tokens], axis=0
            )
            beta_end[t] = reduce_fn(self.transitions + beta_start[t, :, None], axis=2)
        return beta_start, beta_end


def _batch_dimensions(candidates: Candidates) -> tuple[int, int, int]:
    """Return a batch's token count, maximum segment length and sequence count.

    The token count is padded so that every sequence ends with an outside token.
    """
    num_tokens = (candidates.starts + candidates.lengths).max() + 1
    return num_tokens, candidates.lengths.max(), candidates.sequences.max() + 1


def _count_transitions(
    candidates: Candidates, true_labels: np.ndarray, num_labels: int
) -> np.ndarray:
    """Count the transitions between each pair of labels in the ground-truth segmentations."""
    num_tokens, _, num_seqs = _batch_dimensions(candidates)
    token_labels = np.zeros((num_seqs, num_tokens + 1), int)
    is_start = np.ones((num_seqs, num_tokens), bool)
    for entity_idx in np.flatnonzero(true_labels):
        seq_idx = candidates.sequences[entity_idx]
        start = candidates.starts[entity_idx]
        token_labels[
            seq_idx, start + 1 : start + 1 + candidates.lengths[entity_idx]
        ] = true_labels[entity_idx]
        is_start[seq_idx, start + 1 : start + candidates.lengths[entity_idx]] = False
    transition_ids = (token_labels[:, :-1] * num_labels + token_labels[:, 1:])[is_start]
    return np.bincount(transition_ids, minlength=num_labels**2).reshape(
        num_labels, num_labels
    )


def _log_sum_exp(values: np.ndarray, axis: int) -> np.ndarray:
    max_values = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - max_values).sum(axis=axis)) + max_values.squeeze(axis)
