"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004), trained on Spark.

A token sequence is split into segments. Each segment is either a single non-entity token with label 0, or a candidate
of bounded length with an entity label. Candidates are scored with span-level features, and dynamic programming
selects all boundaries and labels jointly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURE_BITS = 16

_IMPOSSIBLE_SCORE = -1e9
_CERTAIN_SCORE = 1e3
_LEARNING_RATE = 0.4


class Lattice(NamedTuple):
    """Candidate segments for a batch of sequences, padded to ``shape``: (sequences, tokens, max segment length)."""

    shape: tuple[int, int, int]
    sequence: np.ndarray
    start: np.ndarray
    length: np.ndarray
    features: np.ndarray


@dataclass(frozen=True)
class SemiCrf:
    """Model parameters: ``weights[feature, label - 1]`` scores a segment, ``transitions[a, b]`` label ``b`` after ``a``."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, lattice: Lattice) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(sequence, start, length, label)`` for each entity in each sequence's Viterbi segmentation."""
        scores = self._segment_scores(lattice, self._candidate_scores(lattice))
        beta_end = self._backward(scores, np.max)[1]
        num_sequences, num_tokens, max_length = lattice.shape
        rows = np.arange(num_sequences)
        position = np.zeros(num_sequences, int)
        label = np.zeros(num_sequences, int)
        while len(rows):
            suffix_scores = beta_end[
                rows[:, None], position[:, None] + 1 + np.arange(max_length)
            ]
            path_scores = (
                self.transitions[label][:, None]
                + scores[rows, position]
                + suffix_scores
            )
            end_offset, label = np.unravel_index(
                path_scores.reshape(len(rows), -1).argmax(axis=1), path_scores.shape[1:]
            )
            yield from map(
                tuple,
                np.column_stack([rows, position, end_offset + 1, label])[
                    label > 0
                ].tolist(),
            )
            position = position + end_offset + 1
            rows, position, label = (
                rows[position < num_tokens],
                position[position < num_tokens],
                label[position < num_tokens],
            )

    def gradient(
        self, lattice: Lattice, gold_labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-likelihood gradient (observed minus expected counts) per candidate label and per transition."""
        is_gold = gold_labels[:, None] == np.arange(1, len(self.transitions))
        observed = self.marginals(
            lattice, np.where(is_gold, _CERTAIN_SCORE, _IMPOSSIBLE_SCORE)
        )
        expected = self.marginals(lattice, self._candidate_scores(lattice))
        return observed[0] - expected[0], observed[1] - expected[1]

    def marginals(
        self, lattice: Lattice, candidate_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the marginal probability of each candidate and entity label, and the expected transition counts."""
        scores = self._segment_scores(lattice, candidate_scores)
        (alpha_end, alpha_start), (beta_start, beta_end) = self._forward(
            scores
        ), self._backward(scores, _log_sum_exp)
        log_z, (_, sequence, start, length, _) = beta_end[:, 0, 0], lattice
        context_scores = (
            alpha_start[sequence, start]
            + beta_end[sequence, start + length]
            - log_z[sequence, None]
        )
        transition_log_probs = (
            alpha_end[:, :-1, :, None]
            + self.transitions
            + beta_start[:, :, None]
            - log_z[:, None, None, None]
        )
        return np.exp(context_scores[:, 1:] + candidate_scores), np.exp(
            transition_log_probs
        ).sum(axis=(0, 1))

    def _candidate_scores(self, lattice: Lattice) -> np.ndarray:
        return sum(self.weights.take(column, axis=0) for column in lattice.features.T)

    def _segment_scores(
        self, lattice: Lattice, candidate_scores: np.ndarray
    ) -> np.ndarray:
        scores = np.full((*lattice.shape, len(self.transitions)), _IMPOSSIBLE_SCORE)
        scores[:, :, 0, 0] = 0
        scores[lattice.sequence, lattice.start, lattice.length - 1, 1:] = (
            candidate_scores
        )
        return scores

    def _forward(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute the forward log scores at each position, by the label ending there and by the label starting there."""
        num_sequences, num_tokens, max_length, num_labels = scores.shape
        alpha_end = np.full(
            (num_sequences, num_tokens + 1, num_labels), _IMPOSSIBLE_SCORE
        )
        alpha_end[:, 0, 0], alpha_start = 0, np.empty(
            (num_sequences, num_tokens, num_labels)
        )
        for position in range(num_tokens):
            alpha_start[:, position] = _log_sum_exp(
                alpha_end[:, position, :, None] + self.transitions, axis=1
            )
            offsets = np.arange(min(max_length, position + 1))
            alpha_end[:, position + 1] = _log_sum_exp(
                alpha_start[:, position - offsets]
                + scores[:, position - offsets, offsets],
                axis=1,
            )
        return alpha_end, alpha_start

    def _backward(
        self, scores: np.ndarray, reduce_fn: Callable[..., np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the backward log scores at each position, by the label starting there and by the label ending there."""
        num_sequences, num_tokens, max_length, num_labels = scores.shape
        beta_start = np.empty((num_sequences, num_tokens, num_labels))
        beta_end = np.zeros((num_sequences, num_tokens + max_length, num_labels))
        for position in reversed(range(num_tokens)):
            beta_start[:, position] = reduce_fn(
                scores[:, position]
                + beta_end[:, position + 1 : position + 1 + max_length],
                axis=1,
            )
            beta_end[:, position] = reduce_fn(
                self.transitions + beta_start[:, position, None], axis=2
            )
        return beta_start, beta_end


def train_semi_crf(
    examples_df: DataFrame,
    build_lattices: Callable[[pa.RecordBatch], Iterable[tuple[Lattice, np.ndarray]]],
    num_entity_labels: int,
    num_shards: int,
    num_epochs: int,
) -> SemiCrf:
    """Maximise the conditional likelihood by iterative parameter mixing (McDonald, Hall and Mann, 2010).

    In each epoch, ``num_shards`` tasks each run AdaGrad on their own partition, and the resulting models are averaged.
    ``build_lattices`` converts the examples into mini-batches with their gold labels.
    """

    def train_shard(
        initial_model: SemiCrf, record_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        local_model = SemiCrf(
            initial_model.weights.copy(), initial_model.transitions.copy()
        )
        weight_sq_grads = np.ones_like(local_model.weights)
        transition_sq_grads = np.ones_like(local_model.transitions)
        for lattice, gold_labels in (
            mini_batch
            for batch in record_batches
            for mini_batch in build_lattices(batch)
        ):
            candidate_grad, transition_grad = local_model.gradient(lattice, gold_labels)
            has_gradient = np.abs(candidate_grad).max(axis=1) > 1e-4
            active_features, inverse_indices = np.unique(
                lattice.features[has_gradient], return_inverse=True
            )
            feature_grad = np.zeros((len(active_features), num_entity_labels))
            np.add.at(
                feature_grad,
                inverse_indices.reshape(-1, lattice.features.shape[1]),
                candidate_grad[has_gradient, None],
            )
            weight_sq_grads[active_features] += feature_grad**2
            transition_sq_grads += transition_grad**2
            local_model.weights[active_features] += (
                _LEARNING_RATE
                * feature_grad
                / np.sqrt(weight_sq_grads[active_features])
            )
            local_model.transitions[:] += (
                _LEARNING_RATE * transition_grad / np.sqrt(transition_sq_grads)
            )
        yield pa.record_batch(
            {
                "weights": [local_model.weights.tobytes()],
                "transitions": [local_model.transitions.tobytes()],
            }
        )

    row_hash = F.xxhash64(*examples_df.columns)
    sharded_df = examples_df.repartitionById(
        num_shards, F.pmod(row_hash, F.lit(num_shards)).cast("int")
    ).sortWithinPartitions(row_hash)
    shapes = (2**FEATURE_BITS, num_entity_labels), (
        num_entity_labels + 1,
        num_entity_labels + 1,
    )
    model = SemiCrf(*(np.zeros(shape, np.float32) for shape in shapes))
    for _ in range(num_epochs):
        shard_models = sharded_df.mapInArrow(
            partial(train_shard, model), "weights binary, transitions binary"
        ).collect()
        means = (
            np.mean(
                [np.frombuffer(row[field], np.float32) for row in shard_models], axis=0
            )
            for field in (0, 1)
        )
        model = SemiCrf(
            *(mean.reshape(shape) for mean, shape in zip(means, shapes, strict=True))
        )
    return model


def _log_sum_exp(values: np.ndarray, axis: int) -> np.ndarray:
    max_values = values.max(axis=axis, keepdims=True)
    return (
        max_values
        + np.log(
            np.exp(np.maximum(values - max_values, -50)).sum(axis=axis, keepdims=True)
        )
    ).squeeze(axis)
