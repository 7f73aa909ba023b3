"""A linear-chain conditional random field with batched training and decoding."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from wardlink.llm.arrays import counts_to_offsets, counts_to_group_ids, concat_ranges


class PackedSequences:
    """Concatenated sequences reordered time-major, longest first, so that each time step is a contiguous slice."""

    def __init__(self, lengths: np.ndarray):
        longest_first = np.argsort(-lengths, kind="stable")
        batch_sizes = np.cumsum(np.bincount(lengths)[:0:-1])[::-1]
        self.tokens = counts_to_offsets(lengths)[longest_first][
            concat_ranges(0, batch_sizes)
        ] + counts_to_group_ids(batch_sizes)
        self._bounds = counts_to_offsets(batch_sizes).tolist()

    @property
    def heads(self) -> slice:
        """The slice containing the first token of every sequence."""
        return slice(*self._bounds[:2])

    def steps(self, backward: bool = False) -> Iterator[tuple[slice, slice]]:
        """Yield aligned (previous, current) token slices for each time step after the first."""
        step_indices = range(1, len(self._bounds) - 1)
        for step in reversed(step_indices) if backward else step_indices:
            prev_start, start, end = self._bounds[step - 1 : step + 2]
            yield slice(prev_start, prev_start + end - start), slice(start, end)


@dataclass(frozen=True)
class Crf:
    """A CRF with `weights` per (feature, label) and `transitions` per (label, next label); -inf forbids a transition.

    Each sequence starts with an implicit transition from label 0. Features are ids with shape (templates, tokens).
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        lengths: np.ndarray,
        allowed_transitions: np.ndarray,
        *,
        epochs: int = 12,
        batch_size: int = 128,
        learning_rate: float = 0.3,
        l2_penalty: float = 0.05,
    ) -> Crf:
        """Maximize the L2-regularized conditional log-likelihood using AdaGrad on shuffled mini-batches of sequences."""
        weights = np.zeros((features.max(initial=0) + 1, len(allowed_transitions)))
        model = cls(weights, np.where(allowed_transitions, 0.0, -np.inf))
        rng = np.random.default_rng(0)
        accumulators = [
            np.full(param.shape, 1e-2) for param in (model.weights, model.transitions)
        ]
        offsets = counts_to_offsets(lengths)
        for _ in range(epochs):
            order = rng.permutation(len(lengths))
            for batch_start in range(0, len(order), batch_size):
                batch = order[batch_start : batch_start + batch_size]
                token_indices = concat_ranges(offsets[batch], lengths[batch])
                _, *gradients = model.loss_and_gradients(
                    features[:, token_indices], labels[token_indices], lengths[batch]
                )
                gradients[0] += l2_penalty * len(batch) / len(order) * model.weights
                for param, gradient, accumulator in zip(
                    (model.weights, model.transitions), gradients, accumulators
                ):
                    accumulator += gradient**2
                    param -= learning_rate * gradient / np.sqrt(accumulator)
        return cls(
            model.weights.astype(np.float32), model.transitions.astype(np.float32)
        )

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the most likely labels for each sequence using Viterbi decoding."""
        packed = PackedSequences(lengths)
        best_scores = np.ascontiguousarray(self._scores(features, packed).T)
        for prev, curr in packed.steps():
            incoming_scores = (
                best_scores[:, None, prev] + self.transitions[:, :, None]
            ).max(axis=0)
            # Only score differences matter; normalize to avoid losing float32 precision on long sequences.
            best_scores[:, curr] += incoming_scores - incoming_scores[0]
        path = np.empty(len(packed.tokens), np.int64)
        num_unlabelled = len(path)
        for prev, curr in packed.steps(backward=True):
            path[curr] = best_scores[:, curr].argmax(axis=0)
            best_scores[:, prev] += self.transitions[:, path[curr]]
            num_unlabelled = curr.start
        path[:num_unlabelled] = best_scores[:, :num_unlabelled].argmax(axis=0)
        labels = np.empty_like(path)
        labels[packed.tokens] = path
        return labels

    def loss_and_gradients(
        self, features: np.ndarray, labels: np.ndarray, lengths: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Compute the negative log-likelihood and its weight and transition gradients using forward-backward."""
        packed = PackedSequences(lengths)
        scores = self._scores(features, packed)
        labels = labels[packed.tokens]
        scores -= scores.max(axis=1, keepdims=True)
        exp_emissions = np.exp(scores)
        exp_transitions = np.exp(self.transitions)
        token_indices = np.arange(len(labels))

        forward = exp_emissions.copy()
        scales = exp_emissions.sum(axis=1, keepdims=True)
        forward /= scales
        for prev, curr in packed.steps():
            unscaled_forward = forward[prev] @ exp_transitions * exp_emissions[curr]
            scales[curr] = unscaled_forward.sum(axis=1, keepdims=True)
            forward[curr] = unscaled_forward / scales[curr]

        loss = np.log(scales).sum() - scores[token_indices, labels].sum()
        backward = np.ones_like(forward)
        transition_grads = np.zeros_like(exp_transitions)
        for prev, curr in packed.steps(backward=True):
            weighted_backward = exp_emissions[curr] * backward[curr] / scales[curr]
            backward[prev] = weighted_backward @ exp_transitions.T
            transition_grads += forward[prev].T @ weighted_backward * exp_transitions
            np.subtract.at(transition_grads, (labels[prev], labels[curr]), 1)
            loss -= self.transitions[labels[prev], labels[curr]].sum()

        score_grads = forward * backward
        score_grads[token_indices, labels] -= 1
        transition_grads[0] += score_grads[packed.heads].sum(axis=0)
        feature_ids = features[:, packed.tokens].ravel()
        weight_grads = [
            np.bincount(feature_ids, np.tile(column, len(features)), len(self.weights))
            for column in score_grads.T
        ]
        return float(loss), np.column_stack(weight_grads), transition_grads

    def _scores(self, features: np.ndarray, packed: PackedSequences) -> np.ndarray:
        scores = np.zeros(
            (len(packed.tokens), len(self.transitions)), self.weights.dtype
        )
        for template in features:
            scores += self.weights.take(template[packed.tokens], axis=0)
        scores[packed.heads] += self.transitions[0]
        return scores
