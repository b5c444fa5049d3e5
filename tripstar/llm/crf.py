"""A linear-chain conditional random field (CRF) with boolean labels.

A label sequence's score is the sum of the feature weights of all True items, plus a transition weight for each pair of
adjacent labels. Training maximises the likelihood of the given labels; decoding uses the Viterbi algorithm.
"""

import json
from collections import Counter
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import chain, repeat

import numpy as np

Items = Sequence[Sequence[str]]


@dataclass(frozen=True)
class ChainModel:
    weights: dict[str, float]
    # Indexed as [previous label][current label].
    transitions: list[list[float]]

    def decode(self, items: Items) -> list[bool]:
        """Return the highest-scoring label sequence. Ties resolve to False, and unknown features have zero weight."""
        if not items:
            return []
        first_emission, *emissions = (
            sum(map(self.weights.get, features, repeat(0.0))) for features in items
        )
        (neg_to_neg, neg_to_pos), (pos_to_neg, pos_to_pos) = self.transitions
        neg, pos, backpointers = 0.0, first_emission, []
        for emission in emissions:
            backpointers.append(
                (
                    pos + pos_to_neg > neg + neg_to_neg,
                    pos + pos_to_pos > neg + neg_to_pos,
                )
            )
            neg, pos = (
                max(neg + neg_to_neg, pos + pos_to_neg),
                max(neg + neg_to_pos, pos + pos_to_pos) + emission,
            )
        labels = [pos > neg]
        for backpointer in reversed(backpointers):
            labels.append(backpointer[labels[-1]])
        return labels[::-1]

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "ChainModel":
        return cls(**json.loads(text))


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's marginal probability of True and the expected transition counts.

    Runs forward-backward on all sequences at once. ``scores`` holds the concatenated emission scores of sequences with
    the given ``lengths``.
    """

    def normalize_rows(values: np.ndarray) -> np.ndarray:
        return values / values.sum(axis=1, keepdims=True)

    starts = np.cumsum(lengths) - lengths
    factors = np.exp(transitions)
    emissions = np.exp(
        np.column_stack([np.zeros_like(scores), scores])
        - np.maximum(scores, 0)[:, None]
    )
    step_indexes = [starts[lengths > step] + step for step in range(1, lengths.max())]
    alpha = normalize_rows(emissions)
    beta = np.ones_like(emissions)
    expected_counts = np.zeros((2, 2))
    for idx in step_indexes:
        alpha[idx] = normalize_rows(alpha[idx - 1] @ factors * emissions[idx])
    for idx in reversed(step_indexes):
        weighted_beta = emissions[idx] * beta[idx]
        message = weighted_beta @ factors.T
        expected_counts += factors * (
            (alpha[idx - 1] / (alpha[idx - 1] * message).sum(axis=1, keepdims=True)).T
            @ weighted_beta
        )
        beta[idx - 1] = normalize_rows(message)
    return normalize_rows(alpha * beta)[:, 1], expected_counts


def fit(
    sequences: Sequence[tuple[Items, Sequence[bool]]],
    penalty: float = 1.0,
    n_steps: int = 150,
    lr: float = 0.2,
) -> ChainModel:
    """Fit a model to (items, labels) sequences using full-batch Adam, with an L2 ``penalty`` on all weights."""
    sequences = [(items, labels) for items, labels in sequences if labels]
    if not sequences:
        raise ValueError("there is nothing labelled to learn from")
    items = [features for sequence_items, _ in sequences for features in sequence_items]
    feature_index = {
        name: index
        for index, name in enumerate(sorted(set(chain.from_iterable(items))))
    }
    feature_ids = np.fromiter(
        map(feature_index.get, chain.from_iterable(items)), np.int64
    )
    item_ids = np.repeat(np.arange(len(items)), [len(features) for features in items])
    lengths = np.array([len(labels) for _, labels in sequences])
    targets = np.fromiter(chain.from_iterable(labels for _, labels in sequences), float)
    transition_counts = Counter(
        pair for _, labels in sequences for pair in zip(labels, labels[1:])
    )
    observed_counts = np.array(
        [
            [transition_counts[prev, curr] for curr in (False, True)]
            for prev in (False, True)
        ]
    )

    parameters, moment1, moment2 = np.zeros((3, len(feature_index) + 4))
    weights = parameters[:-4]
    transitions = parameters[-4:].reshape(2, 2)
    for step in range(1, n_steps + 1):
        marginals, expected_counts = forward_backward(
            np.bincount(item_ids, weights[feature_ids], len(items)),
            transitions,
            lengths,
        )
        feature_gradient = np.bincount(
            feature_ids, (marginals - targets)[item_ids], len(feature_index)
        )
        gradient = (
            np.append(feature_gradient, expected_counts - observed_counts)
            + penalty * parameters
        )
        moment1 += 0.1 * (gradient - moment1)
        moment2 += 0.05 * (gradient**2 - moment2)
        decayed_lr = lr * (1 - (step - 1) / n_steps)
        parameters -= (
            decayed_lr
            * moment1
            / (1 - 0.9**step)
            / (np.sqrt(moment2 / (1 - 0.95**step)) + 1e-8)
        )
    return ChainModel(dict(zip(feature_index, weights.tolist())), transitions.tolist())
