"""A linear-chain conditional random field with two labels, over named binary features.

A sequence's score is the sum of the feature weights of the items labelled true, plus a transition
weight for each pair of adjacent labels (Lafferty et al., 2001).
"""

import itertools
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

import numpy as np

ItemFeatures = Collection[str]
LabelledSequence = Sequence[tuple[ItemFeatures, bool]]

# Long sequences are split into chunks of this many items so that training can be vectorised.
_TRAINING_LENGTH = 32
_TRAINING_STEPS = 80
_LEARNING_RATE = 0.4


@dataclass(frozen=True)
class LinearChainCRF:
    """Feature weights and transition weights, indexed as `transitions[from_label][to_label]`."""

    weights: Mapping[str, float]
    transitions: Sequence[Sequence[float]] = ((0.0, 0.0), (0.0, 0.0))

    def decode(self, items: Sequence[ItemFeatures]) -> list[bool]:
        """Return the highest-scoring labels using the Viterbi algorithm. Ties resolve to False."""
        (out_to_out, out_to_in), (in_to_out, in_to_in) = self.transitions
        weights = self.weights
        zeros = itertools.repeat(0.0)
        out_score = in_score = 0.0
        backpointers = []
        for index, item in enumerate(items):
            if index:
                to_out = out_score + out_to_out, in_score + in_to_out
                to_in = out_score + out_to_in, in_score + in_to_in
                backpointers.append((to_out[1] > to_out[0], to_in[1] > to_in[0]))
                out_score, in_score = max(to_out), max(to_in)
            in_score += sum(map(weights.get, item, zeros))
        labels = [in_score > out_score] if items else []
        for previous_labels in reversed(backpointers):
            labels.append(previous_labels[labels[-1]])
        return labels[::-1]


def _forward_backward(
    scores: np.ndarray, mask: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return P(true) per item and the expected transition counts for padded sequences."""
    emissions = np.stack([np.zeros_like(scores), scores], axis=2)
    forward = emissions.copy()
    backward = np.zeros_like(emissions)
    for t in range(1, scores.shape[1]):
        paths = forward[:, t - 1, :, None] + transitions
        forward[:, t] += np.logaddexp(paths[:, 0], paths[:, 1])
    for t in range(scores.shape[1] - 1, 0, -1):
        paths = transitions + (emissions[:, t] + backward[:, t])[:, None, :]
        backward[:, t - 1] = (
            np.logaddexp(paths[..., 0], paths[..., 1]) * mask[:, t, None]
        )
    log_z = np.logaddexp.reduce(forward[:, 0] + backward[:, 0], axis=1)[:, None, None]
    prefix_scores = (forward - log_z)[:, :-1][mask[:, 1:]]
    suffix_scores = (emissions + backward)[:, 1:][mask[:, 1:]]
    pair_marginals = np.exp(
        prefix_scores[:, :, None] + transitions + suffix_scores[:, None, :]
    )
    return np.exp((forward + backward - log_z)[mask][:, 1]), pair_marginals.sum(axis=0)


def train(
    sequences: Sequence[LabelledSequence],
    prior: LinearChainCRF,
    regularisation: float = 1.0,
) -> LinearChainCRF:
    """Maximise the sequences' likelihood with AdaGrad, under a Gaussian centred on `prior`.

    Unseen features keep their prior weights. With no training data, `prior` itself is returned.
    """
    chunks = [
        sequence[start : start + _TRAINING_LENGTH]
        for sequence in sequences
        for start in range(0, len(sequence), _TRAINING_LENGTH)
    ]
    if not chunks:
        return prior
    items, targets = zip(*itertools.chain.from_iterable(chunks))
    names = sorted({*prior.weights, *itertools.chain.from_iterable(items)})
    index_by_name = {name: index for index, name in enumerate(names)}
    feature_indices = np.array(
        [index_by_name[name] for item in items for name in item], np.int64
    )
    item_indices = np.repeat(np.arange(len(items)), [len(item) for item in items])
    mask = (
        np.arange(_TRAINING_LENGTH)
        < np.array([len(chunk) for chunk in chunks])[:, None]
    )
    labels = np.zeros(mask.shape, np.int64)
    labels[mask] = targets
    observed_counts = np.bincount(
        (2 * labels[:, :-1] + labels[:, 1:])[mask[:, 1:]], minlength=4
    )

    prior_mean = np.append(
        [prior.weights.get(name, 0.0) for name in names], prior.transitions
    )
    parameters = prior_mean.copy()
    grad_sq_sum = np.ones_like(prior_mean)
    scores = np.zeros(mask.shape)
    for _ in range(_TRAINING_STEPS):
        scores[mask] = np.bincount(
            item_indices, parameters[feature_indices], len(items)
        )
        marginals, expected_counts = _forward_backward(
            scores, mask, parameters[-4:].reshape(2, 2)
        )
        feature_gradient = np.bincount(
            feature_indices, (labels[mask] - marginals)[item_indices], len(names)
        )
        gradient = np.append(
            feature_gradient, observed_counts - expected_counts.ravel()
        )
        gradient -= regularisation * (parameters - prior_mean)
        grad_sq_sum += gradient**2
        parameters += _LEARNING_RATE * gradient / np.sqrt(grad_sq_sum)
    return LinearChainCRF(
        dict(zip(names, parameters.tolist())), parameters[-4:].reshape(2, 2).tolist()
    )
