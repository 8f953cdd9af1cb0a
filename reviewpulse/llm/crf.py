"""A linear-chain conditional random field with two tags, vectorised over batches of sequences.

See Lafferty, McCallum and Pereira, *Conditional Random Fields* (ICML 2001). All sequences in a
slice are concatenated into one chain, with transitions masked at sequence boundaries. Messages
are products of 2 x 2 matrices, computed by a parallel prefix scan in a logarithmic number of
vectorised steps, so one very long sequence costs no more than many short ones.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from reviewpulse.llm.ragged import RaggedArray

_MAX_LOGIT = 40.0


@dataclass(frozen=True)
class TokenSequences:
    """Sequences of token types; ``features`` holds one row of feature indices per type."""

    tokens: RaggedArray
    features: np.ndarray


@dataclass(frozen=True)
class LinearChainCRF:
    """``weights`` scores tag 1 per feature; ``transitions[a, b]`` scores tag ``b`` after ``a``."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, sequences: TokenSequences) -> RaggedArray:
        """Return the marginal probability of tag 1 at each token."""
        forward, _, backward = self._messages(sequences)
        belief = forward * backward
        return sequences.tokens.holding(belief[1] / belief.sum(axis=0))

    def gradients(
        self, sequences: TokenSequences, tags: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the negative log-likelihood gradients for ``weights`` and ``transitions``.

        These are the expected minus the observed feature and transition counts.
        """
        forward, potentials, backward = self._messages(sequences)
        pair_probs = np.roll(forward, 1, axis=1)[:, None] * potentials * backward[None]
        pair_probs /= pair_probs.sum(axis=(0, 1))
        errors = np.bincount(
            sequences.tokens.values, pair_probs[:, 1].sum(axis=0) - tags
        )
        features = sequences.features[: len(errors)]
        weight_gradient = np.bincount(
            features.ravel(), np.repeat(errors, features.shape[1]), len(self.weights)
        )
        has_previous = sequences.tokens.places() > 0
        observed = np.bincount((2 * np.roll(tags, 1) + tags)[has_previous], minlength=4)
        return weight_gradient, pair_probs.sum(
            axis=2, where=has_previous
        ) - observed.reshape(2, 2)

    def _messages(
        self, sequences: TokenSequences
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's forward message, incoming potential matrix and backward message."""
        tokens = sequences.tokens
        odds = np.exp(
            self.weights[sequences.features].sum(axis=1).clip(-_MAX_LOGIT, _MAX_LOGIT)
        )
        potentials = np.repeat(
            np.exp(self.transitions)[..., None], len(tokens.values), axis=2
        )
        potentials[..., tokens.offsets[:-1][tokens.sizes > 0]] = 1
        potentials[:, 1] *= odds[tokens.values]
        backward = np.ones(potentials.shape[1:])
        backward[:, :-1] = _forward_pass(potentials[..., :0:-1].swapaxes(0, 1))[:, ::-1]
        return _forward_pass(potentials), potentials, backward


def train(
    model: LinearChainCRF,
    batches: Iterable[tuple[TokenSequences, np.ndarray]],
    learning_rate: float = 1.0,
) -> None:
    """Train ``model`` in place with one AdaGrad step per batch on the negative log-likelihood."""
    parameters = (model.weights, model.transitions)
    accumulators = [np.ones_like(param) for param in parameters]
    for sequences, tags in batches:
        gradients = model.gradients(sequences, tags)
        for param, accumulator, gradient in zip(
            parameters, accumulators, gradients, strict=True
        ):
            accumulator += gradient**2
            param -= learning_rate * gradient / np.sqrt(accumulator)


def _forward_pass(potentials: np.ndarray) -> np.ndarray:
    """Compute forward messages, each normalised to sum to 1.

    Message ``t`` is a row of ones times the product of the matrices up to ``potentials[:, :, t]``.
    """
    n = potentials.shape[2]
    messages = np.empty((2, n))
    incoming = np.ones((2, (n + 1) // 2))
    if n > 1:
        left = potentials[..., : n - 1 : 2]
        right = potentials[..., 1::2]
        products = left[:, :1] * right[:1] + left[:, 1:] * right[1:]
        products /= products.sum(axis=(0, 1))
        messages[:, 1::2] = _forward_pass(products)
        incoming[:, 1:] = messages[:, 1 : n - 1 : 2]
    even = incoming[0] * potentials[0, :, ::2] + incoming[1] * potentials[1, :, ::2]
    messages[:, ::2] = even / even.sum(axis=0)
    return messages
