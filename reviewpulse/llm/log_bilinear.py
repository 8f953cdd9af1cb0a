"""A log-bilinear network that predicts the next symbol from a fixed-size context window.

See Mnih and Teh, *A Fast and Simple Algorithm for Training Neural Probabilistic Language
Models* (ICML 2012). Context embeddings are multiplied by position-specific matrices and summed
into a predicted embedding. A symbol's logit is the dot product of its output embedding with that
prediction, plus its bias.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from reviewpulse.llm.logistic import sigmoid
from reviewpulse.llm.ragged import RaggedArray

NOISE_SAMPLES = 16
# Targets share noise samples in groups of this size, so scoring them is a matrix multiplication.
_TARGETS_PER_NOISE = 32
_RUNS_PER_STEP = 32
_ROWS_PER_SOFTMAX = 256


@dataclass(frozen=True)
class LogBilinear:
    """Network parameters. The last row of ``inputs`` is the start-of-sequence padding embedding."""

    inputs: np.ndarray
    positions: np.ndarray
    outputs: np.ndarray
    biases: np.ndarray

    @classmethod
    def untrained(cls, priors: np.ndarray, context: int, width: int) -> LogBilinear:
        """Initialize a network that predicts ``priors`` regardless of context."""
        inputs = np.random.default_rng(0).normal(0, 0.1, (len(priors) + 1, width))
        positions = np.tile(np.eye(width), (context, 1)) / np.sqrt(context)
        params = (inputs, positions, np.zeros((len(priors), width)), np.log(priors))
        return cls(*(param.astype(np.float32) for param in params))

    def flat(self) -> np.ndarray:
        return np.concatenate([param.ravel() for param in vars(self).values()])

    def holding(self, flat_params: np.ndarray) -> LogBilinear:
        """Return a network of the same shape whose parameters are views of ``flat_params``."""
        params = list(vars(self).values())
        chunks = np.split(flat_params, np.cumsum([param.size for param in params[:-1]]))
        return LogBilinear(
            *(chunk.reshape(param.shape) for chunk, param in zip(chunks, params))
        )

    def contexts(self, symbols: RaggedArray) -> np.ndarray:
        """Return one row of preceding symbols per symbol, most recent first."""
        columns = []
        for _ in range(len(self.positions) // self.inputs.shape[1]):
            symbols = symbols.lagged(len(self.outputs))
            columns.append(symbols.values)
        return np.column_stack(columns)

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return each target's natural log probability under a softmax over all symbols."""
        log_probs = np.empty(len(targets))
        ones = np.ones(len(self.biases), np.float32)
        for start in range(0, len(targets), _ROWS_PER_SOFTMAX):
            rows = slice(start, start + _ROWS_PER_SOFTMAX)
            logits = self.outputs @ (self._vectors(contexts[rows]) @ self.positions).T
            logits += self.biases[:, None]
            logits -= logits.max(axis=0)
            target_logits = logits[targets[rows], np.arange(logits.shape[1])]
            log_probs[rows] = target_logits - np.log(ones @ np.exp(logits, out=logits))
        return log_probs

    def contrast_gradient(
        self,
        contexts: np.ndarray,
        targets: np.ndarray,
        noise: np.ndarray,
        noise_probs: np.ndarray,
    ) -> np.ndarray:
        """Return the flattened gradient of the noise-contrastive estimation (NCE) loss.

        This is the logistic loss of classifying targets against symbols sampled from
        ``noise_probs``. Each row of ``noise`` is shared by an equal-sized group of consecutive
        targets.
        """
        context_vectors = self._vectors(contexts)
        dim = self.inputs.shape[1]
        predictions = context_vectors @ self.positions
        grouped_predictions = predictions.reshape(len(noise), -1, dim)
        logit_offsets = self.biases - np.log(
            noise.shape[1] * noise_probs, dtype=self.biases.dtype
        )
        target_vectors = self.outputs.take(targets, axis=0)
        noise_vectors = self.outputs[noise]
        target_errors = (
            sigmoid(
                np.einsum("nd,nd->n", predictions, target_vectors)
                + logit_offsets[targets]
            )
            - 1
        )
        noise_errors = sigmoid(
            grouped_predictions @ noise_vectors.swapaxes(1, 2)
            + logit_offsets[noise][:, None]
        )
        prediction_grad = target_errors[:, None] * target_vectors + (
            noise_errors @ noise_vectors
        ).reshape(-1, dim)
        n = len(self.outputs)
        return LogBilinear(
            inputs=_sum_by_symbol(contexts, prediction_grad @ self.positions.T, n + 1),
            positions=context_vectors.T @ prediction_grad,
            outputs=_sum_by_symbol(targets, target_errors[:, None] * predictions, n)
            + _sum_by_symbol(
                noise, noise_errors.swapaxes(1, 2) @ grouped_predictions, n
            ),
            biases=_sum_by_symbol(targets, target_errors, n)
            + _sum_by_symbol(noise, noise_errors.sum(axis=1), n),
        ).flat()

    def _vectors(self, contexts: np.ndarray) -> np.ndarray:
        return self.inputs.take(contexts, axis=0).reshape(len(contexts), -1)


class NCETrainer:
    """Trains a copy of a network's ``parameters`` with noise-contrastive estimation and AdaGrad."""

    def __init__(
        self,
        start: LogBilinear,
        noise_probs: np.ndarray,
        seed: int,
        learning_rate: float = 0.15,
    ):
        self.parameters, self.n_targets = start.flat(), 0
        self._network = start.holding(self.parameters)
        self._square_sums = np.ones_like(self.parameters)
        self._shares = noise_probs
        self._random = np.random.default_rng(seed)
        self._rate = learning_rate

    def learn(self, symbols: RaggedArray) -> None:
        """Train on every symbol once in random order, repeating a few to pad the last group."""
        n_groups = -(-len(symbols.values) // _TARGETS_PER_NOISE)
        permutation = self._random.permutation(len(symbols.values))
        target_idx = np.resize(permutation, (n_groups, _TARGETS_PER_NOISE))
        noise = self._random.choice(
            len(self._shares), (n_groups, NOISE_SAMPLES), p=self._shares
        )
        contexts = self._network.contexts(symbols)
        for start in range(0, n_groups, _RUNS_PER_STEP):
            batch = slice(start, start + _RUNS_PER_STEP)
            batch_idx = target_idx[batch].ravel()
            batch_noise = noise[batch]
            gradient = self._network.contrast_gradient(
                contexts.take(batch_idx, axis=0),
                symbols.values[batch_idx],
                batch_noise,
                self._shares,
            )
            self._square_sums += gradient**2
            self.parameters -= self._rate * gradient / np.sqrt(self._square_sums)
        self.n_targets += len(symbols.values)


def _sum_by_symbol(
    symbols: np.ndarray, vectors: np.ndarray, n_symbols: int
) -> np.ndarray:
    """Sum vectors by symbol (scatter-add). Expects one vector per element of ``symbols``."""
    dim = vectors.size // symbols.size
    sums = np.zeros(n_symbols * dim, vectors.dtype)
    flat_idx = np.arange(len(sums)).reshape(n_symbols, dim).take(symbols, axis=0)
    np.add.at(sums, flat_idx.ravel(), vectors.ravel())
    return sums.reshape(n_symbols, dim)
