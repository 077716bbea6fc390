"""A small neural network that predicts a masked token from its left and right context.

The context embeddings are concatenated and passed through one tanh layer. The output is a hierarchical softmax,
first over token classes and then within the class, which costs ``2 * sqrt(V)`` rather than ``V`` for ``V`` tokens.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from barsignal.llm.arrays import lengths_to_offsets

#: Pads context positions beyond either end of a text.
PAD_TOKEN = 0


@dataclass(frozen=True)
class NetworkShape:
    """The dimensions of a network.

    Attributes:
        reach: Number of context tokens on each side.
        n_classes: Number of token classes, and also the number of tokens per class.
        embedding_size: Embedding dimension of each context token.
        hidden_size: Number of units in the hidden layer.
    """

    reach: int = 2
    n_classes: int = 64
    embedding_size: int = 16
    hidden_size: int = 32

    @property
    def n_tokens(self) -> int:
        """The vocabulary size."""
        return self.n_classes**2

    def layer_shapes(self) -> list[tuple[int, ...]]:
        """Return the embedding shape, then the weight and bias shapes of the hidden, class and token layers."""
        input_size = 2 * self.reach * self.embedding_size
        hidden_size = self.hidden_size
        n_classes = self.n_classes
        return [
            (self.n_tokens, self.embedding_size),
            *((hidden_size, input_size), (hidden_size, 1)),
            *((n_classes, hidden_size), (n_classes, 1)),
            *((n_classes, n_classes, hidden_size), (n_classes, n_classes, 1)),
        ]


class WindowNetwork:
    """A network whose layers are views of one flat ``parameters`` vector. Activations have one column per token."""

    def __init__(self, shape: NetworkShape, parameters: np.ndarray):
        self.shape, self.parameters = shape, parameters
        shapes = shape.layer_shapes()
        parts = np.split(
            parameters, lengths_to_offsets(list(map(np.prod, shapes)))[1:-1]
        )
        layers = [part.reshape(layer_shape) for part, layer_shape in zip(parts, shapes)]
        self._embeddings, self._hidden, self._hidden_bias = layers[:3]
        self._classes, self._class_bias, self._members, self._member_bias = layers[3:]

    @classmethod
    def from_counts(
        cls, shape: NetworkShape, token_counts: np.ndarray
    ) -> "WindowNetwork":
        """Initialize an untrained network that predicts the unigram distribution. All counts must be positive."""
        network = cls(
            shape, np.zeros(sum(map(np.prod, shape.layer_shapes())), np.float32)
        )
        rng = np.random.default_rng(0)
        network._embeddings[:] = rng.normal(0, 0.3, network._embeddings.shape)
        network._hidden[:] = rng.normal(
            0, network._hidden.shape[1] ** -0.5, network._hidden.shape
        )
        counts = token_counts.reshape(network._member_bias.shape)
        network._class_bias[:] = np.log(counts.sum(axis=1) / counts.sum())
        network._member_bias[:] = np.log(counts / counts.sum(axis=1, keepdims=True))
        return network

    def log_probabilities(self, contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the log-probability of each token given its row of ``contexts``. Tokens must be sorted."""
        *_, class_logits, member_logits = self._forward(contexts, tokens)
        columns, log_probs = np.arange(len(tokens)), 0
        for logits, targets in zip(
            (class_logits, member_logits), np.divmod(tokens, self.shape.n_classes)
        ):
            log_probs = (
                log_probs
                + logits[targets, columns]
                - np.log(np.exp(logits, out=logits).sum(axis=0))
            )
        return log_probs

    def gradient(self, contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the gradient of the summed negative log-likelihood with respect to the parameters."""
        inputs, hidden, class_grad, member_grad = self._forward(contexts, tokens)
        for logit_grad, targets in zip(
            (class_grad, member_grad), np.divmod(tokens, self.shape.n_classes)
        ):
            logit_grad /= np.exp(logit_grad, out=logit_grad).sum(axis=0)
            logit_grad[targets, np.arange(len(tokens))] -= 1

        grads = WindowNetwork(self.shape, np.zeros_like(self.parameters))
        grads._classes[:], grads._class_bias[:, 0] = (
            class_grad @ hidden.T,
            class_grad.sum(axis=1),
        )
        hidden_grad = self._classes.T @ class_grad
        for class_id, cols in self._columns_by_class(tokens):
            grads._members[class_id] = member_grad[:, cols] @ hidden[:, cols].T
            grads._member_bias[class_id, :, 0] = member_grad[:, cols].sum(axis=1)
            hidden_grad[:, cols] += self._members[class_id].T @ member_grad[:, cols]
        hidden_grad *= 1 - hidden**2
        grads._hidden[:], grads._hidden_bias[:, 0] = (
            hidden_grad @ inputs,
            hidden_grad.sum(axis=1),
        )
        flat_indices = contexts.reshape(-1, 1) * self.shape.embedding_size + np.arange(
            self.shape.embedding_size
        )
        np.add.at(
            grads._embeddings.reshape(-1),
            flat_indices.ravel(),
            (hidden_grad.T @ self._hidden).ravel(),
        )
        return grads.parameters

    def _forward(self, contexts: np.ndarray, tokens: np.ndarray) -> list[np.ndarray]:
        """Return the inputs, hidden activations, and class and member logits, with logits shifted to a maximum of 0."""
        inputs = self._embeddings.take(contexts, axis=0).reshape(len(tokens), -1)
        hidden = np.tanh(self._hidden @ inputs.T + self._hidden_bias)
        class_logits = self._classes @ hidden + self._class_bias
        member_logits = np.empty_like(class_logits)
        for class_id, cols in self._columns_by_class(tokens):
            np.add(
                self._members[class_id] @ hidden[:, cols],
                self._member_bias[class_id],
                out=member_logits[:, cols],
            )
        class_logits -= class_logits.max(axis=0)
        member_logits -= member_logits.max(axis=0)
        return [inputs, hidden, class_logits, member_logits]

    def _columns_by_class(self, tokens: np.ndarray) -> list[tuple[int, slice]]:
        bounds = tokens.searchsorted(
            np.arange(self.shape.n_classes + 1) * self.shape.n_classes
        ).tolist()
        return [
            (i, slice(start, stop))
            for i, (start, stop) in enumerate(pairwise(bounds))
            if start < stop
        ]


class Adam:
    """In-place Adam optimizer. See Kingma and Ba, "Adam: A Method for Stochastic Optimization" (2015)."""

    def __init__(self, parameters: np.ndarray, rate: float):
        self._parameters = parameters
        self._rate = rate
        self._n_steps = 0
        self._mean = np.zeros_like(parameters)
        self._mean_square = np.zeros_like(parameters)

    def step(self, gradient: np.ndarray) -> None:
        """Update the parameters using a gradient summed over a batch."""
        self._n_steps += 1
        # The epsilon keeps the moment estimates of unused parameters from decaying into slow subnormal floats.
        self._mean += 0.1 * (gradient - self._mean + 1e-20)
        self._mean_square += 0.01 * (gradient * gradient - self._mean_square + 1e-20)
        step_size = (
            self._rate * (1 - 0.99**self._n_steps) ** 0.5 / (1 - 0.9**self._n_steps)
        )
        self._parameters -= step_size * self._mean / (np.sqrt(self._mean_square) + 0.01)
