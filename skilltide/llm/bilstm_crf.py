"""A small bidirectional LSTM with a linear-chain CRF output layer, implemented in NumPy.

See Huang, Xu and Yu, "Bidirectional LSTM-CRF Models for Sequence Tagging" (2015). Arrays are
time-major with the batch axis last, and each step computes both directions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

_LEARNING_RATE, _MAX_GRADIENT_NORM = 0.03, 5.0


class _LstmStep(NamedTuple):
    inputs: np.ndarray
    gates: np.ndarray
    earlier_cell: np.ndarray
    squashed_cell: np.ndarray
    hidden: np.ndarray


class BiLstmCrf(NamedTuple):
    """Model parameters. ``cells`` maps the embedding, hidden state and bias to the four gates."""

    embedding: np.ndarray
    cells: np.ndarray
    output: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(
        cls,
        symbols: int,
        tags: int,
        embedding: int,
        hidden: int,
        random: np.random.Generator,
    ) -> BiLstmCrf:
        """Initialize a model that predicts tag 0 for every input."""
        cells = random.normal(0, 0.15, (2, 4 * hidden, embedding + hidden + 1))
        cells[:, hidden : 2 * hidden, -1] = 1
        transitions = np.eye(tags) * 2
        transitions[0, 0] += 1
        embeddings = random.normal(0, 1, (embedding, symbols))
        params = (embeddings, cells, np.zeros((2, tags, hidden)), transitions)
        return cls(*(param.astype(np.float32) for param in params))

    def trained(
        self, next_batch: Callable[[], tuple[np.ndarray, np.ndarray]], num_steps: int
    ) -> BiLstmCrf:
        """Return a copy trained with Adam for ``num_steps`` batches of symbols and true tags."""
        model = BiLstmCrf(*(param.copy() for param in self))
        moments = [(np.zeros_like(param), np.zeros_like(param)) for param in self]
        for step in range(1, num_steps + 1):
            gradients = model.gradients(*next_batch())
            norm = np.sqrt(sum(float((gradient**2).sum()) for gradient in gradients))
            step_size = (
                _LEARNING_RATE
                * min(1, 3 * (1 - step / (num_steps + 1)))
                / (1 - 0.9**step)
            )
            for param, gradient, (exp_avg, exp_avg_sq) in zip(
                model, gradients, moments
            ):
                gradient = gradient / max(1, norm / _MAX_GRADIENT_NORM)
                exp_avg += 0.1 * (gradient - exp_avg)
                exp_avg_sq += 0.01 * (gradient**2 - exp_avg_sq)
                param -= (
                    step_size
                    * exp_avg
                    / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-6)
                )
        return model

    def emissions(self, symbols: np.ndarray) -> np.ndarray:
        """Compute emission scores ``(time, tag, batch)`` for symbols ``(time, batch)``."""
        return self._emissions(self._steps(symbols))

    def decode(self, emissions: np.ndarray) -> np.ndarray:
        """Score the best path through each position and tag. The argmax gives the Viterbi path."""
        return sum(self._sweeps(emissions, np.maximum), emissions)

    def gradients(self, symbols: np.ndarray, tags: np.ndarray) -> BiLstmCrf:
        """Compute the gradient of the mean negative log-likelihood of the true tag sequences."""
        steps = list(self._steps(symbols))
        d_emissions, d_transitions = self._crf_gradients(
            self._emissions(iter(steps)), tags
        )
        d_emissions = np.stack((d_emissions, d_emissions[::-1]), axis=1)
        inputs, gates, prev_cell, tanh_cell, hidden = map(np.stack, zip(*steps))
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
        gate_derivatives = np.concatenate(
            [2 * gate * (1 - gate) for gate in (input_gate, forget_gate, output_gate)]
            + [1 - candidate**2],
            axis=2,
        ) * np.concatenate((candidate, prev_cell, tanh_cell, input_gate), axis=2)
        d_hidden_d_cell = output_gate * (1 - tanh_cell**2)
        d_hidden_output = self.output.transpose(0, 2, 1) @ d_emissions
        d_gates = np.empty_like(gates)
        d_inputs = np.empty_like(inputs)
        embed_dim = len(self.embedding)
        d_hidden_next = 0
        d_cell = 0
        for t in reversed(range(len(steps))):
            d_hidden = d_hidden_output[t] + d_hidden_next
            d_cell = d_cell + d_hidden * d_hidden_d_cell[t]
            d_gates[t] = gate_derivatives[t] * np.concatenate(
                (d_cell, d_cell, d_hidden, d_cell), axis=1
            )
            d_inputs[t] = self.cells.transpose(0, 2, 1) @ d_gates[t]
            d_hidden_next = d_inputs[t, :, embed_dim:-1]
            d_cell = d_cell * forget_gate[t]
        d_embeddings = (
            d_inputs[:, 0, :embed_dim] + d_inputs[::-1, 1, :embed_dim]
        ).transpose(1, 0, 2)
        vocab_size = self.embedding.shape[1]
        return BiLstmCrf(
            np.stack(
                [
                    np.bincount(symbols.ravel(), row.ravel(), vocab_size)
                    for row in d_embeddings
                ]
            ),
            (d_gates @ inputs.transpose(0, 1, 3, 2)).sum(axis=0),
            (d_emissions @ hidden.transpose(0, 1, 3, 2)).sum(axis=0),
            d_transitions,
        )

    def _steps(self, symbols: np.ndarray) -> Iterator[_LstmStep]:
        embeddings = self.embedding.take(symbols, axis=1)
        hidden_dim = self.output.shape[2]
        embed_dim = len(embeddings)
        hidden = cell = np.zeros((2, hidden_dim, symbols.shape[1]), embeddings.dtype)
        for t in range(len(symbols)):
            inputs = np.empty(
                (2, embed_dim + hidden_dim + 1, symbols.shape[1]), embeddings.dtype
            )
            inputs[0, :embed_dim], inputs[1, :embed_dim] = (
                embeddings[:, t],
                embeddings[:, -1 - t],
            )
            inputs[:, embed_dim:-1], inputs[:, -1] = hidden, 1
            gates = self.cells @ inputs
            np.tanh(gates, out=gates)
            # The first three gates are sigmoids, computed as (tanh + 1) / 2.
            sigmoids = gates[:, : 3 * hidden_dim]
            sigmoids += 1
            sigmoids *= 0.5
            input_gate, forget_gate, output_gate, candidate = (
                gates[:, n * hidden_dim : (n + 1) * hidden_dim] for n in range(4)
            )
            prev_cell, cell = cell, forget_gate * cell
            cell += input_gate * candidate
            tanh_cell = np.tanh(cell)
            hidden = output_gate * tanh_cell
            yield _LstmStep(inputs, gates, prev_cell, tanh_cell, hidden)

    def _emissions(self, steps: Iterator[_LstmStep]) -> np.ndarray:
        scores = np.stack([self.output @ step.hidden for step in steps])
        return scores[:, 0] + scores[::-1, 1]

    def _sweeps(
        self, emissions: np.ndarray, reduce_op: np.ufunc
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return forward and backward path scores per position and tag, using ``reduce_op``."""

        def accumulate_scores(
            scores: np.ndarray, transitions: np.ndarray
        ) -> np.ndarray:
            path_scores = np.zeros_like(scores)
            batch_transitions = np.repeat(
                transitions[:, :, None], scores.shape[2], axis=2
            )
            for t in range(1, len(scores)):
                reduce_op.reduce(
                    (path_scores[t - 1] + scores[t - 1])[:, None] + batch_transitions,
                    out=path_scores[t],
                )
            return path_scores

        return (
            accumulate_scores(emissions, self.transitions),
            accumulate_scores(emissions[::-1], self.transitions.T)[::-1],
        )

    def _crf_gradients(
        self, emissions: np.ndarray, tags: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute expected minus observed tag and transition counts using forward-backward."""
        alpha, beta = self._sweeps(emissions, np.logaddexp)
        log_z = np.logaddexp.reduce(alpha[-1] + emissions[-1])
        one_hot_tags = (tags[:, None] == np.arange(emissions.shape[1])[:, None]).astype(
            emissions.dtype
        )
        d_emissions = np.exp(alpha + emissions + beta - log_z) - one_hot_tags
        pair_scores = (alpha + emissions)[:-1, :, None] + (emissions + beta - log_z)[
            1:, None
        ]
        pair_marginals = np.exp(pair_scores + self.transitions[:, :, None])
        d_transitions = (
            pair_marginals - one_hot_tags[:-1, :, None] * one_hot_tags[1:, None]
        ).sum(axis=(0, 3))
        return d_emissions / tags.shape[1], d_transitions / tags.shape[1]
