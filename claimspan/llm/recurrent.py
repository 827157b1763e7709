"""A bidirectional GRU with attention pooling, and its gradient (Cho and others, 2014).

It turns each of many short sequences of vectors into one vector. All sequences and both directions
advance together, so a step is a few large array operations. Features run along the rows of an
array and sequences along its columns.
"""

from typing import NamedTuple

import numpy as np

from claimspan.llm.texts import positions_in_runs
from claimspan.llm.word_windows import Runs

# Sequences encoded together: enough to hide the cost of a call, few enough to stay in the cache.
SEQUENCE_BATCH_SIZE = 768
# Attention scores are capped at this, so that their exponentials stay finite in single precision.
MAX_SCORE = 30.0


class Packing(NamedTuple):
    """Sequences laid out step by step: all first items, then all second items, and so on.

    ``sizes`` counts the sequences that reach each step. For each position, ``item`` tells what it
    holds, ``sequence`` whose it is, and ``mirror`` which one is as far from that sequence's end.
    """

    sizes: np.ndarray
    item: np.ndarray
    sequence: np.ndarray
    mirror: np.ndarray

    @classmethod
    def of(cls, starts: np.ndarray, lengths: np.ndarray) -> "Packing":
        """Lay out runs of consecutive items, which must come longest first and not be empty."""
        sizes = np.searchsorted(-lengths, -np.arange(lengths[0]))
        step = np.repeat(np.arange(len(sizes)), sizes)
        sequence = positions_in_runs(sizes)
        mirror = (np.cumsum(sizes) - sizes)[lengths[sequence] - 1 - step] + sequence
        return cls(sizes, starts[sequence] + step, sequence, mirror)

    def steps(self) -> list[tuple[slice, int]]:
        """The positions of each step, and their number."""
        sizes = self.sizes.tolist()
        ends = np.cumsum(self.sizes).tolist()
        return [(slice(end - size, end), size) for end, size in zip(ends, sizes)]


class Encoder(NamedTuple):
    """The weights. Those of the GRU are per direction, for reset, update and candidate in turn."""

    from_input: np.ndarray
    from_state: np.ndarray
    bias: np.ndarray
    to_key: np.ndarray
    query: np.ndarray

    @classmethod
    def random(
        cls, draw: np.random.Generator, n_inputs: int, n_hidden: int
    ) -> "Encoder":
        """Starting weights that keep the variance of what passes through them."""

        def matrix(*shape: int) -> np.ndarray:
            return draw.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

        return cls(
            matrix(2, 3 * n_hidden, n_inputs),
            matrix(2, 3 * n_hidden, n_hidden) / 2,
            np.zeros((2, 3 * n_hidden, 1), np.float32),
            matrix(n_hidden // 2, 2 * n_hidden),
            matrix(n_hidden // 2),
        )


class Encoding:
    """The ``vectors`` of any number of sequences, each a run of ``rows`` of a ``table``."""

    def __init__(
        self,
        weights: Encoder,
        table: np.ndarray,
        rows: np.ndarray,
        runs: Runs,
        keep: bool = False,
    ):
        """Sequences pass a bounded number at a time; ``keep`` holds on to them for ``backward``."""
        self._weights = weights
        self._table = table
        self._passes = []
        self.vectors = np.empty(
            (len(runs.starts), weights.to_key.shape[1]), table.dtype
        )
        longest_first = np.argsort(-runs.lengths.astype(np.int16), kind="stable")
        for first in range(0, len(longest_first), SEQUENCE_BATCH_SIZE):
            chosen = longest_first[first : first + SEQUENCE_BATCH_SIZE]
            packing = Packing.of(*runs.only(chosen))
            looked_up = rows.take(packing.item)
            done = _ForwardPass(weights, table.take(looked_up, axis=0), packing, keep)
            self.vectors[chosen] = done.pooled
            if keep:
                self._passes.append((chosen, looked_up, done))

    def backward(self, d_vectors: np.ndarray) -> tuple[Encoder, np.ndarray]:
        """The gradients of the weights and of the table, given that of ``vectors``."""
        d_weights = Encoder(*map(np.zeros_like, self._weights))
        d_table = np.zeros_like(self._table)
        for chosen, looked_up, done in self._passes:
            more, d_inputs = done.backward(d_vectors[chosen])
            d_weights = Encoder(*map(np.add, d_weights, more))
            for total, column in zip(d_table.T, d_inputs.T):
                total += np.bincount(looked_up, column, len(total))
        return d_weights, d_table


class _ForwardPass:
    """One pass over packed ``inputs``, a row per position. ``pooled`` has a row per sequence."""

    def __init__(
        self, weights: Encoder, inputs: np.ndarray, packing: Packing, keep: bool
    ):
        self._weights = weights
        self._packing = packing
        self._steps = []
        self._inputs = np.stack([inputs, inputs.take(packing.mirror, axis=0)])
        onward, reverse = self._states(keep)
        self._outputs = np.concatenate([onward, reverse.take(packing.mirror, axis=1)])
        self._keys = np.tanh(weights.to_key @ self._outputs)
        appeal = np.exp((weights.query @ self._keys).clip(-MAX_SCORE, MAX_SCORE))
        self._attention = appeal / self._per_sequence(appeal)[packing.sequence]
        self.pooled = self._per_sequence(self._outputs * self._attention).T

    def _states(self, keep: bool) -> np.ndarray:
        weights = self._weights
        hidden = self._weights.from_state.shape[-1]
        states = np.empty((2, hidden, self._inputs.shape[1]), self._inputs.dtype)
        state = np.zeros((2, hidden, self._packing.sizes[0]), states.dtype)
        for positions, size in self._packing.steps():
            previous = state[:, :, :size]
            fed = weights.from_input @ self._inputs[:, positions].mT
            fed += weights.bias
            carried = weights.from_state @ previous
            gates = sigmoid(fed[:, : 2 * hidden] + carried[:, : 2 * hidden])
            reset = gates[:, :hidden]
            update = gates[:, hidden:]
            memory = carried[:, 2 * hidden :]
            candidate = np.tanh(fed[:, 2 * hidden :] + reset * memory)
            state = states[:, :, positions] = candidate + update * (
                previous - candidate
            )
            if keep:
                self._steps.append(
                    (positions, previous, reset, update, memory, candidate)
                )
        return states

    def _per_sequence(self, values: np.ndarray) -> np.ndarray:
        totals = np.zeros((*values.shape[:-1], self._packing.sizes[0]), values.dtype)
        for positions, size in self._packing.steps():
            totals[..., :size] += values[..., positions]
        return totals

    def backward(self, d_pooled: np.ndarray) -> tuple[Encoder, np.ndarray]:
        """The gradients of the weights and of the inputs, given that of ``pooled``."""
        weights = self._weights
        sequence = self._packing.sequence
        mirror = self._packing.mirror
        d_weighted = d_pooled.T.take(sequence, axis=1) * self._attention
        d_score = (
            d_weighted * (self._outputs - self.pooled.T.take(sequence, axis=1))
        ).sum(axis=0)
        d_keys = np.outer(weights.query, d_score) * (1 - self._keys**2)
        d_onward, d_reverse = np.split(d_weighted + weights.to_key.T @ d_keys, 2)
        d_fed, d_from_state = self._back_in_time(
            np.stack([d_onward, d_reverse.take(mirror, 1)])
        )
        d_inputs = d_fed.mT @ weights.from_input
        gradient = Encoder(
            d_fed @ self._inputs,
            d_from_state,
            d_fed.sum(axis=2, keepdims=True),
            d_keys @ self._outputs.T,
            self._keys @ d_score,
        )
        return gradient, d_inputs[0] + d_inputs[1].take(mirror, axis=0)

    def _back_in_time(self, d_states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        from_state = self._weights.from_state
        hidden = d_states.shape[1]
        d_fed = np.empty((2, 3 * hidden, d_states.shape[2]), d_states.dtype)
        d_from_state = np.zeros_like(from_state)
        d_later = d_states[:, :, :0]
        for positions, previous, reset, update, memory, candidate in reversed(
            self._steps
        ):
            d_state = d_states[:, :, positions]
            d_state[:, :, : d_later.shape[2]] += d_later
            d_renewed = d_state * (1 - update)
            d_candidate = d_renewed * (1 - candidate**2)
            d_update = d_renewed * update * (previous - candidate)
            d_memory = d_candidate * reset
            d_carried = np.concatenate(
                [d_memory * (1 - reset) * memory, d_update, d_memory], 1
            )
            d_fed[:, : 2 * hidden, positions] = d_carried[:, : 2 * hidden]
            d_fed[:, 2 * hidden :, positions] = d_candidate
            d_from_state += d_carried @ previous.mT
            d_later = d_state * update + from_state.mT @ d_carried
        return d_fed, d_from_state


def sigmoid(values: np.ndarray) -> np.ndarray:
    """The logistic function, by way of tanh, which cannot overflow."""
    result = np.tanh(values * 0.5)
    result += 1
    result *= 0.5
    return result
