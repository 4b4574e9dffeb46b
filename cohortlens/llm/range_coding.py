"""Static range asymmetric numeral system over token ids, in numpy.

One table of frequencies is shared by all blocks. A block interleaves many coder states: token i belongs to state
i modulo the number of states, so that each step encodes or decodes one token per state as a few vector operations.
Checkpoints record the states and the read position at some steps, from which decoding can start as well.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SCALE_BITS = 20
_SCALE = 1 << SCALE_BITS
_LOWEST = np.uint64(1 << 31)  # states stay in [2^31, 2^63) and give off 32 bits at a time
_WORD = np.uint64(32)
_LOW_WORD = np.uint64(0xFFFFFFFF)
_BITS = np.uint64(SCALE_BITS)

MOST_STATES = 4096


class FrequencyTable:
    """Frequencies of all symbols, scaled to sum to 2^SCALE_BITS; each symbol that occurs keeps at least 1."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = frequencies.astype(np.uint64)
        self.starts = np.concatenate([[0], np.cumsum(frequencies)[:-1]]).astype(np.uint64)
        self._symbols: np.ndarray | None = None

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> FrequencyTable:
        present = counts > 0
        n_present = int(present.sum())
        if n_present >= _SCALE:
            raise ValueError("more than {} different symbols".format(_SCALE))
        share = counts / max(1, counts.sum())
        scaled = np.where(present, np.maximum(1, np.floor(share * (_SCALE - n_present))), 0).astype(np.int64)
        scaled[int(np.argmax(counts))] += _SCALE - scaled.sum()
        return cls(scaled)

    @property
    def symbols(self) -> np.ndarray:
        """The symbol of each of the 2^SCALE_BITS slots."""
        if self._symbols is None:
            self._symbols = np.repeat(np.arange(len(self.frequencies), dtype=np.uint32), self.frequencies.astype(np.int64))
        return self._symbols


@dataclass
class EncodedBlock:
    """words: the 32-bit stream; states: one row per checkpoint; positions: words read before each checkpoint."""

    n_symbols: int
    words: np.ndarray
    states: np.ndarray
    positions: np.ndarray
    steps_between: int


def encode(symbols: np.ndarray, table: FrequencyTable, steps_between: int = 256) -> EncodedBlock:
    """Encode a block; every symbol must occur in the table. Checkpoint k stands before step k * steps_between."""
    n_states = min(MOST_STATES, max(1, len(symbols) // 64))
    n_steps = -(-len(symbols) // n_states)
    state = np.full(n_states, _LOWEST)
    given: list[np.ndarray] = []
    n_given = 0
    checkpoints = []
    for step in reversed(range(n_steps)):
        own = symbols[step * n_states : (step + 1) * n_states]
        frequency, x = table.frequencies[own], state[: len(own)]
        full = x >= frequency << np.uint64(31 - SCALE_BITS + 32)
        word = (x[full] & _LOW_WORD).astype("<u4")
        given.append(word)
        n_given += len(word)
        x = np.where(full, x >> _WORD, x)
        quotient = x // frequency
        state[: len(own)] = (quotient << _BITS) + (x - quotient * frequency) + table.starts[own]
        if step % steps_between == 0:
            checkpoints.append((state.copy(), n_given))
    checkpoints.reverse()
    words = np.concatenate(given[::-1]) if given else np.empty(0, "<u4")
    states = np.array([s for s, _ in checkpoints], np.uint64).reshape(len(checkpoints), n_states)
    return EncodedBlock(len(symbols), words, states, np.array([n_given - n for _, n in checkpoints], np.int64), steps_between)


def decode(block: EncodedBlock, table: FrequencyTable, checkpoint: int = 0, n_checkpoints: int | None = None) -> np.ndarray:
    """Symbols of a block from a checkpoint on, up to n_checkpoints later or to its end."""
    if not block.n_symbols:
        return np.empty(0, np.uint32)
    n_states = block.states.shape[1]
    last = len(block.positions) if n_checkpoints is None else min(len(block.positions), checkpoint + n_checkpoints)
    first_step = checkpoint * block.steps_between
    end = min(block.n_symbols, last * block.steps_between * n_states)
    out = np.empty(end - first_step * n_states, np.uint32)
    state, position = block.states[checkpoint].copy(), int(block.positions[checkpoint])
    slot_mask = np.uint64(_SCALE - 1)
    for at in range(0, len(out), n_states):
        x = state[: len(out) - at]
        slot = x & slot_mask
        symbol = table.symbols[slot]
        out[at : at + n_states] = symbol
        x = table.frequencies[symbol] * (x >> _BITS) + slot - table.starts[symbol]
        low = np.flatnonzero(x < _LOWEST)
        x[low] = x[low] << _WORD | block.words[position : position + len(low)].astype(np.uint64)
        position += len(low)
        state[: len(x)] = x
    return out
