"""Static range asymmetric numeral coding (rANS) of token ids in numpy, many interleaved lanes at a time.

Token ``i`` of a block belongs to lane ``i % lanes``; all lanes take one step
together, so a step is a few array operations.  A lane's state is a 64-bit
number kept in [2**31, 2**63) by moving 32-bit words to or from the block's
word list.
"""

from __future__ import annotations

import numpy as np

SCALE_BITS = 20
LANES = 1024
#: Steps between two checkpoints, from each of which decoding can start.
CHECKPOINT_STEPS = 256
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_SCALE = np.uint64(SCALE_BITS)
_MASK = np.uint64((1 << SCALE_BITS) - 1)


def frequency_table(counts: np.ndarray) -> np.ndarray:
    """Scale token counts to whole shares of 2**SCALE_BITS, at least 1 for every token of the vocabulary."""
    total, room = max(int(counts.sum()), 1), (1 << SCALE_BITS) - len(counts)
    if room < 0:
        raise ValueError("the vocabulary is larger than the coding scale")
    shares = 1 + np.floor(counts.astype(np.float64) / total * room).astype(np.int64)
    shares[int(np.argmax(counts))] += (1 << SCALE_BITS) - shares.sum()
    return shares.astype(np.uint32)


class Coder:
    """Encodes and decodes blocks of ids under one shared frequency table."""

    def __init__(self, shares: np.ndarray):
        self.shares = shares.astype(np.uint64)
        self.starts = np.concatenate(([0], np.cumsum(self.shares)[:-1])).astype(np.uint64)
        self.symbols = np.repeat(np.arange(len(shares), dtype=np.uint32), shares)

    def encode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(words, states, offsets)``: the word list, and for each checkpoint the lanes' states and its place in the words."""
        steps = -(-len(ids) // LANES)
        state, parts, states, sizes = np.full(LANES, _LOW), [], [], []
        written = 0
        for step in range(steps - 1, -1, -1):
            symbols = ids[step * LANES:(step + 1) * LANES]
            share, x = self.shares[symbols], state[:len(symbols)]
            full = x >= share << np.uint64(63 - SCALE_BITS)
            if full.any():
                parts.append(x[full].astype(np.uint32))
                written += len(parts[-1])
                x = np.where(full, x >> _WORD, x)
            quotient = x // share
            state[:len(symbols)] = (quotient << _SCALE) + (x - quotient * share) + self.starts[symbols]
            if step % CHECKPOINT_STEPS == 0:
                states.append(state.copy())
                sizes.append(written)
        words = np.concatenate(parts[::-1]) if parts else np.zeros(0, np.uint32)
        return words, np.array(states[::-1], np.uint64).reshape(-1, LANES), written - np.array(sizes[::-1], np.int64)

    def decode(self, words: np.ndarray, states: np.ndarray, offsets: np.ndarray, n: int, first: int = 0,
               last: int | None = None) -> np.ndarray:
        """The ids from checkpoint ``first`` up to ``last`` (default: the block's end) of a block of ``n`` ids."""
        begin = first * CHECKPOINT_STEPS * LANES
        end = n if last is None else min(n, last * CHECKPOINT_STEPS * LANES)
        if begin >= end:
            return np.zeros(0, np.uint32)
        ids, state, at = np.empty(end - begin, np.uint32), states[first].copy(), int(offsets[first])
        for start in range(begin, end, LANES):
            x = state[:min(LANES, end - start)]
            slot = x & _MASK
            symbols = self.symbols[slot]
            ids[start - begin:start - begin + len(x)] = symbols
            x = self.shares[symbols] * (x >> _SCALE) + slot - self.starts[symbols]
            empty = np.flatnonzero(x < _LOW)
            x[empty] = (x[empty] << _WORD) | words[at:at + len(empty)]
            at += len(empty)
            state[:len(x)] = x
        return ids
