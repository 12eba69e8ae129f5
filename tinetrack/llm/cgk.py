"""CGK random-walk embedding of edit distance into Hamming distance, with bit sampling.

At each step the walk emits the current symbol, and a random bit indexed by step and symbol decides
whether it advances. Walks over two strings quickly resynchronise after an edit, so their outputs
have a small Hamming distance (Chakraborty, Goldenberg and Koucky, 2016). A key is the hash of a
random subset of output positions. As in Zhang and Zhang's EmbedJoin (2017), walks are truncated
and started at multiple offsets of the indexed string.
"""

import numpy as np

# Steps per walk, steps sampled per key, and maximum bytes read per walk.
STEPS = 30
SAMPLED_STEPS = 24
MAX_READ_SYMBOLS = 16

# Bytes are mapped to 32 symbols, enough to keep lowercase letters and the space distinct.
ALPHABET_SIZE = 32

# Key layout, from low to high bits: sampled symbol count, step count, hash of the samples.
_COUNT_MASK = ALPHABET_SIZE**2 - 1
_STEP_SHIFT = 10
_HASH_SHIFT = 16
_STEP_MASK = (1 << _HASH_SHIFT) - 1 - _COUNT_MASK


class RandomWalk:
    """A random CGK embedding with a fixed subset of sampled steps."""

    def __init__(self, rng: np.random.Generator):
        self.moves_on = rng.random((STEPS, ALPHABET_SIZE)) < 0.5
        self.sampled = rng.permutation(STEPS) < SAMPLED_STEPS
        hash_codes = rng.integers(1 << 41, size=(STEPS, ALPHABET_SIZE)) << _HASH_SHIFT

        # Precompute each symbol's total contribution to the key until the walk advances past it.
        key_deltas = np.zeros((STEPS + 1, ALPHABET_SIZE), np.int64)
        for step in reversed(range(STEPS)):
            remaining_delta = np.where(self.moves_on[step], 0, key_deltas[step + 1])
            key_deltas[step] = (
                hash_codes[step] * self.sampled[step]
                + (1 << _STEP_SHIFT)
                + remaining_delta
            )
        key_deltas += key_deltas >> _HASH_SHIFT > 0
        # Extend the table to pairs of consecutive symbols to halve the number of lookups.
        next_step = np.arange(STEPS + 1)[:, None] + (
            (key_deltas & _STEP_MASK) >> _STEP_SHIFT
        )
        self._table = (key_deltas[:, :, None] + key_deltas[next_step]).ravel()

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Compute the key of each window (column) returned by :func:`read_windows`."""
        keys = self._table.take(windows[0])
        for pair in windows[1:]:
            table_idx = keys & _STEP_MASK
            table_idx |= pair
            keys += self._table.take(table_idx, mode="wrap")
        return keys


def encode_symbol_pairs(data: np.ndarray) -> np.ndarray:
    """Encode each byte and its successor as a symbol pair, zero-padding for reads past the end."""
    symbols = np.append(
        data & (ALPHABET_SIZE - 1), np.zeros(MAX_READ_SYMBOLS + 1, np.uint8)
    ).astype(np.uint16)
    return symbols[:-1] * ALPHABET_SIZE + symbols[1:]


def read_windows(pairs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return the symbol pairs a walk can read from each start offset, one window per column."""
    return pairs.take(starts + np.arange(0, MAX_READ_SYMBOLS, 2)[:, None]).astype(
        np.int64
    )


def count_sampled_symbols(keys: np.ndarray) -> np.ndarray:
    """Return the number of window symbols that each key depends on."""
    return keys & _COUNT_MASK


def hash_to_slots(keys: np.ndarray, table_size: int) -> np.ndarray:
    """Map each key to a hash table slot. ``table_size`` must be a power of two."""
    return (keys >> _HASH_SHIFT) & (table_size - 1)
