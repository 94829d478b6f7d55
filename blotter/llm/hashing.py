"""Stable 64-bit hashes of words and sliding windows of words."""

import numpy as np
import xxhash

# The odd multipliers of the SplitMix64 generator.
GOLDEN, MIX_1, MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def hash_words(text: str) -> np.ndarray:
    """Split text on ASCII whitespace and hash each word, preserving order."""
    words = text.encode().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def hash_windows(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute an order-sensitive hash of each sliding window; the high bits are the best mixed."""
    num_windows = max(len(values) - window_size + 1, 0)
    hashes = np.full(num_windows, window_size, np.uint64)
    for offset in range(window_size):
        hashes += values[offset : offset + num_windows]
        hashes *= GOLDEN
    return hashes


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser, so each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * MIX_1
    values = (values ^ (values >> 27)) * MIX_2
    return values ^ (values >> 31)
