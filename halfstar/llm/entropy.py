"""Sliding-window Shannon entropy of a string, computed from incrementally updated counts.

A window of w characters with counts c has log2(w) - sum(c log2 c) / w bits per character. Sliding
it decrements one count and increments another, so the sum changes by two lookup table entries.
A cumulative sum of these deltas gives every window's entropy at a cost independent of w.
"""

import numpy as np

# Fixed-point resolution in bits. Integer terms avoid floating-point drift in the cumulative sum.
_UNIT = 2.0**-32
_WINDOWS_AT_ONCE = 1 << 20


def window_entropies(symbols: np.ndarray, width: int) -> np.ndarray:
    """Return the entropy in bits per symbol of each `width`-byte window, by start offset."""
    starts = range(0, len(symbols) - width + 1, _WINDOWS_AT_ONCE)
    chunks = (symbols[start : start + _WINDOWS_AT_ONCE + width - 1] for start in starts)
    return np.concatenate(
        [np.zeros(0), *(_sliding_entropies(chunk, width) for chunk in chunks)]
    )


def _sliding_entropies(symbols: np.ndarray, width: int) -> np.ndarray:
    counts = np.arange(width + 1)
    deltas = np.diff(
        np.rint(counts * np.log2(np.maximum(counts, 1)) / _UNIT).astype(np.int64)
    )
    before_entry, after_exit = _window_symbol_counts(symbols, width)
    sums = np.cumsum(deltas[before_entry])[width - 1 :]
    sums[1:] -= np.cumsum(deltas[after_exit])[: len(sums) - 1]
    return np.log2(width) - sums * _UNIT / width


def _window_symbol_counts(
    symbols: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each symbol's count in the window just before it enters and just after it exits."""
    order = np.argsort(symbols, kind="stable")
    positions = np.arange(len(symbols))
    keys = symbols[order].astype(np.int64) * (len(symbols) + width) + order
    before_entry = np.empty_like(order)
    after_exit = np.empty_like(order)
    before_entry[order] = positions - np.searchsorted(keys, keys - width + 1)
    after_exit[order] = np.searchsorted(keys, keys + width) - positions - 1
    return before_entry, after_exit
