"""Hilbert curve indexing, which orders a grid so that consecutive cells are always adjacent."""

import numpy as np


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of `coords`.

    Each coordinate has `bits` bits, and a row may have at most 63 bits in total.

    Uses the method of Skilling (2004): from the coarsest level down, undo the curve's reflections
    and axis swaps, then decode the interleaved bits as a Gray code.
    """
    axes = np.array(coords.T, np.int64, order="C")
    if len(axes) * bits > 63:
        raise ValueError("The keys would not fit into 63 bits")
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level) & 1 == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask
    keys = np.zeros(len(coords), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | ((axis >> level) ^ keys) & 1
    return keys
