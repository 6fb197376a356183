"""Hilbert space-filling curve: an ordering of all grid cells in which consecutive cells are adjacent."""

import numpy as np


def hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of coordinates below ``2**bits``, using Skilling's transpose algorithm."""
    if coordinates.shape[1] * bits > 63:
        raise ValueError("a key has room for 63 bits")
    axes = coordinates.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_bit_set = (axis >> bit) & 1 == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask

    keys = np.zeros(len(coordinates), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            # The interleaved bits form a Gray code, which is decoded as each bit is appended.
            keys = (keys << 1) | ((keys ^ (axis >> bit)) & 1)
    return keys
