"""A gear hash: a rolling hash of the last 32 bytes, computed for a whole text at once."""

import numpy as np

#: A random number for each byte value.
GEAR = np.random.Generator(np.random.PCG64(20)).integers(0, 1 << 32, 256, np.uint32)


def rolling_hash(codes: np.ndarray) -> np.ndarray:
    """The hash after each byte: every step shifts left by one bit and adds the byte's number.

    A byte leaves the hash after 32 steps, so five doublings of the window give
    what a loop over the bytes would.
    """
    hashes = GEAR[codes]
    for width in (1, 2, 4, 8, 16):
        hashes[width:] += hashes[:-width] << np.uint32(width)
    return hashes
