"""Words of a text as 64-bit hashes, computed on whole arrays of bytes."""

from __future__ import annotations

import numpy as np

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
BASE = np.uint64(0x9E3779B97F4A7C15)
LONG = 1 << 12


def powers(base: int, count: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64."""
    return np.concatenate([[np.uint64(1)], np.cumprod(np.full(max(count - 1, 0), base, np.uint64))])[:count]


POWERS = powers(int(BASE), LONG)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers evenly; equal numbers stay equal."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end of every word of a UTF-8 text; words end at ASCII white space and A-Z count as a-z."""
    codes = np.frombuffer(data.lower(), np.uint8)
    inside = ~IS_SPACE[codes]
    turns = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = turns[::2], turns[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64), starts, ends
    sizes = ends - starts
    codes = codes[inside].astype(np.uint64) + np.uint64(1)
    firsts = np.cumsum(sizes) - sizes
    scale = POWERS if sizes.max() < LONG else powers(int(BASE), int(sizes.max()))
    values = codes * scale[np.arange(len(codes)) - np.repeat(firsts, sizes)]
    return mixed(np.add.reduceat(values, firsts) + sizes.astype(np.uint64)), starts, ends
