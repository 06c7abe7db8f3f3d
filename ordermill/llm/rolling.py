"""Hashes of any stretch of a byte string, from one running sum."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from ordermill.llm.texts import utf8_bytes

BASE = 0x9E3779B97F4A7C15
#: A random number for each byte value; the seed fixes the hashes for good.
VALUES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def powers(base: int, count: int) -> np.ndarray:
    found = np.full(count, base, np.uint64)
    found[:1] = 1
    return np.cumprod(found, dtype=np.uint64)


class StretchHasher:
    """hash(start, end) of arrays of offsets; equal bytes have equal hashes wherever they stand.

    The hash is a polynomial modulo 2**64: the running sum of VALUES[byte] * BASE**i, taken between
    the offsets and shifted back to the start by the inverse power.
    """

    def __init__(self) -> None:
        self.up = self.down = powers(1, 0)
        self.sums = np.zeros(1, np.uint64)

    def read(self, data: np.ndarray) -> StretchHasher:
        if len(self.up) <= len(data):
            self.up = powers(BASE, 2 * len(data) + 1)
            self.down = powers(pow(BASE, -1, 1 << 64), 2 * len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(VALUES[data] * self.up[: len(data)], out=self.sums[1:])
        return self

    def hash(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.down[: len(self.sums)][start])


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread each value's bits over all 64, one to one."""
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(32)


def word_hashes(texts: pa.Array, separators: np.ndarray, hasher: StretchHasher) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all lower-cased words of the texts, and the place at which each text's begin.

    separators tells for each byte value whether it parts words.
    """
    data, offsets = utf8_bytes(pa.array([text.lower() for text in texts.to_pylist()], pa.string()))
    inside = np.concatenate([[False], ~separators[data], [False]])
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True  # words end with their text
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return hasher.read(data).hash(starts, ends), np.searchsorted(starts, offsets)
