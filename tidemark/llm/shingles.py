"""Hashes of word runs for whole batches of texts at once.

A batch is one flat array of 64-bit word hashes and the offsets of its texts.
Sums and products wrap around at 64 bits, which makes them polynomial hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xD6E8FEB86659FD93)


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts of a list column, and where each text starts (and the last ends)."""
    offsets = column.offsets.to_numpy().astype(np.int64)
    return column.flatten().to_numpy().view(np.uint64), offsets - offsets[0]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of hashes, so that their order is random."""
    x = (x ^ (x >> np.uint64(32))) * MIX
    return x ^ (x >> np.uint64(29))


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of the ``length`` words from each position; too few words are left at the end."""
    count = max(0, len(hashes) - length + 1)
    out = np.zeros(count, dtype=np.uint64)
    for i in range(length):
        out *= BASE
        out += hashes[i: i + count]
    return mixed(out)


def starts(offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions where ``length`` words of one text begin, and the text's number for each."""
    counts = np.maximum(0, np.diff(offsets) - length + 1)
    text = np.repeat(np.arange(len(counts)), counts)
    first = np.cumsum(counts) - counts
    return np.arange(len(text)) - first[text] + offsets[text], text
