"""Words of many texts at once, as byte ranges with hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from farebox.llm.batches import utf8

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE, _STEP = np.uint64(0x100000001B3), np.uint64(0x9E3779B97F4A7C15)

#: Bytes inside words, after A-Z is lower-cased: digits, a-z and all of non-ASCII characters.
PLAIN = np.zeros(256, bool)
PLAIN[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True
#: Bytes inside words that only ASCII white space ends.
SPACED = np.ones(256, bool)
SPACED[[32, *range(9, 14)]] = False


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(max(n - 1, 0), base, np.uint64)]), dtype=np.uint64)


class Words:
    """Words of a batch of texts: the longest runs of the given bytes, A-Z lower-cased."""

    def __init__(self, texts: pa.Array, inner: np.ndarray = PLAIN) -> None:
        self.inner = inner
        data, self.offsets = utf8(texts)
        self.data = _LOWER[data]
        inside = np.concatenate([[False], self.inner[self.data], [False]])
        edge = inside[1:] != inside[:-1]
        # Where one text ends in a word and the next begins with one, both edges coincide.
        joint = np.unique(self.offsets[1:-1])
        joint = joint[inside[joint] & inside[joint + 1]] if len(joint) else joint
        self.starts = np.union1d(np.flatnonzero(edge & inside[1:]), joint)
        self.ends = np.union1d(np.flatnonzero(edge & inside[:-1]), joint)
        self.first = np.searchsorted(self.starts, self.offsets)  # per text, its first word
        self.text_of = np.repeat(np.arange(len(texts)), np.diff(self.first))

    def hashes(self) -> np.ndarray:
        sizes = self.ends - self.starts
        if not len(sizes):
            return np.zeros(0, np.uint64)
        firsts = np.cumsum(sizes) - sizes
        within = np.arange(int(sizes.sum())) - np.repeat(firsts, sizes)
        letters = self.data[self.inner[self.data]].astype(np.uint64) + np.uint64(1)
        return np.add.reduceat(letters * _powers(_BASE, int(sizes.max()))[within], firsts)

    def gram(self, word: int, size: int) -> bytes:
        return b" ".join(self.data[self.starts[w]:self.ends[w]].tobytes() for w in range(word, word + size))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words, text borders ignored."""
    n = len(hashes) - size + 1
    total = np.zeros(max(n, 0), np.uint64)
    for k, power in enumerate(_powers(_STEP, size)):
        total += hashes[k:k + n] * power if n > 0 else total
    return total ^ (total >> np.uint64(31))
