"""Encode texts piece by piece, with the work done once for pieces that repeat."""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

from farebox.llm.batches import utf8

#: Pieces, and ids of pieces, that are remembered before memory starts afresh.
MOST_PIECES, MOST_IDS = 300_000, 1_500_000


def take_runs(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs ``values[start:start + size]``, one after the other."""
    before = np.cumsum(sizes) - sizes
    return values[np.arange(int(sizes.sum())) + np.repeat(starts - before, sizes)]


#: Kinds of bytes: space, line break, ASCII letter, mark, first byte of what is surely no white space, and other.
_SPACE, _LINE, _LETTER, _MARK, _SOLID, _OTHER = range(6)
#: Neighbours that texts are cut between.
_CUT = np.zeros((6, 6), bool)
_CUT[_LETTER, [_MARK, _LINE]] = _CUT[_MARK, [_LETTER, _LINE]] = True


def _kinds(whole: Iterable[str]) -> np.ndarray:
    """The kind of each byte. Signs in the strings ``whole`` never part from their neighbours."""
    kinds = np.full(256, _OTHER, np.uint8)
    kinds[[*range(33, 127), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]] = _SOLID
    kinds[[b for b in range(33, 127) if not chr(b).isalnum() and b != ord("'") and chr(b) not in "".join(whole)]] = _MARK
    kinds[[*range(65, 91), *range(97, 123)]] = _LETTER
    kinds[32], kinds[10] = _SPACE, _LINE
    return kinds


class PieceEncoder:
    """Ids of many texts. ``encode`` gives the ids of each of a list of pieces.

    Texts are cut before a word's space, between ASCII letters and marks, and before line breaks
    that follow either. Apostrophes and the signs of ``special`` tokens are no such marks. The
    tokenizer's words must not reach across these places.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[array]], special: Iterable[str] = ()) -> None:
        self.encode, self.kinds = encode, _kinds(special)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.ends = array("I"), array("q", [0])

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and the place at which each text's ids start and the last's end."""
        data, offsets = utf8(texts)
        kinds, cut = self.kinds[data], np.zeros(len(data) + 1, bool)
        cut[1:-1] = _CUT[kinds[:-1], kinds[1:]]
        cut[:-2] |= (kinds[:-1] == _SPACE) & (kinds[1:] >= _LETTER) & (kinds[1:] <= _SOLID)
        cut[offsets] = True
        borders = np.flatnonzero(cut)
        if len(borders) < 2:
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        coded = pa.LargeStringArray.from_buffers(len(borders) - 1, pa.py_buffer(borders), pa.py_buffer(data)).dictionary_encode()
        pieces = coded.dictionary.to_pylist()
        if len(self.known) > MOST_PIECES or len(self.ids) > MOST_IDS:
            self._forget()
        new = [p for p in pieces if p not in self.known]
        for piece, ids in zip(new, self.encode(new)):
            self.known[piece] = len(self.known)
            self.ids.extend(ids)
            self.ends.append(len(self.ids))
        found = np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))[coded.indices.to_numpy()]
        ends = np.frombuffer(self.ends, np.int64)  # a view, which goes before more ids are added
        sizes = ends[found + 1] - ends[found]
        before = np.concatenate([[0], np.cumsum(sizes)])
        return take_runs(np.frombuffer(self.ids, np.uint32), ends[found], sizes), before[np.searchsorted(borders, offsets)]
