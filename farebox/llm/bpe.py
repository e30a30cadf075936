"""Byte-level BPE: texts to token ids and back, with a public tokenizer file.

A word's parts and the ranks of neighbouring parts lie in two plain lists. Each step scans the
ranks for the minimum, joins that pair and refreshes the ranks beside it. Words repeat, so each
worker keeps the ids of the pieces between spaces that it has met.
"""

from __future__ import annotations

import heapq
import json
import os
from array import array
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from farebox.llm.batches import SMALL_PIECE_BYTES, add_columns
from farebox.llm.encoding import PieceEncoder, take_runs

#: Splits text into words before merging; each merge stays inside a word.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Parts from which a heap finds the next pair, so that a very long word stays cheap.
LONG_WORD = 256
NO_PAIR = 1 << 60


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in the vocabulary: printable ones for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


class Codec:
    """Encoder and decoder of one tokenizer file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary, letters = spec["model"]["vocab"], byte_letters()
        self.of_byte = [vocabulary[letters[b]] for b in range(256)]
        self.merges, self.merged = {}, []
        for rank, (left, right) in enumerate(spec["model"]["merges"]):
            self.merges[vocabulary[left] << 32 | vocabulary[right]] = rank
            self.merged.append(vocabulary[left + right])
        of_letter = {letter: b for b, letter in letters.items()}
        self.bytes_of = {i: bytes(of_letter[c] for c in token) for token, i in vocabulary.items()}
        self.special = {t["content"]: array("I", [t["id"]]) for t in spec["added_tokens"]}
        self.bytes_of |= {ids[0]: token.encode() for token, ids in self.special.items()}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")").split
        self.words = regex.compile(WORD_PATTERN).findall

    def encode_word(self, word: str) -> array:
        parts, merges = [self.of_byte[b] for b in word.encode()], self.merges
        ranks = [merges.get(a << 32 | b, NO_PAIR) for a, b in zip(parts, parts[1:])]
        if len(parts) > LONG_WORD:
            return self._encode_long(parts, ranks)
        while ranks and (least := min(ranks)) != NO_PAIR:
            at = ranks.index(least)
            parts[at] = joined = self.merged[least]
            del parts[at + 1], ranks[at]
            if at:
                ranks[at - 1] = merges.get(parts[at - 1] << 32 | joined, NO_PAIR)
            if at < len(ranks):
                ranks[at] = merges.get(joined << 32 | parts[at + 1], NO_PAIR)
        return array("I", parts)

    def _encode_long(self, parts: list[int], ranks: list[int]) -> array:
        """The same merges in the same order, with linked parts and a heap of pairs."""
        n = len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(r, i, parts[i], parts[i + 1]) for i, r in enumerate(ranks) if r != NO_PAIR]
        heapq.heapify(heap)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if parts[i] != left or j >= n or parts[j] != right:
                continue
            parts[i], parts[j], after[i] = self.merged[rank], -1, after[j]
            if after[j] < n:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n and (r := self.merges.get(parts[a] << 32 | parts[b])) is not None:
                    heapq.heappush(heap, (r, a, parts[a], parts[b]))
        return array("I", [p for p in parts if p >= 0])

    def encode(self, text: str) -> array:
        ids = array("I")
        for piece in self.split_special(text):
            if special := self.special.get(piece):
                ids.extend(special)
                continue
            for word in self.words(piece):
                ids.extend(self.encode_word(word))
        return ids

    def byte_runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The bytes of all tokens in a row, and where those of each id start and how many they are."""
        tokens = [self.bytes_of.get(i, b"") for i in range(max(self.bytes_of) + 1)]
        sizes = np.array([len(t) for t in tokens])
        return np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(sizes) - sizes, sizes


def tokenizer_path(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer file in ``folder``, which defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@cache
def _encoder(path: str) -> PieceEncoder:
    """The encoder of a tokenizer file. A worker keeps it, and what it remembers, for its next task."""
    codec = Codec(path)
    return PieceEncoder(lambda new: map(codec.encode, new), codec.special)


@cache
def _byte_runs(path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of a tokenizer file's tokens. A worker keeps them, and not the file, for its next task."""
    return Codec(path).byte_runs()


def encode(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of each text; a null or empty text has none. Other columns stay."""

    def make():
        encoder = _encoder(tokenizer)

        def run(batch: pa.RecordBatch) -> list:
            found, borders = encoder(batch.column(text))
            return [pa.ListArray.from_arrays(pa.array(borders.astype(np.int32)), pa.array(found.view(np.int32)))]

        return run

    return add_columns(docs, text, T.StructType([T.StructField(ids, T.ArrayType(T.IntegerType()))]), make, size=SMALL_PIECE_BYTES)


def decode(encoded: DataFrame, tokenizer: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """Add the text that each list of ids stands for; bytes that are no UTF-8 become U+FFFD."""
    added = T.StructType([T.StructField(text, T.StringType())])
    kept = [f for f in encoded.schema if f.name != text]

    def run(batches):
        data, starts, sizes = _byte_runs(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                lists = pc.fill_null(part.column(ids), [])
                found = lists.flatten().to_numpy()
                ends = np.concatenate([[0], np.cumsum(sizes[found])])[np.concatenate([[0], np.cumsum(pc.list_value_length(lists))])]
                letters = take_runs(data, starts[found], sizes[found])
                texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lists), [None, pa.py_buffer(ends), pa.py_buffer(letters)])
                try:
                    decoded = texts.cast(pa.string())
                except pa.ArrowInvalid:  # ids that break a character apart
                    decoded = pa.array([t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([part.column(f.name) for f in kept] + [decoded], names=[*(f.name for f in kept), text])

    return encoded.mapInArrow(run, T.StructType([*kept, *added]))
