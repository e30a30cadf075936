"""Find and remove text of test sets in training documents.

The n-grams of the test items, normalised to plain lower-case words, form a hash set that
every task holds. Each document is scanned once: rolling word-window hashes are looked up in
the set, and each hit is compared word by word. Nothing is shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.llm.batches import SMALL_PIECE_BYTES, add_columns
from farebox.llm.words import Words, windows

#: Words in a window.
WINDOW = 13
#: Bytes of test items that a task holds at once. A larger test set is scanned in several passes.
BLOCK_BYTES = 16_000_000
#: Size of the table that sorts out most windows before the exact look-up, as a power of two.
TABLE_BITS = 20

FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("hits", T.ArrayType(T.StructType([T.StructField(n, T.LongType()) for n in ("word", "end_word", "start", "end")]))),
    T.StructField("item_ids", T.ArrayType(T.StringType())),
])


class NGrams:
    """Exact n-grams of test items by window size, with their sorted hashes and a bit table."""

    def __init__(self, items: list[tuple[str, str]], window: int) -> None:
        self.items: dict[bytes, set[str]] = {}
        words = Words(pa.array([text for _, text in items], pa.string()))
        hashes, by_size = words.hashes(), {}
        for i, (item, _) in enumerate(items):
            first, last = words.first[i], words.first[i + 1]
            size = min(window, last - first)
            for w in range(first, last - size + 1) if size else ():
                self.items.setdefault(words.gram(w, size), set()).add(item)
                by_size.setdefault(int(size), []).append(w)
        self.hashes = {size: np.unique(windows(hashes, size)[found]) for size, found in by_size.items()}
        self.tables = {size: np.bincount(h >> np.uint64(64 - TABLE_BITS), minlength=1 << TABLE_BITS) > 0
                       for size, h in self.hashes.items()}

    def search(self, words: Words) -> tuple[np.ndarray, list[set[str]]]:
        """Per word whether a window covers it, and per text the items found."""
        edges, found = np.zeros(len(words.starts) + 1, np.int64), [set() for _ in range(len(words.offsets) - 1)]
        hashes = words.hashes()
        for size, known in self.hashes.items():
            seen = windows(hashes, size)
            at = np.flatnonzero(self.tables[size][seen >> np.uint64(64 - TABLE_BITS)])
            at = at[words.text_of[at] == words.text_of[at + size - 1]]
            at = at[known[np.minimum(np.searchsorted(known, seen[at]), len(known) - 1)] == seen[at]]
            for w in at:
                if items := self.items.get(words.gram(w, size)):
                    edges[w] += 1
                    edges[w + size] -= 1
                    found[words.text_of[w]] |= items
        return np.cumsum(edges[:-1]) > 0, found


def _scanner(items: list[tuple[str, str]], window: int, text: str):
    def make():
        grams = NGrams(items, window)

        def scan(batch: pa.RecordBatch) -> list:
            words = Words(batch.column(text))
            hit, found = grams.search(words)
            if "hits" in batch.schema.names:  # of an earlier pass
                for i, (spans, earlier) in enumerate(zip(batch.column("hits").to_pylist(), batch.column("item_ids").to_pylist())):
                    for s in spans:
                        hit[words.first[i] + s["word"]:words.first[i] + s["end_word"]] = True
                    found[i] |= set(earlier)
            bounded = np.zeros(len(hit) + 1, bool)
            bounded[words.first] = True
            opens = np.flatnonzero(hit & (np.concatenate([[True], ~hit[:-1]]) | bounded[:-1])) if len(hit) else np.zeros(0, int)
            closes = np.flatnonzero(hit & (np.concatenate([~hit[1:], [True]]) | bounded[1:])) if len(hit) else np.zeros(0, int)
            own = words.text_of[opens]
            first, base = words.first[own], words.offsets[own]
            spans = pa.StructArray.from_arrays(
                [pa.array(x, pa.int64()) for x in (opens - first, closes + 1 - first, words.starts[opens] - base, words.ends[closes] - base)],
                names=["word", "end_word", "start", "end"])
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(opens, words.first), pa.int32()), spans)
            return [np.diff(words.first), lists, [sorted(x) for x in found]]

        return scan

    return make


def find_test_text(docs: DataFrame, tests: DataFrame, text: str = "text", item_id: str = "item_id",
                   test_text: str = "text", window: int = WINDOW) -> DataFrame:
    """Add ``n_words``, ``hits`` and ``item_ids`` to every row of ``docs``.

    A window is ``window`` consecutive words of a test item; an item with fewer words is one
    window, one without words or text is none. ``hits`` are the merged word ranges covered by
    windows, with their offsets in UTF-8 bytes; ``item_ids`` the sorted ids of the items that
    they come from, as text. A null or empty document has no words. Rows and other columns
    stay as they are; columns named like a result column are replaced.
    """
    items = tests.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("id"), F.col(test_text).alias("text")).where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // BLOCK_BYTES) or 1
    docs = docs.drop(*FOUND.names)
    for block in range(blocks):
        part = items if blocks == 1 else items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        rows = [(r["id"], r["text"]) for r in part.toLocalIterator()]
        docs = add_columns(docs, text, FOUND, _scanner(rows, window, text), size=SMALL_PIECE_BYTES)
        if blocks > 1:
            docs = docs.checkpoint()
    return docs


def hit_words() -> Column:
    """Number of words in the ``hits`` of a row."""
    return F.aggregate("hits", F.lit(0).cast("long"), lambda n, s: n + s["end_word"] - s["word"])


def contaminated(share: int = 20) -> Column:
    """Whether test text covers at least one word in ``share``."""
    return (hit_words() > 0) & (share * hit_words() >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, tests: DataFrame, text: str = "text", share: int = 20) -> DataFrame:
    """Drop the documents that test text covers to one word in ``share`` or more; columns stay."""
    return find_test_text(docs, tests, text).where(~contaminated(share)).select(*docs.columns)


def cut_test_text(docs: DataFrame, tests: DataFrame, text: str = "text") -> DataFrame:
    """Cut the covered word ranges out of every text and keep all documents; a null stays null."""
    found = find_test_text(docs, tests, text)

    def make():
        def cut(batch: pa.RecordBatch) -> list:
            out = []
            for value, spans in zip(batch.column(text).to_pylist(), batch.column("hits").to_pylist()):
                if value is not None and spans:
                    data, at, kept = value.encode(), 0, []
                    for s in spans:
                        kept.append(data[at:s["start"]])
                        at = s["end"]
                    value = b"".join([*kept, data[at:]]).decode()
                out.append(value)
            return [out]

        return cut

    return add_columns(found, text, T.StructType([T.StructField("_cut", T.StringType())]), make).withColumn(
        text, F.col("_cut")).select(*docs.columns)
