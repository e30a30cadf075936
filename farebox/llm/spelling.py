"""Group the spelling variants of a corpus's words around their most frequent forms.

Two words are near if one inserted, deleted or replaced character turns one into the other. Such
words share their first or their last half, so each word joins a few lists of words with a common
half. A list is sorted and scanned for each of its words: rows of the edit matrix, three cells
wide, are kept for as many letters as neighbours in the list share. Where a beginning has used up
the edit, all words that begin like it are skipped but for the few that end like the word itself.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.batches import pieces, utf8
from farebox.session import work_area

#: Least length in characters and least count of a word that takes part.
LEAST_LENGTH, LEAST_COUNT = 6, 5
#: A word's form is at least this many times as frequent.
RATIO = 5
#: Words of a list that are scanned at once; longer lists are dealt out in blocks of pairs of parts.
LIST_WORDS = 20_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LETTER = (_LOWER >= 97) & (_LOWER <= 122)
#: First byte of the characters U+00C0 to U+00FF.
_ACCENTED = 0xC3
_SAME = (1, 0, 1)
_AFTER = chr(0x10FFFF)


def words_of(texts: pa.Array) -> pa.Array:
    """All words of the texts: runs of A-Z, a-z and U+00C0 to U+00FF, with only A-Z lower-cased."""
    data, offsets = utf8(texts)
    accented = data == _ACCENTED
    inside = _LETTER[_LOWER[data]] | accented
    inside[1:] |= accented[:-1]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    borders = offsets[:-1][offsets[:-1] < len(data)]
    begins[borders] = inside[borders]
    letters = np.ascontiguousarray(_LOWER[data[inside]])
    ends = np.append(np.flatnonzero(begins[inside]), len(letters)).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends), pa.py_buffer(letters))


def count_words(docs: DataFrame, text: str = "text", least_length: int = LEAST_LENGTH) -> DataFrame:
    """Words of at least ``least_length`` characters and how often (n) they occur in all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text):
            counts = pc.value_counts(words_of(batch.column(text)))
            found = pa.RecordBatch.from_arrays([counts.field("values").cast(pa.string()), counts.field("counts")], names=["word", "n"])
            yield found.filter(pc.greater_equal(pc.utf8_length(found.column("word")), least_length))

    return docs.select(text).mapInArrow(run, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _next_row(row: tuple[int, int, int], letter: str, before: str, here: str, after: str) -> tuple[int, int, int]:
    """Edits between a word's beginning, now one ``letter`` longer, and one letter less of the query, as many, or one more.

    ``row`` holds the edits without that letter; the other letters are those of the query around its place.
    """
    less, same, more = row
    low = less if letter == before else min(less, same) + 1
    mid = same if letter == here else min(same, more, low) + 1
    return low, mid, more if letter == after else min(more, mid) + 1


def near_pairs(words: list[str]) -> Iterator[tuple[int, int]]:
    """Places (i, j), i < j, of all words of a sorted list without repeats that are one edit apart."""
    place, total = {word: i for i, word in enumerate(words)}.get, len(words)
    for i, query in enumerate(words):
        at, size, around = i + 1, len(query), f"\0{query}\0\0"
        common, depth = query, size
        while at < total:
            word = words[at]
            # Rows for the letters that neighbours share stay as they are; on the way from the query they hold no edit.
            while not word.startswith(common):
                depth -= 1
                common = query[:depth]
            letter = word[depth]
            row = _next_row(_SAME, letter, *around[depth:depth + 3])
            begin = common + letter
            # One edit is spent here, so only the rest of the query can follow; all else that begins like this is skipped.
            for column, edits in enumerate(row, depth):
                if edits == 1 and column <= size and (j := place(begin + query[column:])) is not None:
                    yield i, j
            at = bisect_left(words, begin + _AFTER, at + 1)


def _scan_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words, both ways, of lists that come sorted by list and word."""
    columns = ("list", "size", "ending", "word", "n", "part", "own")

    def compare(rows: list[tuple]) -> pa.RecordBatch:
        _, size, ending, *_ = rows[0]
        half, found = size // 2, []
        for i, j in near_pairs([r[3] for r in rows]):
            a, b = rows[i], rows[j]
            # Longer pairs have a list of their own, and so have pairs with a common first half.
            if min(len(a[3]), len(b[3])) > size or (not a[6] and a[5] == b[5]):
                continue
            one, other = (a[3][::-1], b[3][::-1]) if ending else (a[3], b[3])
            if not ending or one[:half] != other[:half]:
                found += [(one, other, b[4]), (other, one, a[4])]
        return pa.RecordBatch.from_arrays(
            [pa.array([f[k] for f in found], t) for k, t in enumerate((pa.string(), pa.string(), pa.int64()))], names=["word", "near", "near_n"])

    held: list[tuple] = []
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in columns)):
            if held and held[-1][0] != row[0]:
                if len(held) > 1:
                    yield compare(held)
                held = []
            held.append(row)
    if len(held) > 1:
        yield compare(held)


def near_words(vocabulary: DataFrame, list_words: int = LIST_WORDS) -> DataFrame:
    """Rows (word, near, near_n) for every word and each word one edit away; ``vocabulary`` has word and n.

    Of two near words the shorter has ``size`` characters. Both have its first half in common, or
    its last. A list of over ``list_words`` words is cut into parts, and each pair of parts meets
    in a task of its own.
    """
    length = F.length("word")
    sizes = F.explode(F.array(length, length - 1)).alias("size")
    half = F.floor(F.col("size") / 2).cast("int")
    kinds = F.explode(F.array(F.lit(False), F.lit(True))).alias("ending")
    entries = vocabulary.select("word", "n", sizes).select("word", "n", "size", kinds).where("size > 1").select(
        "n", "size", "ending", F.when(F.col("ending"), F.reverse("word")).otherwise(F.col("word")).alias("word")).withColumn(
        "half", F.substring("word", F.lit(1), F.when(F.col("ending"), F.col("size") - half).otherwise(half)))
    key = ["size", "ending", "half"]
    parts = entries.groupBy(*key).agg(F.count("*").alias("words")).where("words > 1").withColumn(
        "parts", F.ceil(F.col("words") / list_words).cast("int")).drop("words")
    part = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    placed = entries.join(parts, key).withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    block = F.xxhash64(*key, F.least("part", "other"), F.greatest("part", "other")).alias("list")
    # In the block of a part with itself all words meet; in others only words of different parts.
    return placed.select(block, "size", "ending", "word", "n", "part", (F.col("part") == F.col("other")).alias("own")).repartition(
        "list").sortWithinPartitions("list", "word").mapInArrow(_scan_lists, "word string, near string, near_n bigint")


def _roots(forms: DataFrame) -> DataFrame:
    """The last word (root) that each word's forms lead to. ``forms`` has the columns word and form.

    Counts rise along a chain, so it ends. Each turn doubles the steps that are followed.
    """
    ahead = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = ahead.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        if ahead.where("moved").isEmpty():
            return ahead.select("word", "root")
        ahead = ahead.drop("moved")


def spelling_variants(docs: DataFrame, text: str = "text", least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT,
                      ratio: int = RATIO, list_words: int = LIST_WORDS) -> DataFrame:
    """One row per word of the corpus: word, form, root, n, n_near, form_n.

    Words are runs of Latin letters with A-Z lower-cased, of at least ``least_length`` characters
    and ``least_count`` occurrences (n). ``n_near`` counts the words one edit away. ``form`` is the
    most frequent of them (ties: the first in code-point order) if it occurs at least ``ratio``
    times as often as the word, else null; ``form_n`` is its count. ``root`` follows forms to the
    last and is the word itself if it has none. Null and empty texts hold no words, repeated rows
    count again, and an empty table gives no rows. Other columns are ignored.
    """
    if least_length < 2 or ratio < 2:
        raise ValueError("words need at least two characters, and forms a ratio of at least two")
    spark, folder = docs.sparkSession, work_area(docs.sparkSession, "spelling")
    count_words(docs, text, least_length).where(F.col("n") >= least_count).write.parquet(f"{folder}/vocabulary")
    vocabulary = spark.read.parquet(f"{folder}/vocabulary")
    near = near_words(vocabulary, list_words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    enough = -F.col("best.less") >= ratio * F.col("n")
    vocabulary.join(near, "word", "left").select(
        "word", F.when(enough, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(enough, -F.col("best.less")).alias("form_n")).write.parquet(f"{folder}/forms")
    forms = spark.read.parquet(f"{folder}/forms")
    roots = _roots(forms.where("form is not null"))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
