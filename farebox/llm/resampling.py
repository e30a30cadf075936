"""Draw the documents that look most like a target text, by importance weights with random noise.

Runs of one to three words fall into a fixed number of buckets. A bucket's gain tells how much more
often the target uses it than the documents do, and a document's weight is the sum over its runs.
Gumbel noise, a fixed function of the id, turns the highest scores into a weighted sample without
repeats. The score of the last document drawn is found by counting: each job counts the rows above
several thresholds and so narrows the range, first of scores and then of tied ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.llm.batches import add_columns, pieces
from farebox.llm.words import Words
from farebox.session import work_area

#: Buckets that runs of words are counted in, and the longest run.
BUCKETS, LONGEST_RUN = 10_000, 3
#: Share of documents drawn, in percent, and the fewest words of a document that may be drawn.
SHARE, LEAST_WORDS = 5, 20
#: Thresholds that one job counts for.
THRESHOLDS = 15

#: Zero bytes whose effect on a checksum is tabulated; longer runs of them take several steps.
_TABLED = 256
_START = np.uint32(0xFFFFFFFF)


def _zero_byte_tables() -> np.ndarray:
    """What n further zero bytes make of a CRC-32 register, for n from 0 and each byte of the register.

    The register is linear: the results of its four bytes, xor-ed, are the result of the whole.
    """
    step = np.array([zlib.crc32(bytes([b]), 0xFFFFFFFF) for b in range(256)], np.uint32) ^ _START
    tables = [np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32)[:, None])]
    for _ in range(_TABLED):
        tables.append((tables[-1] >> np.uint32(8)) ^ step[tables[-1] & np.uint32(255)])
    return np.stack(tables)


_ZEROS = _zero_byte_tables()


def _after_zeros(registers: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """CRC-32 registers after as many zero bytes as ``sizes`` says for each."""
    flat, once = _ZEROS.ravel(), np.minimum(sizes, _TABLED)
    place, out = once * 1024, np.zeros(len(registers), np.uint32)
    for byte in range(4):
        out ^= flat[place + 256 * byte + ((registers >> np.uint32(8 * byte)) & np.uint32(255))]
    if (more := np.flatnonzero(sizes > _TABLED)).size:
        out[more] = _after_zeros(out[more], sizes[more] - _TABLED)
    return out


def _own_registers(words: Words, sizes: np.ndarray) -> np.ndarray:
    """What each word's bytes make of an empty register."""
    letters = words.data[words.inner[words.data]]
    firsts = np.cumsum(sizes) - sizes
    after = np.repeat(firsts + sizes, sizes) - np.arange(len(letters))
    found = np.bitwise_xor.reduceat(_ZEROS[np.minimum(after, _TABLED), 0, letters], firsts) if len(sizes) else np.zeros(0, np.uint32)
    for w in np.flatnonzero(sizes > _TABLED):
        found[w] = zlib.crc32(letters[firsts[w]:firsts[w] + sizes[w]], 0xFFFFFFFF) ^ 0xFFFFFFFF
    return found


def word_runs(texts: pa.Array) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Words per text and, for each length of runs, the text and the bucket of every run.

    A bucket is the CRC-32 of the run's bytes, words joined by one space, modulo BUCKETS.
    """
    words = Words(texts)
    sizes = words.ends - words.starts
    own, runs = _own_registers(words, sizes), []
    register = _after_zeros(np.full(len(sizes), _START), sizes) ^ own
    for length in range(1, LONGEST_RUN + 1):
        firsts = words.text_of[:len(register)]
        within = firsts == words.text_of[length - 1:]
        runs.append((firsts[within], (register[within] ^ _START) % np.uint32(BUCKETS)))
        # A space joins the next word; its bytes act on an empty register, zero bytes on what came before.
        register = _after_zeros(register[:-1] ^ np.uint32(32), sizes[length:] + 1) ^ own[length:]
    return np.diff(words.first), runs


def run_counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How many runs of words of all texts fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in pieces(batches, text):
            for _, buckets in word_runs(batch.column(text))[1]:
                counts += np.bincount(buckets, minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(counts)], names=["bucket", "n"])

    totals = np.zeros(BUCKETS, np.int64)
    for row in docs.select(text).mapInArrow(run, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[row.bucket] = row.n
    return totals


def bucket_gains(docs: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target and in the documents, rounded down."""
    of_target, of_docs = target.astype(float) + 1, docs.astype(float) + 1
    return np.floor(1000 * np.log(of_target * (float(docs.sum()) + BUCKETS) / (of_docs * (float(target.sum()) + BUCKETS)))).astype(np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``n_features`` (runs of words) and ``weight`` (the sum of their gains); drop the text."""

    def make():
        def run(batch: pa.RecordBatch) -> list[np.ndarray]:
            n_words, runs = word_runs(batch.column(text))
            found = [np.zeros(len(n_words)), np.zeros(len(n_words))]
            for texts, buckets in runs:
                found[0] += np.bincount(texts, minlength=len(n_words))
                found[1] += np.bincount(texts, gains[buckets], len(n_words))
            return [n_words.astype(np.int64), *(f.astype(np.int64) for f in found)]

        return run

    added = T.StructType([T.StructField(name, T.LongType()) for name in ("n_words", "n_features", "weight")])
    return add_columns(docs, text, added, make, drop=(text,))


def gumbel_noise(doc_id: str, seed: int) -> Column:
    """Thousandths of Gumbel noise that depends on the id and the seed only."""
    hashed = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col(doc_id).cast("string")), 256), 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((hashed + 0.5) / 4294967296)))


def kth_largest(rows: DataFrame, value: Column, k: int) -> int:
    """The k-th largest of at least k whole numbers. Every job counts all rows and narrows the range."""
    low, high = rows.agg(F.min(value), F.max(value)).first()
    while low < high:
        steps = sorted({low - (low - high) * i // (THRESHOLDS + 1) for i in range(1, THRESHOLDS + 1)} - {low} | {high})
        counts = rows.agg(*[F.count_if(value >= F.lit(step)) for step in steps]).first()
        reached = [step for step, n in zip(steps, counts) if n >= k]
        low, high = max(reached, default=low), min((step for step in steps if step not in reached), default=high + 1) - 1
    return low


def resample(docs: DataFrame, target: DataFrame, share: int = SHARE, least_words: int = LEAST_WORDS, seed: int = 42,
             doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, n_features, weight, score, rank.

    Of the documents with at least ``least_words`` words, ``share`` percent (rounded down) with the
    highest scores are drawn; equal scores go by the smaller id. ``rank`` counts them from 1 and is
    null for all others. Null and empty texts have no runs and weigh nothing. A null id has no
    score and is never drawn. Rows that repeat an id are drawn each for itself. Both tables may be
    empty, and other columns are ignored. Ids are whole numbers.
    """
    spark, folder = docs.sparkSession, work_area(docs.sparkSession, "resampling")
    gains = bucket_gains(run_counts(docs, text), run_counts(target, text))
    named = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    weigh(named, gains).withColumn("score", F.col("weight") + gumbel_noise("doc_id", seed)).write.parquet(f"{folder}/scores")
    scores = spark.read.parquet(f"{folder}/scores")

    able = scores.where((F.col("n_words") >= least_words) & F.col("score").isNotNull())
    wanted, columns = share * able.count() // 100, ["doc_id", "n_features", "weight", "score"]
    if not wanted:
        return scores.select(*columns, F.lit(None).cast("long").alias("rank"))
    score, turned_id = F.col("score"), F.bitwise_not("doc_id")  # turned ids are largest for the smallest id
    last = kth_largest(able, score, wanted)
    tied = able.where(score == last)
    last_id = kth_largest(tied, turned_id, wanted - able.where(score > last).count())
    drawn = (F.col("n_words") >= least_words) & score.isNotNull() & ((score > last) | (score == last) & (turned_id >= last_id))

    # Ids of a partition's rows begin with its number, and partitions follow the order.
    scores.where(drawn).repartitionByRange(F.desc("score"), "doc_id").sortWithinPartitions(F.desc("score"), "doc_id").select(
        *columns, F.monotonically_increasing_id().alias("at")).write.parquet(f"{folder}/drawn")
    part = F.shiftright("at", 33).alias("part")
    ordered = spark.read.parquet(f"{folder}/drawn").select("*", part)
    counts = ordered.groupBy("part").agg(F.count("*").alias("n"))
    before = counts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    rank = F.col("before") + F.col("at") - F.shiftleft("part", 33) + 1
    ranked = ordered.join(before, "part").select(*columns, F.when(rank <= wanted, rank).alias("rank"))
    return ranked.unionByName(scores.where(~F.coalesce(drawn, F.lit(False))).select(*columns, F.lit(None).cast("long").alias("rank")))
