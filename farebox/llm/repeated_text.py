"""Remove long passages that occur more than once anywhere in a corpus.

A byte goes if a string of SPAN bytes that covers it also starts somewhere else. Comparing all
suffixes of a corpus is out of reach, so strings meet by anchors: the 32-byte string with the
least hash inside a SPAN-byte string is the same wherever that string occurs. Only strings whose
anchor occurs twice are compared, next to each other in sorted order, by prefix polynomial
hashes, which give the hash of any string of a text from two entries.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.batches import pieces, utf8
from farebox.session import work_area

#: Bytes in a repeated string, and in an anchor.
SPAN, ANCHOR = 400, 32
#: Occurrences of an anchor that one group compares, about; more are dealt out by their hashes.
GROUP = 200
#: Hashes that a task sorts at once, about.
SORTED = 2_000_000

_BASE, _MIX = 0x9E3779B97F4A7C15, np.uint64(0xD6E8FEB86659FD93)
_INVERSE = pow(_BASE, -1, 2**64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(32))


class Powers:
    """Powers of the hash base and of its inverse, kept between texts and grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def prefix(self, data: np.ndarray) -> np.ndarray:
        """Polynomial hashes of all prefixes."""
        if len(data) >= len(self.up):
            steps = lambda base: np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(2 * len(data), base, np.uint64)]))
            self.up, self.down = steps(_BASE), steps(_INVERSE)
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.up[:len(data)])])

    def strings(self, prefix: np.ndarray, size: int) -> np.ndarray:
        """Hash of the string of ``size`` bytes at every position."""
        return _mixed((prefix[size:] - prefix[:-size]) * self.down[:len(prefix) - size])


def running_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours, in linear time from minima within blocks."""
    n = len(values)
    blocks = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:n] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n - width + 1], ahead[width - 1:n])


def string_anchors(data: np.ndarray, powers: Powers) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Prefix hashes, the anchor hash of each SPAN-byte string, and all 32-byte hashes."""
    prefix = powers.prefix(data)
    hashes = powers.strings(prefix, ANCHOR)
    return prefix, running_minimum(hashes, SPAN - ANCHOR + 1), hashes


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for batch in pieces(batches, "text"):
        data, ends = utf8(batch.column("text"))
        yield batch, [data[a:b] for a, b in zip(ends, ends[1:])]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text: its length, digest, and anchors; those in the text twice are listed twice."""
    powers = Powers()
    for batch, texts in _texts(batches):
        anchors = []
        for data in texts:
            if len(data) < SPAN:
                anchors.append([])
                continue
            _, least, hashes = string_anchors(data, powers)
            found = np.unique(least)
            place = np.minimum(np.searchsorted(found, hashes), len(found) - 1)
            times = np.bincount(place[found[place] == hashes], minlength=len(found))
            anchors.append(np.concatenate([found, found[times > 1]]).view(np.int64))
        yield pa.RecordBatch.from_arrays([
            batch.column("id"), pa.array([len(d) for d in texts], pa.int64()),
            pa.array([hashlib.sha256(d.tobytes()).hexdigest() for d in texts]), pa.array(anchors, pa.list_(pa.int64()))],
            names=["id", "n_bytes", "sha256", "anchors"])


def _repeats(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes occur twice, and which have occurred before."""
    order = hashes.argsort(kind="stable")
    same = hashes[order[1:]] == hashes[order[:-1]]
    twice, again = np.zeros(len(hashes), bool), np.zeros(len(hashes), bool)
    again[order[1:][same]] = True
    twice[order[:-1][same]] = True
    return twice | again, again


def _covered(ids: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Id, start and end of the byte ranges that strings at these places cover."""
    if not len(ids):
        return ids, places, places
    gap = np.diff(places)
    firsts = np.flatnonzero(np.append(True, (ids[1:] != ids[:-1]) | (gap < 0) | (gap > SPAN)))
    return ids[firsts], places[firsts], places[np.append(firsts[1:], len(places)) - 1] + SPAN


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of the SPAN-byte strings at every wanted anchor, each string once for many texts.

    Strings that occur twice among the texts at hand are settled here: their ranges go out
    without hashes, and only their first occurrence goes on to meet the strings of other tasks.
    However common a string is, the group that compares it gets a few rows from each task.
    """
    powers, runs, size = Powers(), [], 0

    def combined() -> pa.RecordBatch:
        hashes = np.concatenate([r[4] for r in runs])
        lengths = np.array([len(r[4]) for r in runs])
        ends = np.cumsum(lengths)
        twice, again = _repeats(hashes)
        at = np.flatnonzero(twice)
        run = np.searchsorted(ends, at, "right")
        ids, starts = np.array([r[2] for r in runs]), np.array([r[3] for r in runs])
        rows = [(doc, doc, start, end, None, None) for doc, start, end in zip(
            *(x.tolist() for x in _covered(ids[run], at - (ends - lengths)[run] + starts[run])))]
        for (anchor, n, doc, start, found), end in zip(runs, ends.tolist()):
            left = np.flatnonzero(~again[end - len(found):end])
            if not len(left):
                continue
            if n == 1:
                rows.append((anchor, doc, start, None, None if len(left) == len(found) else left.astype(np.uint32).tobytes(), found[left].tobytes()))
                continue
            part = (found[left] >> np.uint64(20)) % np.uint64(n)
            for p in np.unique(part).tolist():
                dealt = left[part == p]
                rows.append((anchor ^ p * 0x1E3779B97F4A7C15 % 2**63, doc, start, None, dealt.astype(np.uint32).tobytes(), found[dealt].tobytes()))
        types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["key", "id", "start", "end", "at", "hashes"])

    for batch, texts in _texts(batches):
        for doc, data, wanted, parts in zip(batch.column("id").to_pylist(), texts, *(batch.column(c).to_pylist() for c in ("wanted", "parts"))):
            prefix, least, _ = string_anchors(data, powers)
            whole = powers.strings(prefix, SPAN)
            starts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
            stops, split = np.append(starts[1:], len(least)), dict(zip(wanted, parts))
            for start, stop, anchor in zip(starts.tolist(), stops.tolist(), least[starts].view(np.int64).tolist()):
                if n := split.get(anchor):
                    runs.append((anchor, n, doc, start, whole[start:stop].copy()))
                    size += stop - start
            if size > SORTED:
                yield combined()
                runs, size = [], 0
    if runs:
        yield combined()


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Byte ranges covered by strings whose hash occurs twice. Rows come sorted by key."""

    def compare(rows: list[tuple]) -> pa.RecordBatch:
        hashes = np.frombuffer(b"".join(r[4] for r in rows), np.uint64)
        lengths = [len(r[4]) // 8 for r in rows]
        places = np.concatenate([(np.frombuffer(at, np.uint32).astype(np.int64) if at else np.arange(n)) + start
                                 for (_, _, start, at, _), n in zip(rows, lengths)])
        twice, _ = _repeats(hashes)
        return ranges(*_covered(np.repeat([r[1] for r in rows], lengths)[twice], places[twice]))

    def ranges(*columns) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["id", "start", "end"])

    rows, size = [], 0
    for batch in batches:
        settled = pc.is_null(batch.column("hashes"))
        yield ranges(*(batch.filter(settled).column(c) for c in ("id", "start", "end")))
        batch = batch.filter(pc.invert(settled))
        for row in zip(*(batch.column(c).to_pylist() for c in ("key", "id", "start", "at", "hashes"))):
            if size > SORTED and row[0] != rows[-1][0]:
                yield compare(rows)
                rows, size = [], 0
            rows.append(row)
            size += len(row[4]) // 8
    if rows:
        yield compare(rows)


def repeated_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """The scan of all texts (id, n_bytes, sha256, copied) and the repeated ranges (id, spans).

    ``copied`` marks texts of at least SPAN bytes that another row repeats in full; all of their
    bytes are repeated, and only one of them takes part in the comparison with other texts.
    """
    folder = work_area(docs.sparkSession, "repeated-text")
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    texts.mapInArrow(_scan, "id bigint, n_bytes bigint, sha256 string, anchors array<bigint>").write.parquet(f"{folder}/scan")
    scan = docs.sparkSession.read.parquet(f"{folder}/scan")
    copies = scan.where(F.col("n_bytes") >= SPAN).groupBy("sha256").agg(F.min("id").alias("leader"), (F.count("*") > 1).alias("copied"))
    leaders = scan.join(copies, (scan["id"] == copies["leader"]) & (scan["sha256"] == copies["sha256"])).select("id", F.explode("anchors").alias("anchor"))
    twice = leaders.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    wanted = leaders.distinct().join(twice, "anchor").groupBy("id").agg(
        F.collect_list("anchor").alias("wanted"), F.collect_list(F.ceil(F.col("n") / GROUP).cast("int")).alias("parts"))
    texts.join(wanted, "id").mapInArrow(_strings, "key bigint, id bigint, start bigint, end bigint, at binary, hashes binary").repartition("key").sortWithinPartitions(
        "key").mapInArrow(_repeated, "id bigint, start bigint, end bigint").write.parquet(f"{folder}/ranges")
    ranges = docs.sparkSession.read.parquet(f"{folder}/ranges").groupBy("id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    return scan.join(copies.select("sha256", "copied"), "sha256", "left").select("id", "n_bytes", "sha256", F.coalesce("copied", F.lit(False)).alias("copied")), ranges


def _union(spans: list[dict]) -> list[list[int]]:
    merged: list[list[int]] = []
    for span in sorted((s["start"], s["end"]) for s in spans):
        if merged and span[0] <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], span[1])
        else:
            merged.append(list(span))
    return merged


def remove_repeated(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans and ``kept``, the bytes left.

    All strings are judged on the input, also those inside one document; none crosses documents.
    A null or empty text has no bytes. Rows that repeat a text lose all of it if it has SPAN bytes
    or more. ``kept`` is binary, since a range may begin or end inside a character; it is null
    where nothing was removed. Ids should be unique. Other columns are ignored.
    """
    scan, ranges = repeated_spans(docs, doc_id, text)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in _texts(batches):
            removed, counts, kept = [], [], []
            for data, spans in zip(texts, batch.column("spans").to_pylist()):
                stay, merged = np.ones(len(data), bool), _union(spans)
                for a, b in merged:
                    stay[a:b] = False
                removed.append(int(len(data) - stay.sum()))
                counts.append(len(merged))
                kept.append(data[stay].tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(removed, pa.int64()), pa.array(counts, pa.int64()), pa.array(kept, pa.binary())],
                                             names=["id", "n_removed", "n_spans", "kept"])

    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    partly = texts.join(ranges.join(scan.where("copied").select("id"), "id", "left_anti"), "id").mapInArrow(
        cut, "id bigint, n_removed bigint, n_spans bigint, kept binary")
    return scan.join(partly, "id", "left").select(
        F.col("id").alias("doc_id"), "n_bytes", F.when(F.col("copied"), F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(F.col("copied"), 1).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
        F.when(F.col("copied"), F.lit(b"")).otherwise(F.col("kept")).alias("kept"), "sha256")
