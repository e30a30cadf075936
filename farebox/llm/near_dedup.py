"""Group near-duplicate documents by MinHash with tensored banding.

Two small collections of minhashes are drawn for each document. Every pair of one value from
each makes a table key, so a few hashes serve many tables. Documents that share a key are
candidates; a link needs the real overlap of their full shingle sets.

Copies with equal sets are one class from the start. Each bucket first compares its members with
one of them, and then with another, which joins nearly all members of large groups. Those still outside the bucket's
largest group are then compared with every member of another group, in blocks of bounded size, by
bitmaps that bound the overlap from above. Only pairs within that bound are written, and their
full sets decide. So no link between members of a bucket is lost, and no task holds a whole bucket.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.batches import SMALL_PIECE_BYTES, pieces
from farebox.llm.components import components
from farebox.llm.words import SPACED, Words, windows
from farebox.session import work_area

#: Words in a shingle, and the least similarity of linked documents in percent.
SHINGLE, SIMILAR = 5, 75
#: Minhashes in each of the two collections. A pair at the least similarity meets in none of the
#: HASHES ** 2 tables with a chance of 2 * 0.25 ** HASHES, 3 in 100,000.
HASHES = 8
#: Members on each side of a block that is compared at once. Sides of equal size copy the fewest
#: rows for the memory of a block.
SIDE = 1_152
#: The ids of so many candidates at most are sent to every executor.
FEW_IDS = 4_000_000
#: Bits of the bitmap that holds, for each slot, whether a set has an odd number of shingles in it.
BITS = 4096

#: Each minhash turns the shingle hashes by its own salt and odd factor.
_SALTS, _FACTORS = np.random.default_rng(20).integers(1, 2**63, (2, 2 * HASHES, 1), dtype=np.uint64)
_FACTORS |= np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def minhashes(shingles: np.ndarray) -> np.ndarray:
    """The least turned hash for each function; none for an empty set."""
    if not len(shingles):
        return np.zeros(0, np.int64)
    blocks = (shingles[i:i + 4096] for i in range(0, len(shingles), 4096))  # stay within the processor's cache
    return np.min([((b ^ _SALTS) * _FACTORS).min(axis=1) for b in blocks], axis=0).view(np.int64)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; one of all words if they are too few."""
    words = Words(texts, SPACED)
    hashes, sets = words.hashes(), []
    runs = _mix(windows(hashes, SHINGLE))
    for first, last in zip(words.first, words.first[1:]):
        if last - first >= SHINGLE:
            sets.append(np.unique(runs[first:last - SHINGLE + 1]))
        else:
            sets.append(_mix(windows(hashes[first:last], last - first) + np.uint64(last - first)) if last > first else runs[:0])
    return sets


def _from_texts(docs: DataFrame, schema: str, columns: Callable[[list[np.ndarray]], list[pa.Array]]) -> DataFrame:
    """The id of each row (id, text) with ``columns`` computed from the shingle sets of a batch."""
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", SMALL_PIECE_BYTES):
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns(shingle_sets(batch.column("text")))], names=names)

    return docs.select("id", "text").mapInArrow(run, schema)


def sketch(docs: DataFrame) -> DataFrame:
    """Per row: id, n_shingles, a digest of the set, and its minhashes."""
    return _from_texts(docs, "id bigint, n_shingles bigint, digest binary, mins array<bigint>", lambda sets: [
        pa.array([len(s) for s in sets], pa.int64()), pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
        pa.array([minhashes(s) for s in sets], pa.list_(pa.int64()))])


def full_sets(docs: DataFrame) -> DataFrame:
    """Per row: id, n_shingles and the whole set."""
    return _from_texts(docs, "id bigint, n_shingles bigint, shingles array<bigint>", lambda sets: [
        pa.array([len(s) for s in sets], pa.int64()), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))])


def texts_of(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows with one of these distinct ids. Texts are shuffled to meet them only if there are very many."""
    return rows.join(F.broadcast(ids) if ids.count() <= FEW_IDS else ids, "id", "left_semi")


def _possible(pairs: DataFrame, bits: DataFrame) -> DataFrame:
    """Pairs (a, b) whose bitmaps, a small part of the sets' size, allow a link."""
    side = lambda name: bits.select(F.col("id").alias(name), F.col("bits").alias(f"{name}_bits"), F.col("n_shingles").alias(f"{name}_n"))
    differ = F.aggregate(F.zip_with("a_bits", "b_bits", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n)
    return pairs.join(side("a"), "a").join(side("b"), "b").where(
        (100 * F.least("a_n", "b_n") >= SIMILAR * F.greatest("a_n", "b_n"))
        & ((100 + SIMILAR) * differ <= (100 - SIMILAR) * (F.col("a_n") + F.col("b_n")))).select("a", "b").distinct()


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) whose full sets overlap enough."""
    side = lambda name: sets.select(F.col("id").alias(name), F.col("shingles").alias(f"{name}_set"), F.col("n_shingles").alias(f"{name}_n"))
    shared = F.size(F.array_intersect("a_set", "b_set"))
    return pairs.join(side("a"), "a").join(side("b"), "b").where(
        (100 * F.least("a_n", "b_n") >= SIMILAR * F.greatest("a_n", "b_n"))
        & (100 * shared >= SIMILAR * (F.col("a_n") + F.col("b_n") - shared))).select("a", "b")


def parities(shingles: np.ndarray) -> bytes:
    """Bitmap of the slots that hold an odd number of shingles.

    Two sets differ in at least as many shingles as their bitmaps differ in bits.
    """
    slots = shingles.view(np.uint64) % np.uint64(BITS)
    return np.packbits((np.bincount(slots.astype(np.int64), minlength=BITS) & 1).astype(bool)).tobytes()


def _with_parities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = (np.asarray(s.values) for s in batch.column("shingles"))
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("n_shingles"), pa.array([np.frombuffer(parities(s), np.int64) for s in sets], pa.list_(pa.int64()))],
                                         names=["id", "n_shingles", "bits"])


def _possible_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of different components whose bitmaps allow a link. Rows come sorted by block."""

    def compare(block: pa.Table) -> pa.RecordBatch:
        ids, sizes, groups = (block[c].to_numpy() for c in ("id", "n_shingles", "component"))
        bits = block["bits"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(ids), -1)
        outside = block["outside"].to_numpy()
        members, found = np.flatnonzero(~outside), []
        for i in np.flatnonzero(outside):
            near = members[(groups[members] != groups[i]) & (100 * np.minimum(sizes[members], sizes[i]) >= SIMILAR * np.maximum(sizes[members], sizes[i]))]
            differ = np.bitwise_count(bits[near] ^ bits[i]).sum(axis=1, dtype=np.int64)
            # A link needs 100 * shared >= SIMILAR * union, where union - shared is the difference.
            near = near[(100 + SIMILAR) * differ <= (100 - SIMILAR) * (sizes[near] + sizes[i])]
            found.append(np.stack([np.minimum(ids[near], ids[i]), np.maximum(ids[near], ids[i])]))
        pairs = np.unique(np.concatenate(found, axis=1), axis=1) if found else np.zeros((2, 0), np.int64)
        return pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in pairs], names=["a", "b"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        blocks = batch.column("block").to_numpy()
        edges = np.flatnonzero(blocks[1:] != blocks[:-1]) + 1
        for start, stop in zip([0, *edges], [*edges, len(blocks)]):
            if held and held[-1].column("block")[0].as_py() != blocks[start]:
                yield compare(pa.Table.from_batches(held))
                held = []
            held.append(batch.slice(start, stop - start))
    if held:
        yield compare(pa.Table.from_batches(held))


def _unjoined_pairs(members: DataFrame, bits: DataFrame) -> DataFrame:
    """Pairs (a, b) that share a bucket but no component, as far as a link is possible.

    ``members`` has the columns key, id and component.
    """
    counts = members.groupBy("key", "component").agg(F.count("*").alias("n"))
    buckets = counts.groupBy("key").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.max("n").alias("most"), F.sum("n").alias("n"))
    # Two members were compared already.
    placed = members.join(buckets.where("n > 2 and most < n"), "key").withColumn("outside", F.col("component") != F.col("main"))
    parts = lambda n, size: F.ceil(n / size).cast("int")
    outer, inner = parts(F.col("n") - F.col("most"), SIDE), parts(F.col("n"), SIDE)
    every, own = lambda n: F.sequence(F.lit(0), n - 1), lambda n: F.array(F.pmod(F.xxhash64("id"), n).cast("int"))
    dealt = lambda rows, first, second: rows.withColumn("first", F.explode(first)).withColumn("second", F.explode(second))
    blocks = dealt(placed.where("outside"), own(outer), every(inner)).unionByName(
        dealt(placed.withColumn("outside", F.lit(False)), every(outer), own(inner)))
    return blocks.select(F.xxhash64("key", "first", "second").alias("block"), "id", "component", "outside").join(bits, "id").repartition(
        "block").sortWithinPartitions("block").mapInArrow(_possible_links, "a bigint, b bigint").distinct()


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Words end at ASCII white space, with A-Z lower-cased. ``component_id`` is the smallest id
    that links reach; ``kept`` marks that document. Texts that are null or without words have an
    empty set and are linked with nothing. Rows that repeat an id are one document: the links of any
    of its texts join all of them. Other columns are ignored. ``docs`` is read twice, as whole sets
    are built only for documents that share a table key.
    """
    spark, folder = docs.sparkSession, work_area(docs.sparkSession, "near-duplicates")
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    sketch(rows).write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")

    full = sketches.where("n_shingles > 0")
    classes = full.groupBy("digest").agg(F.min("id").alias("class_id"))
    leaders = full.join(classes, "digest").where("id = class_id")
    # A table key is shared only where both of its values are, so values of single documents form none.
    values = leaders.select("id", F.posexplode("mins").alias("place", "value")).select("id", "place", F.xxhash64("place", "value").alias("value"))
    known = values.groupBy("value").agg(F.count("*").alias("n")).where("n > 1").select("value")
    values.join(known, "value", "left_semi").write.parquet(f"{folder}/values")
    common = spark.read.parquet(f"{folder}/values")
    keys = common.where(F.col("place") < HASHES).join(common.where(F.col("place") >= HASHES).select("id", F.col("value").alias("other")), "id").select(
        "id", F.xxhash64("value", "other").alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    keys.join(shared, "key").write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")
    members.select("id").distinct().write.parquet(f"{folder}/member-ids")
    full_sets(texts_of(rows, spark.read.parquet(f"{folder}/member-ids"))).where("n_shingles > 0").write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    sets.mapInArrow(_with_parities, "id bigint, n_shingles bigint, bits array<bigint>").write.parquet(f"{folder}/bits")
    bits = spark.read.parquet(f"{folder}/bits")

    # First, most tables share the documents to compare with, so that few different pairs arise. Then
    # each bucket has its own, which joins most of those that the first ones are too unlike.
    of_class = full.select("id", "digest").join(classes, "digest").select("id", "class_id")
    several = of_class.groupBy("id").agg(F.min("class_id").alias("low"), F.max("class_id").alias("high")).where("low < high").select("id")
    of_class.join(several, "id").select(F.col("id").alias("a"), F.col("class_id").alias("b")).write.parquet(f"{folder}/same-ids")
    placed, links = members.withColumn("component", F.col("id")), spark.read.parquet(f"{folder}/same-ids")
    for turn, order in enumerate([F.xxhash64("id"), F.xxhash64("id", "key")]):
        hubs = placed.groupBy("key").agg(F.min_by(F.struct("id", "component"), F.struct(order, "id")).alias("hub"))
        pairs = placed.join(hubs, "key").where("component != hub.component").select(
            F.least("id", "hub.id").alias("a"), F.greatest("id", "hub.id").alias("b")).distinct()
        # Written first, so that sets meet the few pairs left and are not shuffled where these are small.
        _possible(pairs, bits).write.parquet(f"{folder}/pairs-{turn}")
        _similar(spark.read.parquet(f"{folder}/pairs-{turn}"), sets).write.parquet(f"{folder}/links-{turn}")
        links = links.unionByName(spark.read.parquet(f"{folder}/links-{turn}"))
        placed = members.join(components(links), "id", "left").withColumn("component", F.coalesce("component", "id"))
    _unjoined_pairs(placed, bits).write.parquet(f"{folder}/late-pairs")
    _similar(spark.read.parquet(f"{folder}/late-pairs"), sets).write.parquet(f"{folder}/late-links")
    groups = components(links.unionByName(spark.read.parquet(f"{folder}/late-links")))

    grouped = sketches.select("id", "n_shingles", "digest").join(classes, "digest", "left").join(
        groups.withColumnRenamed("id", "class_id"), "class_id", "left")
    component = F.coalesce("component", "class_id", "id")
    return grouped.select(F.col("id").alias("doc_id"), "n_shingles", component.alias("component_id"), (F.col("id") == component).alias("kept"))
