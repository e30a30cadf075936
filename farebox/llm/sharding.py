"""Deal documents out to shards so that every shard has the mixture of the whole.

The rows of each source are shuffled by a seeded hash and numbered. A row's number over its
source's size is its place on a line from 0 to 1, on which every source is spread evenly. Read in
that order and cut into equal runs, the rows give shards whose counts differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Slices in which the rows of a source, and then all rows, are numbered. Only one count per slice
#: meets in a task.
SLICE_BITS = 10
GOLDEN = (5**0.5 - 1) / 2


def _numbered(rows: DataFrame, group: list[str], slice_of: Column, order: list[str], name: str) -> DataFrame:
    """Number the rows of each group from 0, slice by slice. Slices must follow ``order``."""
    keys = [*group, "slice"]
    sliced = rows.withColumn("slice", slice_of)
    counts = sliced.groupBy(*keys).agg(F.count("*").alias("n"))
    before = counts.select(*keys, (F.sum("n").over(Window.partitionBy(*group).orderBy("slice")) - F.col("n")).alias("before"))
    within = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return sliced.join(before, keys).withColumn(name, F.col("before") + within - 1).drop("slice", "before")


def assign_shards(docs: DataFrame, shards: int, doc_id: str = "doc_id", source: str = "source", seed: int = 42) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (the place in the shard, from 0) to every row.

    Shards differ by one row at most, and a source's rows in them by a few. The result depends on
    the rows and the seed only. A null source is a source of its own; repeated rows are dealt out
    each for itself; with fewer rows than shards some stay empty. Other columns stay, but columns
    named shard or slot are replaced. Drop wide columns first if only the numbers are wanted: all
    columns are shuffled twice.
    """
    kept = [f for f in docs.schema if f.name not in ("shard", "slot")]
    hashed = [f.name for f in kept if isinstance(f.dataType, T.AtomicType)]
    rows = docs.select(F.struct(*[f.name for f in kept]).alias("row"), F.xxhash64(source).alias("source"),
                       F.xxhash64(F.lit(seed), doc_id, *hashed).alias("turn"))
    total, top_bits = rows.count(), lambda hashed: F.shiftright(hashed, 64 - SLICE_BITS)
    sizes = _numbered(rows.groupBy("source").agg(F.count("*").alias("size")), [], top_bits("source"), ["source"], "number")
    ranked = _numbered(rows, ["source"], top_bits("turn"), ["turn"], "rank")
    # Multiples of the golden ratio give each source an offset of its own, so that small ones spread evenly too.
    offset = F.pmod(F.col("number") * GOLDEN, F.lit(1.0))
    line = ranked.join(sizes, "source").withColumn("place", (F.col("rank") + offset) / F.col("size"))
    ordered = _numbered(line, [], F.floor(F.col("place") * 2**SLICE_BITS), ["place", "source", "rank"], "at")
    shard = F.expr(f"at * {int(shards)} div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {int(shards) - 1}) div {int(shards)}")
    return ordered.withColumn("shard", shard).select("row.*", F.col("shard").cast("int").alias("shard"), (F.col("at") - first).alias("slot"))


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write each shard to a folder of its own (``shard=0`` and so on), each file in order of slots."""
    assigned.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
