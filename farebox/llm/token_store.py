"""Store token ids so that any token can be read without decoding those before it.

Ids are split into 8-bit chunks. The first level holds the low chunk of every id, with a bit
that tells whether the id goes on; the next level holds the following chunks of only those.
Counts of set bits at regular steps lead from a place in one level to its place in the next.

A store is a Parquet data set of segments: runs of whole documents in id order, each with its
levels and the borders of its documents. Spark commits the files, so a lost task leaves none.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from farebox.llm.batches import pieces
from farebox.llm.encoding import PieceEncoder

#: Tokens after which a segment is closed. A longer document has a segment of its own.
SEGMENT_TOKENS = 500_000
#: Bits between two entries of a rank directory.
RANK_STEP = 512

SEGMENTS = """part int, part_start bigint, doc_ids array<bigint>, ends array<bigint>,
    codes array<binary>, more array<binary>, ranks array<binary>"""


def pack(ids: np.ndarray) -> tuple[list[bytes], list[bytes], list[bytes]]:
    """Levels of 8-bit codes, continuation bits, and counts of set bits before every RANK_STEP-th."""
    codes, more, ranks = [], [], []
    rest = ids.astype(np.uint32)
    while len(rest) or not codes:
        goes_on = rest > 255
        codes.append((rest & 255).astype(np.uint8).tobytes())
        more.append(np.packbits(goes_on, bitorder="little").tobytes())
        ranks.append(np.concatenate([[0], np.cumsum(goes_on)[RANK_STEP - 1::RANK_STEP]]).astype("<u4").tobytes())
        rest = rest[goes_on] >> 8
    return codes, more, ranks


def unpack(codes: list[bytes], more: list[bytes]) -> np.ndarray:
    """All ids of a segment."""
    ids = np.zeros(0, np.uint32)
    for code, bits in zip(reversed(codes), reversed(more)):
        level = np.frombuffer(code, np.uint8).astype(np.uint32)
        level[np.unpackbits(np.frombuffer(bits, np.uint8), count=len(level), bitorder="little").astype(bool)] |= ids << np.uint32(8)
        ids = level
    return ids


def token_at(codes: list[bytes], more: list[bytes], ranks: list[bytes], place: int) -> int:
    """The id at one place, read from one code and at most RANK_STEP bits a level."""
    value = 0
    for level, (code, bits) in enumerate(zip(codes, more)):
        value |= code[place] << 8 * level
        if not bits[place >> 3] >> (place & 7) & 1:
            break
        start = place // RANK_STEP
        before = int.from_bytes(bits[start * RANK_STEP // 8:place // 8 + 1], "little") & (1 << place - start * RANK_STEP) - 1
        place = int.from_bytes(ranks[level][4 * start:4 * start + 4], "little") + before.bit_count()
    return value


@cache
def _library_encoder(path: str) -> PieceEncoder:
    """Ids by the tokenizers library. A worker keeps the encoder, and what it remembers, for its next task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return PieceEncoder(lambda new: (found.ids for found in tokenizer.encode_batch(new, add_special_tokens=False)),
                        [token.content for token in tokenizer.get_added_tokens_decoder().values()])


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode every text, append ``end_id`` and write all ids in ascending order of ``doc_id``.

    A null or empty text gives only the end id. Repeated rows are all kept. Other columns are
    not stored. The tokenizer's words must end where ``PieceEncoder`` cuts.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, schema = _library_encoder(tokenizer), to_arrow_schema(spark_schema)
        part, done = TaskContext.get().partitionId(), 0
        doc_ids, ends, ids = [], [], array("I")

        def segment() -> pa.RecordBatch:
            levels = pack(np.frombuffer(ids, np.uint32))
            return pa.RecordBatch.from_pylist([dict(zip(schema.names, (part, done, doc_ids, ends, *levels)))], schema=schema)

        for batch in pieces(batches, "text"):
            found, borders = encode(batch.column("text"))
            for doc, start, end in zip(batch.column("doc_id").to_pylist(), borders[:-1].tolist(), borders[1:].tolist()):
                ids.frombytes(found[start:end].tobytes())
                ids.append(end_id)
                doc_ids.append(doc)
                ends.append(len(ids))
                if len(ids) >= SEGMENT_TOKENS:
                    yield segment()
                    done += len(ids)
                    doc_ids, ends, ids = [], [], array("I")
        if doc_ids:
            yield segment()

    spark_schema = docs.sparkSession.createDataFrame([], SEGMENTS).schema
    ordered.mapInArrow(run, spark_schema).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: doc_id, start (ids before it in the store), n_tokens, ids_crc32.

    The checksum covers the ids as little-endian unsigned 32-bit integers.
    """
    store = spark.read.parquet(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, start, doc_ids, ends, codes, more = (batch.column(c)[row].as_py() for c in ("part", "part_start", "doc_ids", "ends", "codes", "more"))
                ids, starts = unpack(codes, more).astype("<u4"), [0, *ends[:-1]]
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([part] * len(ends), pa.int32()), "doc_id": pa.array(doc_ids, pa.int64()),
                    "start": pa.array([start + s for s in starts], pa.int64()),
                    "n_tokens": pa.array([e - s for s, e in zip(starts, ends)], pa.int64()),
                    "ids_crc32": pa.array([zlib.crc32(ids[s:e].tobytes()) for s, e in zip(starts, ends)], pa.int64())})

    docs = store.select("part", "part_start", "doc_ids", "ends", "codes", "more").mapInArrow(
        run, "part int, doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
    # One row per written partition, however many documents there are.
    sizes = store.groupBy("part").agg(F.sum(F.element_at("ends", -1)).alias("size"))
    before = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    return docs.join(before, "part").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
