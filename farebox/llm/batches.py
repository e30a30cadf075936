"""Add columns to a DataFrame from whole texts, one Arrow batch at a time."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Text handled at once, in bytes. A single longer text is handled alone, whole.
PIECE_BYTES = 4_000_000
#: The same where rows pass through whole or bring much with them, so that workers stay small.
SMALL_PIECE_BYTES = 1_000_000


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in a row, and the offset at which each text starts and the last ends.

    A null text counts as empty.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or ends[-1] == ends[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def give_back_memory() -> None:
    """Return free memory to the system: Python workers outlive their tasks and share an executor's limit."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # offered by glibc only
        trim(0)


def pieces(batches: Iterator[pa.RecordBatch], text: str, size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches of about ``size`` bytes of text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = utf8(batch.column(text))[1]
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + size, "right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop
    give_back_memory()


def add_columns(docs: DataFrame, text: str, added: StructType,
                make: Callable[[], Callable[[pa.RecordBatch], list[pa.Array]]], drop: tuple[str, ...] = (),
                size: int = PIECE_BYTES) -> DataFrame:
    """Append the columns ``added``, computed from each batch; the rest passes through.

    ``make`` runs once per task and returns the function that computes the arrays of a batch.
    Input columns named like an added one, and those in ``drop``, are left out. A batch has about
    ``size`` bytes of text.
    """
    kept = [f for f in docs.schema if f.name not in added.names and f.name not in drop]
    schema = StructType([*kept, *added])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute, arrow = make(), to_arrow_schema(added)
        for piece in pieces(batches, text, size):
            arrays = [a if isinstance(a, pa.Array) else pa.array(a, f.type) for a, f in zip(compute(piece), arrow)]
            yield pa.RecordBatch.from_arrays([piece.column(f.name) for f in kept] + [
                a.cast(f.type) for a, f in zip(arrays, arrow)], names=schema.names)

    return docs.mapInArrow(run, schema)


def keep_rows(docs: DataFrame, text: str, make: Callable[[], Callable[[pa.RecordBatch], np.ndarray]]) -> DataFrame:
    """Keep the rows for which the function that ``make`` returns gives true; columns stay."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = make()
        for piece in pieces(batches, text, SMALL_PIECE_BYTES):
            yield piece.filter(pa.array(wanted(piece)))

    return docs.mapInArrow(run, docs.schema)
