"""Helpers shared by the text operators: words as hashes, Arrow output in bounded batches, stored tables.

A word is a run of characters other than space and U+0009 to U+000D. These are
the characters at which ``bytes.split`` cuts, and ``bytes.lower`` changes A-Z only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest

from prismark.session import fresh_path

BATCH_VALUES = 1 << 20

_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (one-to-one)."""
    x = (x ^ (x >> np.uint64(31))) * _ODD[0]
    x = (x ^ (x >> np.uint64(29))) * _ODD[1]
    return x ^ (x >> np.uint64(32))


def word_hashes(text: str | None, lower: bool = False) -> np.ndarray:
    """One 64-bit hash for each word of ``text``, in order; null has no words."""
    data = (text or "").encode()
    return np.fromiter(map(xxh3_64_intdigest, (data.lower() if lower else data).split()), np.uint64)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` consecutive words; none for shorter texts."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = words[:n]
    for k in range(1, width):
        out = mix(out) + words[k:k + n]
    return mix(out)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the lower-cased ``width``-word shingles.

    A text with fewer words is one shingle; a text without words has none.
    """
    words = word_hashes(text, lower=True)
    return np.unique(window_hashes(words, min(width, len(words)))) if len(words) else words


class Batches:
    """Collects output columns and hands them over as Arrow batches of bounded size."""

    def __init__(self, **types: pa.DataType):
        self.schema = pa.schema(types)
        self.columns: list[list] = [[] for _ in types]
        self.held = 0

    def add(self, *values, weight: int = 1) -> Iterator[pa.RecordBatch]:
        """Add one row; ``weight`` is its number of values."""
        for column, value in zip(self.columns, values, strict=True):
            column.append(value)
        self.held += weight
        if self.held >= BATCH_VALUES:
            yield from self.flush()

    def flush(self) -> Iterator[pa.RecordBatch]:
        if self.columns[0]:
            arrays = [pa.array(c, t) for c, t in zip(self.columns, self.schema.types)]
            yield pa.RecordBatch.from_arrays(arrays, schema=self.schema)
        self.columns, self.held = [[] for _ in self.columns], 0


def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of Arrow batches as tuples, a few at a time so that long texts aren't all held as Python text."""
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            yield from zip(*(c.to_pylist() for c in batch.slice(start, 256).columns), strict=True)


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` as a table in the shared folder and read it back, so lost executors cost no recomputation."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_columns(df: DataFrame, sources: Sequence[str], outs: dict[str, tuple[T.DataType, pa.DataType]],
                 convert: Callable[..., Sequence[Sequence]]) -> DataFrame:
    """Add or replace the columns ``outs``, named with their types in Spark and Arrow.

    ``convert`` gets the arrays of ``sources`` for a slice of the rows and returns the values of each new column.
    """
    kept = [c for c in df.columns if c not in outs]
    schema = T.StructType([*(df.schema[c] for c in kept), *(T.StructField(c, kind) for c, (kind, _) in outs.items())])
    given, held = [df.columns.index(c) for c in sources], [df.columns.index(c) for c in kept]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (s for batch in batches for s in slices(batch)):
            values = convert(*(part.column(i) for i in given))
            made = [pa.array(v, arrow) for v, (_, arrow) in zip(values, outs.values(), strict=True)]
            yield pa.RecordBatch.from_arrays([*(part.column(i) for i in held), *made], names=schema.names)

    return df.mapInArrow(add, schema)


def slices(batch: pa.RecordBatch, most_rows: int = 2048, most_bytes: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Halves of halves, until each is small or a single row, so that long texts don't meet in memory."""
    n = batch.num_rows
    if n > 1 and (n > most_rows or batch.nbytes > most_bytes):
        yield from slices(batch.slice(0, n // 2), most_rows, most_bytes)
        yield from slices(batch.slice(n // 2), most_rows, most_bytes)
    elif n:
        yield batch
