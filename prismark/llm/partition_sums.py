"""Sums of fixed-size arrays over all rows of a table, added up on the executors first."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def partition_sum(df: DataFrame, add: Callable[[Iterator[pa.RecordBatch]], np.ndarray]) -> np.ndarray | None:
    """Sum over partitions of the array that ``add`` makes of a partition's batches.

    Each partition gives one array of the same size. They are added in groups
    on the executors, so the driver gets about as many arrays as the square
    root of the number of partitions. Null if there are no partitions.
    """
    schema = "total binary"

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _row(add(batches))

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = _total(x for b in batches for x in b.column(0))
        if total is not None:
            yield _row(total)

    sums = df.mapInArrow(first, schema)
    groups = max(1, isqrt(df.rdd.getNumPartitions()))
    return _total(r.total for r in sums.repartition(groups).mapInArrow(again, schema).toLocalIterator())


def _row(total: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([total.astype(np.float64).tobytes()], pa.binary())], names=["total"])


def _total(parts) -> np.ndarray | None:
    total = None
    for part in parts:
        value = np.frombuffer(part.as_py() if isinstance(part, pa.Scalar) else bytes(part))
        total = value.copy() if total is None else total + value
    return total
