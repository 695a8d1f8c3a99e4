"""Removal of passages that an earlier document already holds, by level-wise doubling of window lengths."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prismark.llm.words import Batches, rows, stored, window_hashes, word_hashes

#: The first level's windows have more than half as many words, and at most this many.
FIRST_WORDS = 7


def window_lengths(min_words: int) -> list[int]:
    """Lengths of the levels: each about twice the one before, ending at ``min_words``."""
    lengths = [min_words]
    while lengths[0] > FIRST_WORDS:
        lengths.insert(0, -(-lengths[0] // 2))
    return lengths


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             min_words: int = 13) -> DataFrame:
    """Remove each word covered by a ``min_words``-word window that also starts in a document with a smaller id.

    Returns one row per row of ``docs``: the id, ``n_words``, ``removed`` (spans
    of word positions, ends excluded) and ``kept_text`` (the other words, joined
    by one space). Words are compared as they are. Windows are judged on the
    input, not on what is left. Ids are integers. Null and empty texts have no
    words; a text shorter than a window keeps all; rows without an id keep all
    and are compared with nothing; rows that share an id count as one document.

    Only windows that occur in two documents at one length are extended to
    twice that length, until ``min_words`` is reached. At the shorter lengths a
    document sends, of all windows within each longer one, only that with the
    smallest hash: equal long windows choose equal short ones.
    """
    ids = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    lengths = window_lengths(min_words)
    shared = None
    for level, length in enumerate(lengths):
        longer = lengths[min(level + 1, len(lengths) - 1)]
        before = lengths[level - 1] if level else None
        source = ids.where("id is not null")
        source = source.join(shared, "id") if level else source.withColumn("shared", F.lit(None).cast("array<long>"))
        found = source.mapInArrow(lambda it, a=before, b=length, c=longer: _candidates(it, a, b, c),
                                  "id long, win long")
        same = Window.partitionBy("win")
        earlier = F.col("id") > F.col("lo") if length == min_words else F.col("lo") < F.col("hi")
        shared = stored(found.withColumn("lo", F.min("id").over(same)).withColumn("hi", F.max("id").over(same))
                        .where(earlier).groupBy("id").agg(F.collect_set("win").alias("shared")), "shared-windows")
    out = ids.join(shared, "id", "left").mapInArrow(
        lambda it: _cut(it, min_words),
        "id long, n_words long, removed array<struct<start: int, end: int>>, kept_text string")
    return out.withColumnRenamed("id", id_col)


def _chosen(windows: np.ndarray, count: int) -> np.ndarray:
    """The smallest of each ``count`` consecutive hashes."""
    n = max(0, len(windows) - count + 1)
    out = windows[:n]
    for k in range(1, count):
        out = np.minimum(out, windows[k:k + n])
    return out


def _candidates(batches: Iterator[pa.RecordBatch], before: int | None, length: int,
                longer: int) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"id": pa.int64(), "win": pa.int64()})
    held: list[tuple[np.ndarray, np.ndarray]] = []
    size = 0
    for key, text, shared in rows(batches):
        words = word_hashes(text)
        windows = window_hashes(words, length)
        found = _chosen(windows, longer - length + 1)
        if before is not None:
            parts = _chosen(window_hashes(words, before), length - before + 1)
            alive = windows[np.isin(parts, np.array(shared, np.int64).view(np.uint64))]
            found = found[np.isin(found, alive)]
        found = np.unique(found)
        held.append((np.full(len(found), key, np.int64), found.view(np.int64)))
        size += len(found)
        if size >= 1 << 18:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*held)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*held)], schema=schema)


def _cut(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    span = pa.struct({"start": pa.int32(), "end": pa.int32()})
    out = Batches(id=pa.int64(), n_words=pa.int64(), removed=pa.list_(span), kept_text=pa.string())
    for key, text, shared in rows(batches):
        words = (text or "").encode().split()
        covered = np.zeros(len(words) + 1, np.int64)
        if shared:
            starts = np.flatnonzero(np.isin(window_hashes(word_hashes(text), min_words),
                                            np.array(shared, np.int64).view(np.uint64)))
            np.add.at(covered, starts, 1)
            np.add.at(covered, starts + min_words, -1)
        gone = np.cumsum(covered)[:len(words)] > 0
        edges = np.flatnonzero(np.diff(gone, prepend=False, append=False))
        spans = [{"start": int(a), "end": int(b)} for a, b in zip(edges[::2], edges[1::2])]
        kept = b" ".join(w for w, x in zip(words, gone.tolist()) if not x).decode()
        yield from out.add(key, len(words), spans, kept, weight=1 + len(kept) // 8)
    yield from out.flush()
