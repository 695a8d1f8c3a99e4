"""Search of documents for passages of test items, by exact pieces and bit-parallel edit distance."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from prismark.llm.words import Batches, rows, window_hashes
from prismark.session import cut_lineage

#: Words of test items that one pass over the documents looks for.
BLOCK_WORDS = 2_000_000


@dataclass
class Items:
    """Test items as word hashes, and their pieces by length: sorted hashes with the item and the place in it."""

    ids: list[int]
    words: list[np.ndarray]
    errors: list[int]
    pieces: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]


def plain_words(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words in lower case without outer punctuation, and their positions among all words."""
    words = [w.strip(b".,;:!?\"'()[]*#$%&|<>-_") for w in (text or "").lower().encode().split()]
    at = np.flatnonzero(np.fromiter(map(len, words), np.int64, len(words)))
    return np.fromiter((xxh3_64_intdigest(words[i]) for i in at.tolist()), np.uint64, len(at)), at


def split_items(texts: list[tuple[int, str | None]], percent: int) -> Items:
    """Cut each item into one piece more than the errors it may have, so that one piece is free of them."""
    items, pieces = Items([], [], [], {}), defaultdict(list)
    for key, text in texts:
        words, _ = plain_words(text)
        if not len(words):
            continue
        errors = len(words) * (100 - percent) // 100
        cuts = np.linspace(0, len(words), errors + 2).astype(int)
        for start, end in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            pieces[end - start].append((int(window_hashes(words[start:end], end - start)[0]), len(items.ids), start))
        items.ids.append(key)
        items.words.append(words)
        items.errors.append(errors)
    for length, found in pieces.items():
        found.sort()
        items.pieces[length] = (np.array([x[0] for x in found], np.uint64), *np.array([x[1:] for x in found]).T)
    return items


def best_match(pattern: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Smallest edit distance, in words, of ``pattern`` to any run of ``text``, and where the first such run ends.

    Myers' algorithm: the column of the distance table is held as the bits of
    two integers, those of its steps up and those of its steps down.
    """
    m = len(pattern)
    where: dict[int, int] = defaultdict(int)
    for i, w in enumerate(pattern.tolist()):
        where[w] |= 1 << i
    full, top = (1 << m) - 1, 1 << (m - 1)
    up, down, score = full, 0, m
    best = (m, 0)
    for j, w in enumerate(text.tolist(), 1):
        match = where.get(w, 0)
        diagonal = (((match & up) + up) ^ up) | match | down
        right_up, right_down = down | (full & ~(diagonal | up)), up & diagonal
        score += bool(right_up & top) - bool(right_down & top)
        right_up, right_down = right_up << 1 & full, right_down << 1 & full
        up, down = right_down | (full & ~(diagonal | right_up)), right_up & diagonal
        best = min(best, (score, j))
    return best


def find_items(text: str | None, items: Items) -> list[tuple[int, int, int, int]]:
    """For each item found in the text: its id, the distance, and the first and last position (excluded) among the words."""
    words, at = plain_words(text)
    spots = defaultdict(list)
    for length, (hashes, item, start) in items.pieces.items():
        windows = window_hashes(words, length)
        low, high = (np.searchsorted(hashes, windows, side) for side in ("left", "right"))
        for i in np.flatnonzero(high > low).tolist():
            for k in range(low[i], high[i]):
                spots[int(item[k])].append(i - int(start[k]))
    out = []
    for k, begins in spots.items():
        pattern, errors = items.words[k], items.errors[k]
        best, reach = None, -1
        for begin in sorted(set(begins)):
            if begin <= reach:
                continue
            # The places where a run of hits can begin or end, read once.
            reach = begin
            for other in begins:
                if reach < other <= begin + len(pattern):
                    reach = other
            low, high = max(0, begin - errors), min(len(words), reach + len(pattern) + errors)
            distance, end = best_match(pattern, words[low:high])
            if distance <= errors and (best is None or distance < best[0]):
                length = len(pattern)
                back, first = best_match(pattern[::-1], words[low:low + end][::-1][:length + errors])
                best = (distance, int(at[low + end - first]), int(at[low + end - 1]) + 1)
        if best:
            out.append((items.ids[k], *best))
    return sorted(out)


def find_leaks(docs: DataFrame, tests: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", percent: int = 80) -> DataFrame:
    """Find the test items whose words occur in a document with at most 100 - ``percent`` hundredths of errors.

    Returns a row for each document and item found in it: the document's id,
    the item's id (``item_id``), ``distance`` (words put in, left out or
    replaced), and ``start`` and ``end`` of the best match as word positions.
    Words are compared in lower case and without outer punctuation. Items and
    documents without words match nothing; items with fewer than five words
    must occur exactly. Item ids are integers.

    The items are sent to the executors in blocks of bounded size, each block
    in a pass over the documents, so their number is not limited.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    chosen = docs.select(F.col(id_col), F.col(text_col).cast("string"))
    schema = f"`{id_col}` {kind}, item_id long, distance int, start int, end int"
    found = None
    for items in _blocks(tests.select(F.col(item_col).cast("long"), F.col(item_text_col).cast("string")), percent):
        def search(batches: Iterator[pa.RecordBatch], items: Items = items) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                out = Batches(**{id_col: batch.schema.field(0).type, "item_id": pa.int64(), "distance": pa.int32(),
                                 "start": pa.int32(), "end": pa.int32()})
                for key, text in rows([batch]):
                    for match in find_items(text, items):
                        yield from out.add(key, *match)
                yield from out.flush()

        more = chosen.mapInArrow(search, schema)
        found = more if found is None else cut_lineage(found.union(more))
    return found if found is not None else docs.sparkSession.createDataFrame([], schema)


def _blocks(tests: DataFrame, percent: int) -> Iterator[Items]:
    held, size = [], 0
    for key, text in tests.toLocalIterator():
        held.append((key, text))
        size += len((text or "").split())
        if size >= BLOCK_WORDS:
            yield split_items(held, percent)
            held, size = [], 0
    if held:
        yield split_items(held, percent)
