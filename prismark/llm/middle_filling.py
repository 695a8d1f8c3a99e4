"""Texts rearranged for learning to fill in the middle, moved as compressed frames.

A text is cut into a prefix, a middle and a suffix, which are put in another order behind marks. Texts are stored as
independent zstandard frames with the number of code points up to the end of each. A cut decompresses the one frame
that it falls in; the others move as they are. Frames in a row are one zstandard stream, so any reader can open them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prismark.llm.words import with_columns

PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")
FRAME_UNITS = 1 << 14

FRAMES = T.StructType([T.StructField("ends", T.ArrayType(T.LongType())), T.StructField("data", T.ArrayType(T.BinaryType()))])
ARROW_FRAMES = pa.struct([("ends", pa.list_(pa.int64())), ("data", pa.list_(pa.binary()))])


def pack(texts: Sequence[str]) -> dict:
    """The texts one after another as frames of at most ``FRAME_UNITS`` code points; empty ones take none."""
    press, ends, data = zstandard.ZstdCompressor(level=3), [0], []
    for text in texts:
        for start in range(0, len(text), FRAME_UNITS):
            part = text[start:start + FRAME_UNITS]
            ends.append(ends[-1] + len(part))
            data.append(press.compress(part.encode()))
    return {"ends": ends[1:], "data": data}


def parts(frames: dict) -> Iterator[bytes]:
    """The text's UTF-8 bytes, a frame at a time."""
    return map(zstandard.ZstdDecompressor().decompress, frames["data"])


def unpack(frames: dict) -> str:
    return b"".join(parts(frames)).decode()


def join(pieces: Sequence[dict]) -> dict:
    """Frames of several texts as those of one; nothing is decompressed."""
    ends, data = [], []
    for piece in pieces:
        before = ends[-1] if ends else 0
        ends += [before + e for e in piece["ends"]]
        data += piece["data"]
    return {"ends": ends, "data": data}


def select(frames: dict, start: int, end: int) -> dict:
    """Frames of the code points from ``start`` to ``end``; only frames that a cut falls in are decompressed."""
    chosen, before = [], 0
    for stop, data in zip(frames["ends"], frames["data"]):
        low, high = max(start, before), min(end, stop)
        if low < high:
            whole = (low, high) == (before, stop)
            chosen.append({"ends": [stop - before], "data": [data]} if whole
                          else pack([unpack({"data": [data]})[low - before:high - before]]))
        before = stop
    return join(chosen)


def rearrange(frames: dict, form: str, start: int | None, end: int | None) -> dict:
    """Frames of the text in the given form; ``start`` and ``end`` bound the middle."""
    if form == "plain":
        return frames
    units = max(frames["ends"], default=0)
    prefix, middle, suffix = select(frames, 0, start), select(frames, start, end), select(frames, end, units)
    p, s, m = (pack([mark]) for mark in MARKS)
    return join([p, prefix, s, suffix, m, middle] if form == "psm" else [s, suffix, p, prefix, m, middle])


def restore(text: str, form: str) -> str:
    """The text that was rearranged. No part holds a mark, so each mark is found once."""
    if form == "plain":
        return text
    first, second = (SUFFIX, MIDDLE) if form == "psm" else (PREFIX, MIDDLE)
    one, rest = text[len(PREFIX):].split(first)
    two, middle = rest.split(second)
    return one + middle + two if form == "psm" else two + middle + one


def store_frames(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace the text by ``frames``, ``units`` (its code points) and ``marked`` (whether it holds a mark); null is empty."""
    text = F.coalesce(text_col, F.lit(""))
    held = docs.withColumns({"units": F.length(text).cast("long"), "marked": F.greatest(*(F.contains(text, F.lit(m)) for m in MARKS))})
    return with_columns(held, [text_col], {"frames": (FRAMES, ARROW_FRAMES)},
                        lambda texts: [[pack([t or ""]) for t in texts.to_pylist()]]).drop(text_col)


def fill_in_middle(stored: DataFrame, draws: Sequence[Column], plain_percent: int = 10, spm_percent: int = 20) -> DataFrame:
    """Rearrange stored texts: ``form``, ``prefix_chars``, ``middle_chars`` and ``output``, the new text's frames.

    ``draws`` are four whole numbers from 0 for each row. The first two place
    the cuts, each anywhere in the text; the third leaves a text plain, the
    fourth puts the suffix first (``spm``, else ``psm``). Empty texts and those
    that hold a mark stay plain, and their lengths are null. Columns of the
    results' names are replaced; repeated rows stay.
    """
    one, two, plain, order = draws
    cuts = [d % (F.col("units") + 1) for d in (one, two)]
    form = F.when((F.col("units") == 0) | F.col("marked") | (plain % 100 >= 100 - plain_percent), "plain").when(
        order % 100 < spm_percent, "spm").otherwise("psm")
    placed = stored.withColumns({"form": form, "prefix_chars": F.least(*cuts), "middle_chars": F.greatest(*cuts) - F.least(*cuts)})
    placed = placed.withColumns({c: F.when(F.col("form") != "plain", F.col(c)) for c in ("prefix_chars", "middle_chars")})

    def move(frames: pa.Array, forms: pa.Array, prefix: pa.Array, middle: pa.Array) -> list[list[dict]]:
        rows = zip(*(a.to_pylist() for a in (frames, forms, prefix, middle)))
        return [[rearrange(f, form, p, None if p is None else p + m) for f, form, p, m in rows]]

    return with_columns(placed, ["frames", "form", "prefix_chars", "middle_chars"], {"output": (FRAMES, ARROW_FRAMES)}, move)


def output_digests(filled: DataFrame) -> DataFrame:
    """Add ``output_sha256`` and ``restored_sha256``, of the new text and of the text rebuilt from it."""
    def digest(outputs: pa.Array, forms: pa.Array) -> list[list[str]]:
        made, again = [], []
        for frames, form in zip(outputs.to_pylist(), forms.to_pylist()):
            streamed = hashlib.sha256()
            for part in parts(frames):
                streamed.update(part)
            made.append(streamed.hexdigest())
            again.append(hashlib.sha256(restore(unpack(frames), form).encode()).hexdigest())
        return [made, again]

    text = (T.StringType(), pa.string())
    return with_columns(filled, ["output", "form"], {"output_sha256": text, "restored_sha256": text}, digest)
