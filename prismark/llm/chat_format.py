"""Chat conversations as training text, in a template whose output reads back exactly."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prismark.llm.words import Batches, rows

#: A turn is ``### role: text </turn>`` and a line feed. In a text, an odd number of backslashes before a mark
#: (``###`` or ``</turn>``) says that it isn't one.
CLOSE = " </turn>\n"
_MARK = re.compile(r"(?<!\\)(\\*)(###|</turn>)")
_HEAD = re.compile(r"### ((?:[^\\:]|\\.)*): ", re.S)
#: A conversation's text is cut, between turns, into parts of about this many characters.
PART_CHARS = 1 << 20


def escape(text: str) -> str:
    return _MARK.sub(lambda m: m[1] * 2 + "\\" + m[2], text)


def unescape(text: str) -> str:
    return _MARK.sub(lambda m: m[1][:len(m[1]) // 2] + m[2], text)


def read_turns(formatted: str) -> list[tuple[str, str]] | None:
    """Roles and texts of formatted turns; null if the grammar has no reading for them."""
    turns, at = [], 0
    while at < len(formatted):
        head = _HEAD.match(formatted, at)
        mark = head and next((m for m in _MARK.finditer(formatted, head.end()) if len(m[1]) % 2 == 0), None)
        end = mark.start() - 1 if mark else 0
        if not mark or end < head.end() or not formatted.startswith(CLOSE, end):
            return None
        turns.append((re.sub(r"\\(.)", r"\1", head[1], flags=re.S), unescape(formatted[head.end():end])))
        at = end + len(CLOSE)
    return turns


def render(role: str, text: str) -> tuple[str, int, int]:
    """A formatted turn, and where its text starts and ends in it.

    The text goes in as it is. Only if the parser then reads anything but this
    one turn is the text escaped.
    """
    head = "### " + re.sub(r"([\\:])", r"\\\1", role) + ": "
    body = text
    if read_turns(head + body + CLOSE) != [(role, text)]:
        body = escape(text)
    return head + body + CLOSE, len(head), len(head) + len(body)


def format_conversations(conversations: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text", learn_role: str = "assistant") -> DataFrame:
    """Format all turns, in order, as training text with a loss mask.

    Returns the id, ``part``, ``formatted`` (whole turns) and ``loss`` (spans of
    ``formatted`` to learn: the texts of ``learn_role``). Most conversations
    have one part; the parts of a longer one, in the order of ``part``, make up
    its text. Null roles and texts are empty; turns with equal numbers are
    ordered by role, then text; rows without an id form one conversation.

    Turns are dealt to tasks in ranges, so a very long conversation is formatted by several.
    """
    kind = conversations.schema[id_col].dataType.simpleString()
    turns = conversations.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"),
                                 *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n)
                                   for c, n in ((role_col, "role"), (text_col, "text"))))
    order = ["id", "turn", "role", F.xxhash64("text"), "text"]
    ranges = turns.repartitionByRange(*order[:4]).sortWithinPartitions(*order)
    return ranges.mapInArrow(lambda batches: _parts(batches, learn_role),
                             f"id {kind}, part long, formatted string, loss array<struct<start: int, end: int>>"
                             ).withColumnRenamed("id", id_col)


def _parts(batches: Iterator[pa.RecordBatch], learn_role: str) -> Iterator[pa.RecordBatch]:
    span = pa.struct({"start": pa.int32(), "end": pa.int32()})
    part, out, last, held, loss, size = TaskContext.get().partitionId() << 32, None, None, [], [], 0
    for batch in batches:
        out = out or Batches(id=batch.schema.field(0).type, part=pa.int64(), formatted=pa.string(), loss=pa.list_(span))
        for key, _, role, text in rows([batch]):
            if held and (key != last or size >= PART_CHARS):
                yield from out.add(last, part, "".join(held), loss, weight=1 + size // 8)
                part, held, loss, size = part + 1, [], [], 0
            turn, start, end = render(role, text)
            if role == learn_role:
                loss.append({"start": size + start, "end": size + end})
            held.append(turn)
            size, last = size + len(turn), key
    if held:
        yield from out.add(last, part, "".join(held), loss)
    if out:
        yield from out.flush()


def conversation_digests(formatted: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """What formatted conversations say when read back: one row for each.

    Columns: the id, ``n_turns``, ``turns_sha256`` (of role, line feed, text,
    line feed for each turn), ``loss_chars`` and ``loss_sha256`` (of the learned
    texts, without escapes) and ``formatted_chars``. A digest has to be taken in
    order, so a conversation's parts pass through one task, one at a time.
    """
    kind = formatted.schema[id_col].dataType.simpleString()
    parts = formatted.select(id_col, "part", "formatted", "loss").repartition(id_col).sortWithinPartitions(id_col, "part")
    return parts.mapInArrow(_digests, f"`{id_col}` {kind}, n_turns long, turns_sha256 string, loss_chars long, "
                                      "loss_sha256 string, formatted_chars long")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out, last, state = None, None, None

    def row() -> tuple:
        n, turns, chars, loss, size = state
        return last, n, turns.hexdigest(), chars, loss.hexdigest(), size

    for batch in batches:
        key_field = batch.schema.field(0)
        out = out or Batches(**{key_field.name: key_field.type, "n_turns": pa.int64(), "turns_sha256": pa.string(),
                                "loss_chars": pa.int64(), "loss_sha256": pa.string(), "formatted_chars": pa.int64()})
        for key, _, text, loss in rows([batch]):
            if state and key != last:
                yield from out.add(*row())
                state = None
            last, state = key, state or [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            turns = read_turns(text)
            for role, own in turns:
                state[1].update(f"{role}\n{own}\n".encode())
            for span in loss:
                own = unescape(text[span["start"]:span["end"]])
                state[3].update(own.encode())
                state[2] += len(own)
            state[0] += len(turns)
            state[4] += len(text)
    if state:
        yield from out.add(*row())
    if out:
        yield from out.flush()
