"""SentencePiece encoding by batched Viterbi search, and decoding."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from prismark.llm.words import with_columns

SPACE = "▁"
#: Stands for a text's own U+2581, which must not become a space. No text holds half a surrogate pair.
MARK = "\ud800"
_BASE = np.uint64(0x9E3779B97F4A7C15)
#: What a character without a piece costs more than the worst piece, as in the format's own encoder.
UNKNOWN = 10.0


@dataclass
class Pieces:
    """Hashes of the pieces in order, with ids and scores; ids of the 256 bytes; every id's bytes for decoding."""

    hashes: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    bytes: np.ndarray
    texts: np.ndarray
    longest: int
    prefix: bool
    split: bool


def read_pieces(model_file: str) -> Pieces:
    """Read a model with byte pieces that leaves text as it is but for spaces.

    Scores of unigram models are log probabilities. Models made by merging
    pairs have whole numbers instead, which only order the pieces; for these,
    the logarithm of the place in that order, with which word frequencies fall,
    takes the place of the score.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    every = range(model.get_piece_size())
    plain = [i for i in every if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    names = [model.id_to_piece(i) for i in every]
    scores = np.array([model.get_score(i) for i in plain])
    if (scores == np.round(scores)).all():
        scores = -np.log(np.arange(len(plain)) + 2.0)
    values = {f"<0x{b:02X}>": b for b in range(256)}
    codes = np.full(256, -1)
    for i in every:
        if model.is_byte(i):
            codes[values[names[i]]] = i
    if (codes < 0).any():
        raise ValueError("the model has no pieces for single bytes, so it can't encode every text")
    texts = [bytes([values[n]]) if model.is_byte(i) else b"" if model.is_control(i) or model.is_unknown(i)
             else n.replace(SPACE, " ").encode() for i, n in zip(every, names)]
    hashes = np.array([_hashes(_codes([names[i]], len(names[i])))[0, -1] for i in plain])
    order = np.argsort(hashes)
    return Pieces(hashes[order], np.array(plain)[order], scores[order], codes, np.array(texts, object), max(len(names[i]) for i in plain),
                  model.decode([model.piece_to_id(SPACE), codes[97]]) == "a" and bool(model.encode("a") != model.encode(" a")),
                  not any(SPACE in names[i].lstrip(SPACE) for i in plain))


def encode_texts(texts: list[str | None], pieces: Pieces) -> list[np.ndarray | None]:
    """Piece ids of the segmentation with the highest sum of scores."""
    index: defaultdict[str, int] = defaultdict()
    index.default_factory = index.__len__  # a new word gets the next number
    each = []
    for text in texts:
        whole = (text or "").replace(SPACE, MARK).replace(" ", SPACE)
        whole = SPACE + whole if whole and pieces.prefix else whole
        parts = re.findall(f"{SPACE}*[^{SPACE}]+|{SPACE}+", whole) if pieces.split else [whole] if whole else []
        each.append(np.fromiter(map(index.__getitem__, parts), np.int64, len(parts)))
    words = list(index)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    found = [(np.zeros(0, np.int64),) * 3]
    for length in np.unique(lengths).tolist():
        same = np.flatnonzero(lengths == length)
        step = max(1, (1 << 18) // length)
        for start in range(0, len(same), step):
            chosen = same[start:start + step]
            found.append((chosen, *_viterbi([words[i] for i in chosen.tolist()], length, pieces)))
    order, counts, flat = (np.concatenate(x) for x in zip(*found))
    sizes, starts = np.zeros((2, len(words)), np.int64)
    sizes[order], starts[order], flat = counts, np.cumsum(counts) - counts, flat.astype(np.int32)
    out: list[np.ndarray | None] = []
    for text, own in zip(texts, each):
        size = sizes[own]
        out.append(None if text is None else
                   flat[np.repeat(starts[own] - np.cumsum(size) + size, size) + np.arange(size.sum())])
    return out


def decode_ids(ids: np.ndarray | None, pieces: Pieces) -> str | None:
    """The text of piece ids; bytes that aren't UTF-8 become U+FFFD."""
    if ids is None:
        return None
    data = b"".join(pieces.texts[ids])
    return (data[1:] if pieces.prefix and data[:1] == b" " else data).decode("utf-8", "replace")


_IDS, _TEXT = (T.ArrayType(T.IntegerType()), pa.list_(pa.int32())), (T.StringType(), pa.string())


def encode(docs: DataFrame, pieces: Pieces, text_col: str = "text", out: str = "pieces", decoded: str | None = None) -> DataFrame:
    """Add the column ``out``: each text's piece ids. Null texts have null, empty ones no ids.

    If ``decoded`` names a column, it gets the texts that the ids stand for, made in the same pass.
    """
    def convert(texts: pa.Array) -> list[list]:
        ids = encode_texts(texts.to_pylist(), pieces)
        return [ids, [decode_ids(x, pieces) for x in ids]] if decoded else [ids]

    return with_columns(docs, [text_col], {out: _IDS} | ({decoded: _TEXT} if decoded else {}), convert)


def decode(docs: DataFrame, pieces: Pieces, ids_col: str = "pieces", out: str = "decoded") -> DataFrame:
    """Add the column ``out``: the texts of arrays of piece ids; null for null."""
    return with_columns(docs, [ids_col], {out: _TEXT},
                        lambda arrays: [[decode_ids(x.values.to_numpy() if x.is_valid else None, pieces) for x in arrays]])


def _codes(words: list[str], length: int) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(words), length).astype(np.uint64)


def _hashes(codes: np.ndarray) -> np.ndarray:
    """Hashes of each row's first 0, 1, 2 ... characters, from which those of all substrings follow."""
    out = np.zeros((len(codes), codes.shape[1] + 1), np.uint64)
    for j in range(codes.shape[1]):
        out[:, j + 1] = out[:, j] * _BASE + (codes[:, j] + np.uint64(1)) * (codes[:, j] ^ np.uint64(0x5851F42D4C957F2D))
    return out


def _viterbi(words: list[str], length: int, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Best segmentations of words of one length, all of which advance by a character at a time.

    Returns the number of ids of each word, and all ids.
    """
    codes = _codes(words, length)
    prefix, n = _hashes(codes), len(words)
    most = min(length, pieces.longest)
    powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(most, _BASE)]))
    best = np.zeros((n, length + 1))
    back, piece = np.ones((n, length + 1), np.int32), np.full((n, length + 1), -1, np.int32)
    unknown, each = pieces.scores.min() - UNKNOWN, np.arange(n)
    for j in range(1, length + 1):
        sizes = np.arange(min(j, most), 0, -1)  # of equal sums the longest last piece wins
        keys = prefix[:, j, None] - prefix[:, j - sizes] * powers[sizes]
        at = np.minimum(np.searchsorted(pieces.hashes, keys), len(pieces.hashes) - 1)
        known = pieces.hashes[at] == keys
        scores = best[:, j - sizes] + np.where(known, pieces.scores[at], -np.inf)
        scores[:, -1] = np.where(known[:, -1], scores[:, -1], best[:, j - 1] + unknown)
        top = scores.argmax(1)
        best[:, j], back[:, j] = scores[each, top], sizes[top]
        piece[:, j] = np.where(known[each, top], pieces.ids[at[each, top]], -1)
    ends, ids, owners = np.full(n, length), [], []
    while (live := np.flatnonzero(ends > 0)).size:
        ids.append(np.where(piece[live, ends[live]] >= 0, piece[live, ends[live]], -ends[live]))
        owners.append(live)
        ends[live] -= back[live, ends[live]]
    owner, flat = np.concatenate(owners[::-1]), np.concatenate(ids[::-1])
    order = np.argsort(owner, kind="stable")
    owner, flat = owner[order], flat[order]
    if len(lost := np.flatnonzero(flat < 0)):
        # A character without a piece takes the ids of its bytes.
        spelt = [pieces.bytes[list(_character(words[i][-x - 1]))] for i, x in zip(owner[lost].tolist(), flat[lost].tolist())]
        times = np.ones(len(flat), np.int64)
        times[lost] = list(map(len, spelt))
        owner, flat = np.repeat(owner, times), np.repeat(flat, times)
        flat[flat < 0] = np.concatenate(spelt)
    return np.bincount(owner, minlength=n), flat


def _character(c: str) -> bytes:
    return (SPACE if c == MARK else c).encode()
