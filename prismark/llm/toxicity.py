"""Toxicity scores from averaged subword embeddings under a linear softmax, trained jointly."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prismark.llm.words import mix, with_columns

BUCKETS = 1 << 17
DIMENSIONS = 4
#: Sharpens the softmax: an average over hundreds of words moves little when one of them changes.
SHARPNESS = 50.0
NGRAMS = (3, 4, 5)
#: Words without meaning that every average holds too, so that a few odd words don't decide on a short text.
PADDING = 20


@dataclass
class ToxicityModel:
    """``weights``: the log-odds that each subword bucket adds; ``bias``: those of a text without words."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: list[str | None]) -> np.ndarray:
        words, doc, share = word_table(texts)
        word, bucket = subwords(words)
        each = np.bincount(word, self.weights[bucket], len(words)) / np.maximum(1, np.bincount(word, minlength=len(words)))
        odds = self.bias + np.bincount(doc[0], share * each[doc[1]], len(texts))
        return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))


def word_table(texts: list[str | None]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Distinct lower-cased words; (text, word) index pairs; each pair's weight in the text's average."""
    index: dict[bytes, int] = {}
    docs, words, shares = [], [], []
    for i, text in enumerate(texts):
        own = (text or "").encode().lower().split()
        found, counts = np.unique(np.fromiter((index.setdefault(w, len(index)) for w in own), np.int64, len(own)),
                                  return_counts=True)
        docs.append(np.full(len(found), i))
        words.append(found)
        shares.append(counts / (len(own) + PADDING))
    if not texts:
        return [], np.zeros((2, 0), np.int64), np.zeros(0)
    return list(index), np.stack([np.concatenate(docs), np.concatenate(words)]), np.concatenate(shares)


def subwords(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(word index, bucket) of every byte n-gram of ``<word>``."""
    if not words:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    data = np.frombuffer(b"<" + b"><".join(words) + b">", np.uint8).astype(np.uint64)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    word = np.repeat(np.arange(len(words)), lengths)
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(data))
    owners, buckets = [], []
    for n in NGRAMS:
        code = np.full(max(0, len(data) - n + 1), n, np.uint64)
        for k in range(n):
            code = code * np.uint64(257) + data[k:k + len(code)]
        fits = left[:len(code)] >= n
        owners.append(word[:len(code)][fits])
        buckets.append((mix(code[fits]) % np.uint64(BUCKETS)).astype(np.int64))
    return np.concatenate(owners), np.concatenate(buckets)


def fit(texts: list[str | None], labels: np.ndarray, importance: np.ndarray, steps: int = 600, batch: int = 64,
        rate: float = 0.1, seed: int = 11) -> ToxicityModel:
    """Train embeddings and softmax together by adaptive gradient steps on small batches."""
    rng = np.random.default_rng(seed)
    table = rng.normal(0, 0.3, (BUCKETS, DIMENSIONS)).astype(np.float32)
    out = rng.normal(0, 0.3, (DIMENSIONS, 2))
    bias = np.log(np.maximum(1e-3, np.bincount(labels, importance, 2) / importance.sum()))
    seen_table, seen_out, seen_bias = np.full_like(table, 1e-6), np.full_like(out, 1e-6), np.full(2, 1e-6)
    order = rng.permutation(len(texts))
    parts = []
    for start in range(0, len(texts), batch):
        chosen = order[start:start + batch]
        words, doc, share = word_table([texts[i] for i in chosen])
        word, bucket = subwords(words)
        used, bucket = np.unique(bucket, return_inverse=True)
        each = 1 / np.maximum(1, np.bincount(word, minlength=len(words)))
        parts.append((chosen, doc.astype(np.int32), share, word.astype(np.int32), used, bucket.astype(np.int32), each))
    for _ in range(-(-steps // len(parts))):
        for p in rng.permutation(len(parts)):
            chosen, doc, share, word, used, bucket, each = parts[p]
            rows_ = table[used]
            vectors = np.stack([np.bincount(word, rows_[bucket, k], len(each)) * each for k in range(DIMENSIONS)])
            bags = np.stack([np.bincount(doc[0], share * v[doc[1]], len(chosen)) for v in vectors], 1)
            logits = SHARPNESS * bags @ out + bias
            odds = np.exp(logits - logits.max(1, keepdims=True))
            error = odds / odds.sum(1, keepdims=True)
            error[np.arange(len(chosen)), labels[chosen]] -= 1
            error *= importance[chosen, None] / len(chosen)
            back = SHARPNESS * error @ out.T
            by_word = [np.bincount(doc[1], share * back[doc[0], k], len(each)) * each for k in range(DIMENSIONS)]
            slope = np.stack([np.bincount(bucket, w[word], len(used)) for w in by_word], 1)
            for value, seen, step, at in ((table, seen_table, slope, used), (out, seen_out, SHARPNESS * bags.T @ error, ...),
                                          (bias, seen_bias, error.sum(0), ...)):
                seen[at] += step * step
                value[at] -= rate * step / np.sqrt(seen[at])
    return ToxicityModel((SHARPNESS * table @ (out[:, 1] - out[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", rows_per_label: int = 2500) -> ToxicityModel:
    """Fit on the texts of up to ``rows_per_label`` rows of ``labels`` for each label, chosen by a hash of the id.

    Each row counts as much as its label's share of all labels asks for. Rows
    without a label of 0 or 1, an id or a document are left out. With one label, or none, the
    score is constant.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where(
        "id is not null and label in (0, 1)")
    counts = dict(known.groupBy("label").count().collect())
    one, two = (known.where(F.col("label") == label).orderBy(F.xxhash64("id", F.lit(7))).limit(rows_per_label)
                for label in (0, 1))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    sample = texts.join(F.broadcast(one.union(two)), "id").select("id", "text", "label").collect()
    chosen = np.array([r.label for r in sample], np.int64)
    if len(set(chosen)) < 2:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), 50.0 if 1 in chosen else -50.0)
    share = np.array([counts[k] / sum(counts.values()) for k in (0, 1)]) / np.bincount(chosen) * len(chosen)
    return fit([r.text for r in sample], chosen, share[chosen])


def toxicity_scores(docs: DataFrame, model: ToxicityModel, text_col: str = "text", out: str = "toxicity") -> DataFrame:
    """Add the column ``out``, from 0 to 1; null and empty texts get the score of no words."""
    return with_columns(docs, [text_col], {out: (T.DoubleType(), pa.float64())},
                        lambda texts: [model.scores(texts.to_pylist())])
