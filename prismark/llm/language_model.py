"""Text probabilities from a hashed maximum-entropy model with a class-factored softmax."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from prismark.llm.partition_sums import partition_sum
from prismark.llm.words import Batches, mix, rows, stored

#: Words with a place of their own in the model. Counts of all others stay in a Spark table.
FREQUENT = 1 << 17
#: Classes of the frequent words, each with about the same number of tokens.
FREQUENT_CLASSES = 28
#: The other words are classed by their length in bytes: up to 5, 8, 12, or more.
RARE_LENGTHS = np.array([5, 8, 12])
CLASSES = FREQUENT_CLASSES + len(RARE_LENGTHS) + 1
BUCKETS = 1 << 14
ROUNDS = 4
BLOCK = 8192
RATE = 0.15

#: No word is empty, so this hash can stand for the end of a text.
END = np.uint64(xxh3_64_intdigest(b""))


@dataclass
class LanguageModel:
    """``counts``: table of ``word, kind, count``. ``frequent``: sorted hashes, with their counts and classes.

    ``inside``: log10 of a frequent word's share of its class. ``rare_tokens`` and ``unseen``: for each class of other
    words, its training tokens and the probability that one of its words is new. ``weights``: context bucket by class.
    """

    counts: DataFrame
    tokens: int
    words: int
    frequent: np.ndarray
    frequent_counts: np.ndarray
    classes: np.ndarray
    inside: np.ndarray
    rare_tokens: np.ndarray
    unseen: np.ndarray
    weights: np.ndarray

    def context(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return self.frequent, self.classes, self.weights


def tokens_of(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and length classes of the lower-cased words, then of one end token."""
    words = (text or "").encode().lower().split()
    words.append(b"")
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    return hashes, np.searchsorted(RARE_LENGTHS, np.fromiter(map(len, words), np.int64, len(words)))


def place(hashes: np.ndarray, kinds: np.ndarray, frequent: np.ndarray,
          classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Position among the frequent words, whether it is one, and the class of each token."""
    at = np.minimum(np.searchsorted(frequent, hashes), len(frequent) - 1)
    known = frequent[at] == hashes
    return at, known, np.where(known, classes[at], FREQUENT_CLASSES + kinds)


def contexts(hashes: np.ndarray, known: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Buckets of each token's features: the word before, the one before that (skip), and both (trigram)."""
    own = np.where(known, hashes, classes.astype(np.uint64))
    before = np.concatenate([[END, END], own])[:len(own) + 1]
    last, skipped = before[1:], before[:-1]
    features = np.stack([mix(last), mix(skipped + np.uint64(1)), mix(last + mix(skipped))])
    return (features % np.uint64(BUCKETS - 1)).astype(np.int64) + 1


def class_scores(weights: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    """Each token's scores of the classes, the highest of which is 0."""
    scores = weights[buckets[0]]
    for more in buckets[1:]:
        scores += weights[more]
    scores += weights[0]
    scores -= scores.max(1, keepdims=True)
    return scores


def fit_language_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> LanguageModel:
    """Learn from all ``docs``; a null text is an empty one.

    The probability of a token is that of its class, given the words before it,
    times that of the word within its class. The first factor is a softmax over
    hashed n-gram and skip features. Each of ``ROUNDS`` rounds takes another part of
    the documents: partitions make gradient steps from the same weights, whose
    changes are then averaged. The second factor has a weight for each word,
    whose best values are the logarithms of counts. Words not seen in training
    share one probability in each class of rare words, estimated from words seen once.
    """
    texts = docs.select(F.col(text_col).cast("string").alias("text"), F.xxhash64(F.col(id_col)).alias("draw"))
    counted = texts.select("text").mapInArrow(_count, "word long, kind int, count long")
    counts = stored(counted.groupBy("word", "kind").agg(F.sum("count").alias("count")), "word-counts")
    total = counts.agg(F.sum("count"), F.count("*")).first()
    top = counts.orderBy(F.desc("count"), "word").limit(FREQUENT).toPandas()
    if top.empty:
        top = top.reindex([0]).fillna(0).assign(word=END.view(np.int64), count=0)
    number = top["count"].to_numpy(np.int64)
    mass = np.cumsum(number) - number / 2
    classes = np.minimum(FREQUENT_CLASSES - 1, mass * FREQUENT_CLASSES // max(1, number.sum())).astype(np.int64)
    share = number / np.maximum(1, np.bincount(classes, number, FREQUENT_CLASSES))[classes]
    words = top["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    by_kind = {r.kind: r for r in counts.groupBy("kind").agg(
        F.sum("count").alias("n"), F.sum(F.when(F.col("count") == 1, 1).otherwise(0)).alias("once")).collect()}
    kinds = range(len(RARE_LENGTHS) + 1)
    tokens = np.array([by_kind[k].n if k in by_kind else 0 for k in kinds], float)
    once = np.array([by_kind[k].once if k in by_kind else 0 for k in kinds], float)
    rare, alone = (x - np.bincount(top["kind"].to_numpy(np.int64), y, len(tokens))
                   for x, y in ((tokens, number), (once, number == 1)))
    model = LanguageModel(counts, total[0] or 0, total[1], words[order], number[order], classes[order],
                          np.log10(np.maximum(share, 1e-300))[order], rare, (alone + 1) / (rare + 2),
                          np.zeros((BUCKETS, CLASSES), np.float32))
    for step in range(ROUNDS):
        part = texts.where(F.pmod("draw", F.lit(ROUNDS)) == step).select("text")
        changes = partition_sum(part, lambda batches, given=model.context(): _improve(batches, *given))
        if changes is not None and changes[0]:
            model.weights = model.weights + (changes[1:] / changes[0]).reshape(BUCKETS, CLASSES).astype(np.float32)
    return model


def text_probabilities(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Log10 probability of every whole text, its end included.

    Returns for each row the id, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``count_score`` (under word counts with one added to each, new
    words being one more word) and ``log_probability`` (under the model). Null
    and empty texts consist of their end. Rows with equal or null ids are kept apart.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string"))
    texts = texts.select(F.struct("id", F.monotonically_increasing_id().alias("row")).alias("key"), text_col)
    kind = docs.schema[id_col].dataType.simpleString()
    given = (*model.context(), model.frequent_counts, model.inside)
    read = stored(texts.mapInArrow(
        lambda batches: _score(batches, *given),
        f"key struct<id: {kind}, row: bigint>, n_tokens long, n_known long, count_score double, log_probability double, "
        "word array<long>, kind array<long>, n array<long>"), "text-probabilities")
    each = read.select(F.col("key.row").alias("row"), F.inline(F.arrays_zip("word", "kind", "n"))).join(
        model.counts.select("word", "count"), "word", "left").fillna(0, ["count"])
    new, tokens = (F.array(*map(F.lit, map(float, x))) for x in (model.unseen, model.rare_tokens))
    inside = F.when(F.col("count") > 0, (1 - new[F.col("kind").cast("int")]) * F.col("count") / F.greatest(F.lit(1.0), tokens[F.col("kind").cast("int")]))
    rest = each.groupBy("row").agg(
        F.sum(F.when(F.col("count") > 0, F.col("n")).otherwise(0)).alias("known"),
        F.sum(F.col("n") * F.log10(F.col("count") + 1)).alias("counted"),
        F.sum(F.col("n") * F.log10(F.coalesce(inside, new[F.col("kind").cast("int")]))).alias("inside"))
    size = F.log10(F.lit(float(model.tokens + model.words + 1)))
    return read.withColumn("row", F.col("key.row")).join(rest, "row", "left").select(
        F.col("key.id").alias(id_col), "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        (F.col("count_score") + F.coalesce("counted", F.lit(0.0)) - F.col("n_tokens") * size).alias("count_score"),
        (F.col("log_probability") + F.coalesce("inside", F.lit(0.0))).alias("log_probability"))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["word", "kind", "count"]
    held, size = [], 0

    def tallied() -> pa.RecordBatch:
        hashes, kinds = (np.concatenate(x) for x in zip(*held))
        found, first, count = np.unique(hashes, return_index=True, return_counts=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(found.view(np.int64)), pa.array(kinds[first].astype(np.int32)), pa.array(count)], names=names)

    for (text,) in rows(batches):
        held.append(tokens_of(text))
        size += len(held[-1][0])
        if size >= 1 << 21:
            yield tallied()
            held, size = [], 0
    if held:
        yield tallied()


def _improve(batches: Iterator[pa.RecordBatch], frequent, classes, start) -> np.ndarray:
    """The number of tokens, and the change of the weights times that number."""
    weights, seen, total = start.copy(), np.full(start.shape, 1e-3, np.float32), 0
    for (text,) in rows(batches):
        hashes, kinds = tokens_of(text)
        _, known, wanted = place(hashes, kinds, frequent, classes)
        buckets = contexts(hashes, known, wanted)
        total += len(hashes)
        for at in range(0, len(hashes), BLOCK):
            own, right = buckets[:, at:at + BLOCK], wanted[at:at + BLOCK]
            error = np.exp(class_scores(weights, own))
            error /= error.sum(1, keepdims=True)
            error[np.arange(len(right)), right] -= 1
            order = np.argsort(own.astype(np.uint16), axis=None, kind="stable")
            bucket = own.ravel()[order]
            first = np.flatnonzero(np.diff(bucket, prepend=-1))
            used = bucket[first]
            slope = np.add.reduceat(error[order % len(right)], first)
            used, slope = np.append(used, 0), np.vstack([slope, error.sum(0)])
            seen[used] += slope * slope
            weights[used] -= RATE * slope / np.sqrt(seen[used])
    return np.append([total], (weights - start).astype(np.float64).ravel() * total)


def _score(batches: Iterator[pa.RecordBatch], frequent, classes, weights, counts, inside) -> Iterator[pa.RecordBatch]:
    numbers = pa.list_(pa.int64())
    for batch in batches:
        out = Batches(key=batch.schema.field(0).type, n_tokens=pa.int64(), n_known=pa.int64(), count_score=pa.float64(),
                      log_probability=pa.float64(), word=numbers, kind=numbers, n=numbers)
        for key, text in rows([batch]):
            hashes, kinds = tokens_of(text)
            at, known, own = place(hashes, kinds, frequent, classes)
            buckets, score = contexts(hashes, known, own), 0.0
            for i in range(0, len(hashes), BLOCK):
                right = own[i:i + BLOCK]
                scores = class_scores(weights, buckets[:, i:i + BLOCK])
                score += float(scores[np.arange(len(right)), right].sum() - np.log(np.exp(scores).sum(1)).sum())
            found, first, n = np.unique(hashes[~known], return_index=True, return_counts=True)
            at = at[known]
            yield from out.add(key, len(hashes), int((counts[at] > 0).sum()), float(np.log10(counts[at] + 1).sum()),
                               score / np.log(10) + float(inside[at].sum()), found.view(np.int64), kinds[~known][first], n,
                               weight=1 + 3 * len(found))
        yield from out.flush()
