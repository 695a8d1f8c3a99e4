"""Quality scores: ridge regression on random Fourier features of document statistics, with isotonic calibration."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prismark.llm.partition_sums import partition_sum
from prismark.llm.words import Batches, rows

STATISTICS = (
    "log_words", "log_lines", "word_length", "distinct_words", "top_word", "repeated_pairs", "repeated_lines", "upper",
    "digits", "marks", "symbols", "capital_words", "marked_words", "lone_marks", "sentence_words")
FEATURES = 384
#: Width of the Gaussian kernel over standardised statistics.
WIDTH = 4.0
RIDGE = 1e-2
BINS = 2000

LOWER, UPPER, DIGIT, MARK, SYMBOL, SPACE = range(6)
_KIND = np.full(256, SYMBOL, np.uint8)
for _kind, _bytes in ((LOWER, bytes(range(97, 123)) + bytes(range(128, 256))), (UPPER, bytes(range(65, 91))),
                      (DIGIT, b"0123456789"), (MARK, b".,;:'\"-()?"), (SPACE, b" \t\n\v\f\r")):
    _KIND[np.frombuffer(_bytes, np.uint8)] = _kind


def statistics(text: str | None) -> np.ndarray:
    """The numbers named in ``STATISTICS`` for one whole text; zeros for a text without words."""
    data = (text or "").encode()
    words = data.split()
    if not words:
        return np.zeros(len(STATISTICS))
    n, counts = len(words), Counter(words)
    lines = [x for x in map(bytes.strip, data.split(b"\n")) if x]
    letters = np.frombuffer(b" " + data + b" ", np.uint8)
    kind = _KIND[letters]
    gap, symbol = kind == SPACE, kind == SYMBOL
    kinds = np.bincount(kind, minlength=6)
    seen, dark = kinds[LOWER] + kinds[UPPER], len(letters) - kinds[SPACE]
    closes = symbol[1:-1] & gap[2:]
    ends = data.count(b". ") + data.count(b".\n") + 1
    pairs = len(set(zip(words, words[1:])))
    return np.array([
        np.log(n), np.log(len(lines)), dark / n, len(counts) / n ** 0.9, max(counts.values()) / n,
        1 - pairs / max(1, n - 1), 1 - len(set(lines)) / len(lines), kinds[UPPER] / max(1, seen),
        kinds[DIGIT] / dark, kinds[MARK] / dark, kinds[SYMBOL] / dark, (gap[:-1] & (kind[1:] == UPPER)).sum() / n,
        closes.sum() / n, (closes & gap[:-2]).sum() / n, np.log(n / ends)])


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's id and its ``statistics`` array."""
    kind = docs.schema[id_col].dataType

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = Batches(**{id_col: batch.schema.field(0).type, "statistics": pa.list_(pa.float64())})
            for key, text in rows([batch]):
                yield from out.add(key, statistics(text), weight=len(STATISTICS))
            yield from out.flush()

    chosen = docs.select(F.col(id_col), F.col(text_col).cast("string"))
    return chosen.mapInArrow(measure, f"`{id_col}` {kind.simpleString()}, statistics array<double>")


@dataclass
class QualityModel:
    """``mean`` and ``spread`` standardise the statistics; ``ridge`` weighs their Fourier features; ``steps`` calibrate."""

    mean: np.ndarray
    spread: np.ndarray
    ridge: np.ndarray
    steps: np.ndarray

    def scores(self, values: np.ndarray) -> np.ndarray:
        return np.interp(_raw(self, values), np.linspace(-0.5, 1.5, BINS), self.steps)


def fourier_features(values: np.ndarray) -> np.ndarray:
    """Random cosines whose products approximate a Gaussian kernel, and a constant."""
    rng = np.random.default_rng(3)
    waves = rng.normal(0, 1 / WIDTH, (values.shape[1], FEATURES))
    shift = rng.uniform(0, 2 * np.pi, FEATURES)
    return np.hstack([np.cos(values @ waves + shift) * np.sqrt(2 / FEATURES), np.ones((len(values), 1))])


def fit_quality(measured: DataFrame, label_col: str = "quality") -> QualityModel:
    """Fit on all rows of ``measured`` (columns ``statistics`` and the 0/1 label); other labels are left out.

    Only sums leave the partitions: of the statistics, of the normal equations
    and of labels by score. Without labelled rows every score is 0.5.
    """
    known = measured.select("statistics", F.col(label_col).cast("double").alias("label")).where("label in (0, 1)")
    k = len(STATISTICS)

    def moments(batches):
        total = np.zeros(1 + 2 * k)
        for x, _ in map(_arrays, batches):
            total += np.concatenate([[len(x)], x.sum(0), (x * x).sum(0)])
        return total

    sums = partition_sum(known, moments)
    if sums is None or not sums[0]:
        return QualityModel(np.zeros(k), np.ones(k), np.zeros(FEATURES + 1), np.full(BINS, 0.5))
    mean = sums[1:k + 1] / sums[0]
    spread = np.sqrt(np.maximum(sums[k + 1:] / sums[0] - mean ** 2, 1e-12))
    model = QualityModel(mean, spread, np.zeros(FEATURES + 1), np.zeros(BINS))

    def equations(batches):
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for x, y in map(_arrays, batches):
            z = fourier_features(_standard(model, x))
            total += z.T @ np.hstack([z, y[:, None]])
        return total.ravel()

    system = partition_sum(known, equations).reshape(FEATURES + 1, FEATURES + 2)
    model.ridge = np.linalg.solve(system[:, :-1] + RIDGE * sums[0] * np.eye(FEATURES + 1) / FEATURES, system[:, -1])

    def by_score(batches):
        total = np.zeros((2, BINS))
        for x, y in map(_arrays, batches):
            at = np.clip(np.rint((_raw(model, x) + 0.5) / 2 * (BINS - 1)), 0, BINS - 1).astype(int)
            total += [np.bincount(at, minlength=BINS), np.bincount(at, y, BINS)]
        return total.ravel()

    model.steps = isotonic(*partition_sum(known, by_score).reshape(2, BINS))
    return model


def isotonic(count: np.ndarray, positive: np.ndarray) -> np.ndarray:
    """Non-decreasing rates that fit the bins' rates best; each pool of bins also counts one row of the overall rate."""
    overall = positive.sum() / count.sum()
    pools: list[list[float]] = []
    for n, s in zip(count, positive):
        pools.append([n, s, 1])
        while len(pools) > 1 and pools[-2][1] * pools[-1][0] >= pools[-1][1] * pools[-2][0]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return np.maximum.accumulate(np.repeat([(s + overall) / (n + 1) for n, s, _ in pools], [w for *_, w in pools]))


def quality_scores(measured: DataFrame, model: QualityModel, id_col: str = "doc_id") -> DataFrame:
    """Each row's id and ``quality_score`` from 0 to 1; texts without words have a score too."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.scores(values))],
                                             names=[id_col, "quality_score"])

    kind = measured.schema[id_col].dataType.simpleString()
    return measured.select(id_col, "statistics").mapInArrow(score, f"`{id_col}` {kind}, quality_score double")


def _arrays(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    values = batch.column(0).flatten().to_numpy(zero_copy_only=False)
    return values.reshape(-1, len(STATISTICS)), batch.column(1).to_numpy(zero_copy_only=False)


def _standard(model: QualityModel, values: np.ndarray) -> np.ndarray:
    return np.clip((values - model.mean) / model.spread, -8, 8)


def _raw(model: QualityModel, values: np.ndarray) -> np.ndarray:
    return fourier_features(_standard(model, values)) @ model.ridge
