"""Reproducible samples, splits and folds.

Every random choice comes from ``uniform(key, seed)``, a hash of the row key,
so results do not depend on partitioning, task retries or cluster size. Exact
sizes come from exact ranks computed with ``rank_by_uniform``; only tiny
per-class count tables ever reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prismark.functions.columns import uniform
from prismark.operators.ordering import global_row_index, rank_by_uniform


def with_uniform(df: DataFrame, key: str, seed: str, name: str = "_u") -> DataFrame:
    return df.withColumn(name, uniform(key, seed))


def _class_counts(df: DataFrame, label: str) -> dict:
    # One row per class: bounded by the number of label values.
    return {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def holdout_split(df: DataFrame, key: str, test_size: float, seed: str = "holdout") -> DataFrame:
    """Add ``split``: exactly ceil(test_size * n) rows are 'test', chosen at random."""
    n = df.count()
    n_test = math.ceil(test_size * n)
    ranked = rank_by_uniform(with_uniform(df, key, seed), "_u", key, name="_r")
    return ranked.withColumn("split", F.when(F.col("_r") < n_test, "test").otherwise("train")).drop("_u", "_r")


def stratified_split(df: DataFrame, label: str, key: str, test_size: float, seed: str = "stratified") -> DataFrame:
    """Add ``split`` with ceil(test_size * n) test rows in total and, for every
    class, a test count within 1 of test_size times the class count.

    Per-class quotas are the floors of the exact shares, topped up by the
    largest remainders until the total is reached.
    """
    counts = _class_counts(df, label)
    n = sum(counts.values())
    total = math.ceil(test_size * n)
    quota = {c: math.floor(test_size * m) for c, m in counts.items()}
    order = sorted(counts, key=lambda c: (-(test_size * counts[c] - quota[c]), str(c)))
    i = 0
    while sum(quota.values()) < total and order:
        c = order[i % len(order)]
        if quota[c] < counts[c]:
            quota[c] += 1
        i += 1
    ranked = rank_by_uniform(with_uniform(df, key, seed), "_u", key, by=[label], name="_r")
    q = F.lit(0)
    for c, v in quota.items():
        q = F.when(F.col(label) == F.lit(c), F.lit(v)).otherwise(q)
    return ranked.withColumn("split", F.when(F.col("_r") < q, "test").otherwise("train")).drop("_u", "_r")


def kfold(df: DataFrame, key: str, k: int, seed: str = "kfold", name: str = "fold") -> DataFrame:
    """Shuffled folds 0..k-1; the first n mod k folds hold one extra row."""
    ranked = rank_by_uniform(with_uniform(df, key, seed), "_u", key, name="_r")
    return ranked.withColumn(name, (F.col("_r") % k).cast("int")).drop("_u", "_r")


def stratified_kfold(df: DataFrame, label: str, key: str, k: int, seed: str = "stratified-kfold",
                     name: str = "fold") -> DataFrame:
    """Folds with equal class shares: within a class sizes differ by at most 1,
    and classes continue the round-robin where the previous one stopped, so
    overall sizes differ by at most 1 as well."""
    counts = _class_counts(df, label)
    start, offsets = 0, {}
    for c in sorted(counts, key=lambda v: (v is None, v)):
        offsets[c] = start
        start += counts[c]
    off = F.lit(0)
    for c, v in offsets.items():
        if c is not None:
            off = F.when(F.col(label) == F.lit(c), F.lit(v)).otherwise(off)
    ranked = rank_by_uniform(with_uniform(df, key, seed), "_u", key, by=[label], name="_r")
    return ranked.withColumn(name, ((F.col("_r") + off) % k).cast("int")).drop("_u", "_r")


def sample_exact(df: DataFrame, key: str, size: int, seed: str = "sample") -> DataFrame:
    """Exactly ``size`` rows without replacement (all rows if fewer)."""
    ranked = rank_by_uniform(with_uniform(df, key, seed), "_u", key, name="_r")
    return ranked.filter(F.col("_r") < size).drop("_u", "_r")


def sample_fraction(df: DataFrame, key: str, frac: float, seed: str = "sample-fraction") -> DataFrame:
    """round(frac * n) rows (half rounds up), without replacement."""
    n = df.count()
    return sample_exact(df, key, int(math.floor(frac * n + 0.5)), seed)


def undersample(df: DataFrame, label: str, key: str, prior: float, seed: str = "undersample") -> DataFrame:
    """Keep every positive and min(n0, floor((1 - prior) * n1 / prior)) random negatives."""
    counts = _class_counts(df, label)
    n1, n0 = counts.get(1, 0), counts.get(0, 0)
    k = min(n0, math.floor((1 - prior) * n1 / prior))
    negatives = sample_exact(df.filter(F.col(label) == 0), key, k, seed)
    return df.filter(F.col(label) == 1).unionByName(negatives)


def epoch_batches(df: DataFrame, key: str, batch_size: int, epochs: int, seed: str = "epoch") -> DataFrame:
    """Training batches for several epochs: epoch 0 in key order, every later
    epoch in a fresh random order; each epoch has floor(n / batch_size) full
    batches and skips the remainder. Returns (epoch, batch, key)."""
    full = df.count() // batch_size * batch_size
    first = global_row_index(df.select(key), [F.col(key)], name="_r").select(F.lit(0).alias("epoch"), key, "_r")
    later = df.select(key, F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))).alias("epoch")).where("epoch > 0")
    salt = F.concat(F.lit(seed + ":"), F.col("epoch").cast("string"))
    u = F.md5(F.concat(salt, F.lit(":"), F.col(key).cast("string")))
    later = later.withColumn("_u", (F.conv(F.substring(u, 1, 13), 16, 10).cast("double") + 0.5) / F.lit(float(2 ** 52)))
    ranked = first.union(rank_by_uniform(later, "_u", key, by=["epoch"], name="_r").select("epoch", key, "_r"))
    return ranked.filter(F.col("_r") < full).select(
        F.col("epoch").cast("int"), (F.col("_r") / batch_size).cast("int").alias("batch"), key)
