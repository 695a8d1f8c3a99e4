"""Model fitting helpers on ``pyspark.ml``: feature assembly, probabilities,
metrics, boosted trees with validation-based early stopping, tree structure
and importances.

Training and scoring are distributed by ``pyspark.ml``; metrics are grouped
aggregates. Only model metadata (tree weights, importances, a depth-limited
tree's split list) reaches the driver.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prismark.operators import stats


def assemble(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """Numeric columns into one vector; nulls become NaN rather than failing."""
    casted = df.withColumns({c: F.col(c).cast("double") for c in cols})
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="keep").transform(casted)


def positive_probability(prob_col: str = "probability") -> Column:
    return F.get(vector_to_array(F.col(prob_col)), 1)


def accuracy(df: DataFrame, label: str, prediction: str) -> float:
    r = df.agg(F.avg((F.col(label).cast("double") == F.col(prediction).cast("double")).cast("double"))).first()[0]
    return float(r) if r is not None else float("nan")


def log_loss(df: DataFrame, label: str, p: str, eps: float = 1e-15) -> float:
    q = F.least(F.greatest(F.col(p), F.lit(eps)), F.lit(1 - eps))
    y = F.col(label).cast("double")
    r = df.agg(F.avg(-(y * F.log(q) + (1 - y) * F.log(1 - q)))).first()[0]
    return float(r) if r is not None else float("nan")


def gini(df: DataFrame, label: str, score: str) -> float | None:
    r = stats.normalized_gini(df, label, F.col(score)).first()
    return None if r is None else r["gini"]


# ---------------------------------------------------------------- boosted trees
def round_scores(model: GBTClassificationModel, df: DataFrame, label: str = "label",
                 features: str = "features") -> DataFrame:
    """(label, round, score): the ensemble's raw score of every row after each
    round r = 1..T, as a running sum of the weighted tree outputs."""
    x = df.select(label, features)
    names = []
    for i, tree in enumerate(model.trees):
        name = f"_tree{i}"
        x = tree.copy().setFeaturesCol(features).setPredictionCol(name).transform(x)
        names.append(name)

    @F.pandas_udf("array<double>")
    def running(terms: pd.Series) -> pd.Series:
        return terms.map(np.cumsum)

    terms = F.array(*[F.col(n) * F.lit(w) for n, w in zip(names, model.treeWeights)])
    return x.select(label, F.posexplode(running(terms)).alias("_pos", "score")).select(label, (F.col("_pos") + 1).alias("round"), "score")


def gini_by_round(model: GBTClassificationModel, valid: DataFrame, label: str = "label") -> list[float | None]:
    """Normalized Gini of the first r rounds' scores on ``valid``, r = 1..T."""
    long = round_scores(model, valid, label)
    rows = stats.normalized_gini(long, label, F.col("score"), by=["round"]).collect()
    by_round = {r["round"]: r["gini"] for r in rows}
    return [by_round.get(r) for r in range(1, len(model.trees) + 1)]


def stop_round(scores: Sequence[float | None], patience: int) -> tuple[int, int]:
    """(best, last): the earliest round with the highest score, and the round
    where training stops after ``patience`` rounds without improvement."""
    best, best_score = 0, float("-inf")
    for r, s in enumerate(scores, start=1):
        v = float("-inf") if s is None else s
        if v > best_score:
            best, best_score = r, v
        elif r - best >= patience:
            return best, r
    return best, len(scores)


def fit_early_stopped_gbt(train: DataFrame, valid: DataFrame, max_rounds: int = 400, patience: int = 50,
                          depth: int = 4, rate: float = 0.07, first: int = 100, seed: int = 7,
                          label: str = "label") -> tuple[GBTClassificationModel, list, int, int]:
    """Boosted trees with early stopping on validation Gini.

    Spark's boosting is deterministic without subsampling, so the first r trees
    of a longer fit equal an r-round fit. Fits grow (first, 2 x first, ...
    up to ``max_rounds``) only while the stopping rule has not fired, and the
    returned model has the trees of the last fit up to the best round.
    Returns (model, per-round scores up to the stop, best round, stop round).
    """
    rounds = min(first, max_rounds)
    while True:
        model = GBTClassifier(maxDepth=depth, stepSize=rate, maxIter=rounds, seed=seed, labelCol=label,
                              featuresCol="features").fit(train)
        scores = gini_by_round(model, valid, label)
        best, last = stop_round(scores, patience)
        if last < rounds or rounds >= max_rounds:
            break
        rounds = min(rounds * 2, max_rounds)
    return first_rounds(model, max(best, 1)), scores[:last], best, last


def first_rounds(model: GBTClassificationModel, rounds: int) -> GBTClassificationModel:
    """The model as it was after its first ``rounds`` trees."""
    gateway, whole = SparkSession.active().sparkContext._gateway, model._java_obj
    trees = gateway.new_array(gateway.jvm.org.apache.spark.ml.regression.DecisionTreeRegressionModel, rounds)
    weights = gateway.new_array(gateway.jvm.double, rounds)
    for i, (tree, weight) in enumerate(zip(list(whole.trees())[:rounds], model.treeWeights)):
        trees[i], weights[i] = tree, weight
    return GBTClassificationModel(gateway.jvm.org.apache.spark.ml.classification.GBTClassificationModel(
        f"{model.uid}_{rounds}", trees, weights, model.numFeatures, 2)).setFeaturesCol(model.getFeaturesCol())


# ---------------------------------------------------------------- tree structure
_SPLIT = re.compile(r"^\s*If \(feature (\d+) <= (\S+)\)\s*$")
_ELSE = re.compile(r"^\s*Else \(feature (\d+) > (\S+)\)\s*$")
_LEAF = re.compile(r"^\s*Predict: ")


def tree_nodes(debug_string: str) -> list[tuple[int, int | None, int, int | None, float | None]]:
    """Nodes of a fitted tree read from its printed form, in pre-order:
    (node_id, parent, depth, feature index or None, threshold or None).
    Continuous splits only: ``x <= threshold`` goes left."""
    lines = [ln for ln in debug_string.splitlines()[1:] if ln.strip()]
    nodes: list = []

    def parse(pos: int, parent: int | None, depth: int) -> int:
        node = len(nodes)
        m = _SPLIT.match(lines[pos])
        if m is None:
            if not _LEAF.match(lines[pos]):
                raise ValueError(f"unexpected tree line: {lines[pos]!r}")
            nodes.append((node, parent, depth, None, None))
            return pos + 1
        nodes.append((node, parent, depth, int(m.group(1)), float(m.group(2))))
        pos = parse(pos + 1, node, depth + 1)
        if not _ELSE.match(lines[pos]):
            raise ValueError(f"expected the right branch at: {lines[pos]!r}")
        return parse(pos + 1, node, depth + 1)

    parse(0, None, 0)
    return nodes


def node_conditions(nodes, names: Sequence[str]) -> dict[int, Column]:
    """Row-membership condition of every node as a column expression."""
    children: dict[int, list[int]] = {}
    for n in nodes:
        if n[1] is not None:
            children.setdefault(n[1], []).append(n[0])
    cond = {0: F.lit(True)}
    for n in nodes:
        node_id, _, _, feature, threshold = n
        if feature is None:
            continue
        left, right = sorted(children[node_id])
        x = F.col(names[feature]).cast("double")
        cond[left] = cond[node_id] & (x <= F.lit(threshold))
        cond[right] = cond[node_id] & ~(x <= F.lit(threshold))
    return cond


def normalised_importances(model, names: Sequence[str]) -> dict[str, float]:
    imp = model.featureImportances.toArray()
    total = float(imp.sum())
    return {n: (float(v) / total if total > 0 else 0.0) for n, v in zip(names, imp)}
