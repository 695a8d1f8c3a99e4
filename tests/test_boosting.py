import random

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from prismark.operators import models as M
from prismark.session import cut_lineage


def test_early_stopping_keeps_the_trees_it_has(spark, monkeypatch):
    rng = random.Random(4)
    rows = [(i, [rng.random() for _ in range(4)]) for i in range(500)]
    df = spark.createDataFrame([(i, x, float(x[0] + rng.random() > 1)) for i, x in rows], "id int, x array<double>, label double")
    df = cut_lineage(df.select("id", "label", array_to_vector("x").alias("features")))
    train, valid = df.where("id % 3 > 0"), df.where("id % 3 = 0")
    fitted = []

    def counted(**settings):
        fitted.append(settings["maxIter"])
        return GBTClassifier(**settings)

    monkeypatch.setattr(M, "GBTClassifier", counted)
    model, scores, best, last = M.fit_early_stopped_gbt(train, valid, max_rounds=12, patience=3, depth=2, rate=0.3, first=6)
    assert fitted in ([6], [6, 12]) and best < fitted[-1] and len(model.trees) == best and len(scores) == last
    again = GBTClassifier(maxDepth=2, stepSize=0.3, maxIter=best, seed=7, labelCol="label").fit(train)
    judged = lambda m: m.transform(valid).select("id", M.positive_probability().alias("p"), "label").orderBy("id").collect()
    assert judged(model) == judged(again)
    assert abs(M.gini(spark.createDataFrame(judged(model)), "label", "p") - scores[best - 1]) < 1e-9
