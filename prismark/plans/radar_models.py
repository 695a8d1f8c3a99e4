"""Iceberg classifiers on radar scans.

Every model reads the same frozen image featurizer (whole-band statistics and
pooled grids of the two bands and their mean, ``radar.image_features``) plus
the forward-filled incidence angle. Classifiers are ``pyspark.ml``
multilayer perceptrons on standardised inputs. Augmented copies (flips,
rotations, zooms) are produced by Spark array expressions and only ever added
to training folds.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import StandardScaler, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prismark.operators import models as M
from prismark.operators.sampling import holdout_split, stratified_kfold
from prismark.plans import radar as R
from prismark.session import cut_lineage, fresh_path, work_path

SUMMARY = [f"{b}_{s}" for b in ("band_1", "band_2", "mean") for s in ("mean", "std", "min", "max")]
HIDDEN = 16
# three channels pooled over 15 x 15 tiles of a 75 x 75 image
POOLED_SIZE = 3 * (75 // 15) ** 2


def scans_with_angle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid scans with the forward-filled angle; leading gaps take the mean angle."""
    df = R.valid_scans_with_angle(spark, data_dir)
    mean_angle = df.agg(F.avg("angle")).first()[0]
    return df.withColumn("angle", F.coalesce(F.col("angle"), F.lit(mean_angle if mean_angle is not None else 0.0)))


def featurize(df: DataFrame) -> DataFrame:
    f = R.image_features(df)
    f = f.withColumn("pooled_vec", array_to_vector(F.transform("pooled", lambda x: x.cast("double"))))
    f = VectorSizeHint(inputCol="pooled_vec", size=POOLED_SIZE, handleInvalid="error").transform(f)
    return VectorAssembler(inputCols=[*SUMMARY, "pooled_vec", "angle"], outputCol="raw",
                           handleInvalid="keep").transform(f.withColumn("label", F.col("is_iceberg").cast("double")))


def perceptron(n_inputs: int, iters: int = 100, seed: int = 13, weights=None) -> MultilayerPerceptronClassifier:
    mlp = MultilayerPerceptronClassifier(layers=[n_inputs, HIDDEN, 2], maxIter=iters, seed=seed, labelCol="label",
                                         featuresCol="features")
    if weights is not None:
        mlp.setInitialWeights(weights)
    return mlp


def n_inputs(df: DataFrame) -> int:
    return len(df.select("raw").first()["raw"])


def scaler() -> StandardScaler:
    return StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)


def score(model, df: DataFrame) -> DataFrame:
    return model.transform(df).withColumn("p", M.positive_probability())


def _report(spark: SparkSession, name: str, metrics: list[tuple[str, float | None]]) -> None:
    spark.createDataFrame(metrics, "metric string, value double").write.mode("overwrite").parquet(
        work_path(spark, name))


def image_angle_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense classifier on frozen image features and angle; a 25% holdout of
    labelled scans measures log loss, the rest trains."""
    feats = cut_lineage(featurize(scans_with_angle(spark, data_dir)))
    lab = feats.filter(F.col("label").isNotNull())
    split = holdout_split(lab.select("id"), "id", 0.25, seed="radar-classifier-holdout")
    lab = lab.join(split, "id")
    train, hold = lab.filter(F.col("split") == "train"), lab.filter(F.col("split") == "test")
    model = Pipeline(stages=[scaler(), perceptron(n_inputs(feats))]).fit(train)
    _report(spark, "radar_classifier_report", [("holdout_log_loss", M.log_loss(score(model, hold), "label", "p"))])
    return score(model, feats.filter(F.col("label").isNull())).select("id", F.col("p").alias("is_iceberg"))


def holdout_model(spark: SparkSession, data_dir: str, max_rounds: int = 50, patience: int = 5,
                  iters_per_round: int = 5) -> DataFrame:
    """Train round by round (each round continues from the previous weights),
    keep the round with the lowest holdout log loss, stop after ``patience``
    rounds without improvement, save that model, reload it and score."""
    feats = cut_lineage(featurize(scans_with_angle(spark, data_dir)))
    lab = feats.filter(F.col("label").isNotNull())
    split = holdout_split(lab.select("id"), "id", 0.25, seed="radar-holdout-model")
    lab = lab.join(split, "id")
    train, hold = lab.filter(F.col("split") == "train"), lab.filter(F.col("split") == "test")
    sc = scaler().fit(train)
    tr, ho = cut_lineage(sc.transform(train)), cut_lineage(sc.transform(hold))
    d = n_inputs(feats)
    best, best_loss, weights, since = None, float("inf"), None, 0
    history = []
    for r in range(1, max_rounds + 1):
        mlp = perceptron(d, iters_per_round, weights=weights).fit(tr)
        weights = mlp.weights
        loss = M.log_loss(score(mlp, ho), "label", "p")
        history.append((f"round_{r}_holdout_log_loss", loss))
        if loss < best_loss:
            best, best_loss, since = mlp, loss, 0
        else:
            since += 1
            if since >= patience:
                break
    path = fresh_path(spark, "radar_best_model")
    PipelineModel(stages=[sc, best]).write().overwrite().save(path)
    reloaded = PipelineModel.load(path)
    acc = score(reloaded, hold).agg(F.avg(((F.col("p") >= 0.5).cast("double") == F.col("label")).cast("double"))).first()[0]
    _report(spark, "radar_holdout_report", [("best_holdout_log_loss", best_loss), ("holdout_accuracy", acc), *history])
    result = score(reloaded, feats.filter(F.col("label").isNull())).select("id", F.col("p").alias("is_iceberg"))
    result.write.mode("overwrite").option("header", True).csv(work_path(spark, "radar_holdout_submission"))
    return result


def fold_scoring(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Three stratified folds; each fold model trains on the other folds' scans
    plus their flipped and rotated/zoomed copies, predicts its own fold (out of
    fold) and the unlabelled scans; unlabelled scans get the mean of the fold
    models. Malformed scans are counted and reported with the out-of-fold loss."""
    raw = R.scans(spark, data_dir)
    malformed = raw.filter(~R.is_valid()).count()
    base = scans_with_angle(spark, data_dir)
    lab = base.filter(F.col("is_iceberg").isNotNull())
    folds = stratified_kfold(lab.select("id", "is_iceberg"), "is_iceberg", "id", k, seed="radar-folds")
    # Shuffled on both sides, or Spark may send all bands to every task: it takes arrays for much smaller than they are.
    lab = lab.join(folds.select("id", "fold").hint("merge"), "id")
    flips = R.flipped(lab, seed="radar-fold-flip").drop("hflip", "vflip")
    turned = R.rotate_zoom_copies(lab).drop("copy", "degrees", "zoom")
    cols = lab.columns
    training_pool = cut_lineage(featurize(lab.select(*cols).unionByName(flips.select(*cols))
                                          .unionByName(turned.select(*cols))))
    originals = cut_lineage(featurize(lab))
    todo = cut_lineage(featurize(base.filter(F.col("is_iceberg").isNull())))
    d = n_inputs(originals)
    oof, scored = [], []
    for f in range(k):
        model = Pipeline(stages=[scaler(), perceptron(d)]).fit(training_pool.filter(F.col("fold") != f))
        oof.append(score(model, originals.filter(F.col("fold") == f)).select("id", "label", "p"))
        scored.append(score(model, todo).select("id", "p"))
    all_oof = oof[0]
    for o in oof[1:]:
        all_oof = all_oof.unionByName(o)
    out = scored[0]
    for s in scored[1:]:
        out = out.unionByName(s)
    result = out.groupBy("id").agg(F.avg("p").alias("is_iceberg"))
    result.write.mode("overwrite").option("header", True).csv(work_path(spark, "radar_fold_submission"))
    _report(spark, "radar_fold_report", [("malformed_scans", float(malformed)),
                                         ("out_of_fold_log_loss", M.log_loss(all_oof, "label", "p"))])
    return result
