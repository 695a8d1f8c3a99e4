"""Ten-class pixel image models.

Inputs are the 784 scaled pixels plus the fixed convolution features of
``operators.images``; the classifier is a multinomial logistic regression
fitted by ``pyspark.ml`` (distributed L-BFGS), which gives calibrated class
probabilities for the cross-entropy report.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prismark.operators.images import conv_feature_frame
from prismark.operators.sampling import holdout_split
from prismark.plans.pixels import SIDE, images
from prismark.session import cut_lineage, work_path


def feature_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """(image_id, label, features): scaled pixels followed by conv features."""
    img = images(spark, data_dir)
    conv = conv_feature_frame(img, "image_id", "image", SIDE, extra=["label", "image"])
    return conv.select("image_id", "label", array_to_vector(F.concat(
        F.transform("image", lambda x: x.cast("double")),
        F.transform("features", lambda x: x.cast("double")))).alias("features"))


def classifier() -> LogisticRegression:
    return LogisticRegression(family="multinomial", maxIter=200, regParam=1e-3, elasticNetParam=0.0,
                              labelCol="y", featuresCol="features")


def split_labelled(spark: SparkSession, data_dir: str, test_share: float, seed: str) -> DataFrame:
    """Features of labelled images with ``y`` and ``split``. Both sides of the join are shuffled: Spark takes
    the features for much smaller than they are, and would send all of them to every task."""
    feats = feature_frame(spark, data_dir).filter(F.col("label").isNotNull()).withColumn(
        "y", F.col("label").cast("double"))
    ids = images(spark, data_dir).filter(F.col("label").isNotNull()).select("image_id")
    split = holdout_split(ids, "image_id", test_share, seed=seed)
    return cut_lineage(feats.join(split.hint("merge"), "image_id"))


def test_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on a random 80% of labelled images; accuracy and cross-entropy on the rest."""
    data = split_labelled(spark, data_dir, 0.2, "pixel-test-split")
    train, test = data.filter(F.col("split") == "train"), data.filter(F.col("split") == "test")
    model = classifier().fit(train)
    pred = model.transform(test)
    p_true = F.get(vector_to_array("probability"), F.col("label"))
    return pred.agg(
        F.lit(train.count()).cast("long").alias("n_train"), F.count(F.lit(1)).alias("n_test"),
        F.avg((F.col("prediction") == F.col("y")).cast("double")).alias("accuracy"),
        F.avg(-F.log(F.least(F.greatest(p_true, F.lit(1e-15)), F.lit(1.0)))).alias("log_loss"))


def digit_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on 90% of labelled images (10% validates), predict every unlabelled image."""
    data = split_labelled(spark, data_dir, 0.1, "pixel-validation-split")
    train, valid = data.filter(F.col("split") == "train"), data.filter(F.col("split") == "test")
    model = classifier().fit(train)
    acc = model.transform(valid).agg(F.avg((F.col("prediction") == F.col("y")).cast("double"))).first()[0]
    todo = feature_frame(spark, data_dir).filter(F.col("label").isNull())
    out = model.transform(todo).select("image_id", F.col("prediction").cast("int").alias("label"))
    out.write.mode("overwrite").option("header", True).csv(work_path(spark, "pixel_submission"))
    spark.createDataFrame([("validation_accuracy", float(acc) if acc is not None else None)],
                          "metric string, value double").write.mode("overwrite").parquet(
        work_path(spark, "pixel_report"))
    return out
