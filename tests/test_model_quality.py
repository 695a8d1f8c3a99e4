"""Model jobs: output shape laws and held-out quality on the sf0.1 tables."""

from pyspark.sql import functions as F
from prismark.plans import pixel_models as XM
from prismark.plans import radar_models as RM

from conftest import sf_dir


def test_pixel_test_accuracy(spark):
    d = sf_dir("0.1")
    r = XM.test_accuracy(spark, d).first()
    labelled = spark.read.parquet(f"{d}/pixel_images.parquet").filter("label is not null").count()
    assert r["n_train"] + r["n_test"] == labelled
    assert r["accuracy"] >= 0.9 and r["log_loss"] <= 0.4


def test_radar_classifier_scores_every_valid_unlabelled_scan(spark):
    d = sf_dir("0.1")
    out = RM.image_angle_classifier(spark, d)
    valid = RM.R.valid_scans(spark, d).filter("is_iceberg is null").count()
    assert out.count() == valid
    assert out.filter((F.col("is_iceberg") < 0) | (F.col("is_iceberg") > 1)).count() == 0


def test_image_features_are_not_sent_to_every_task(spark, monkeypatch, tmp_path):
    pixels = [((F.col("id") * k) % 256).cast("int").alias(f"pixel{k}") for k in range(784)]
    spark.range(40).select(F.col("id").alias("image_id"), (F.col("id") % 10).cast("int").alias("label"), *pixels).write.parquet(
        str(tmp_path / "pixel_images.parquet"))
    monkeypatch.setattr(XM, "cut_lineage", lambda df: df)
    df = XM.split_labelled(spark, str(tmp_path), 0.2, "some-split")
    joins = [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "Join [image_id" in line]
    assert len(joins) == 1 and "SortMergeJoin" in joins[0]
    assert {r.split: r["count"] for r in df.groupBy("split").count().collect()} == {"test": 8, "train": 32}
