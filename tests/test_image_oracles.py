"""Radar and pixel image jobs against reference SQL and brute-force checks."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from prismark.plans import pixels as X
from prismark.plans import radar as R
from prismark.plans.oracles import sql_for

from compare import assert_same
from conftest import odd_dir, sf_dir

JOBS = {
    "radar_band_stack": R.band_stack,
    "radar_ingest_validate": R.ingest_validate,
    "radar_angle_forward_fill": R.angle_forward_fill,
    "radar_flip_augment": R.flip_augment,
    "pixel_ingest_images": X.ingest_images,
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, where):
    d = sf_dir("0.01") if where == "sf0.01" else odd_dir()
    assert_same(JOBS[name](spark, d), sql_for(name), d)


@pytest.mark.parametrize("where", ["sf0.1", "odd"])
def test_stratified_folds_balance(spark, where):
    d = sf_dir("0.1") if where == "sf0.1" else odd_dir()
    rows = R.stratified_folds(spark, d).collect()
    lab = spark.read.parquet(f"{d}/radar_scans.parquet").filter("is_iceberg is not null")
    assert sorted(r["id"] for r in rows) == sorted(r["id"] for r in lab.select("id").collect())
    sizes = {}
    for r in rows:
        sizes.setdefault(r["is_iceberg"], [0, 0, 0])[r["fold"]] += 1
    for per in sizes.values():
        assert max(per) - min(per) <= 1
    total = [sum(p[f] for p in sizes.values()) for f in range(3)]
    assert max(total) - min(total) <= 2
    again = sorted(tuple(r) for r in R.stratified_folds(spark, d).collect())
    assert again == sorted(tuple(r) for r in rows)


def test_rotate_zoom_identity_and_quarter_turn(spark):
    from prismark.operators.images import rotate_zoom

    img = np.arange(25, dtype=np.float32).reshape(5, 5)
    df = spark.createDataFrame([(img.ravel().tolist(),)], "b array<float>")
    same = df.select(rotate_zoom("b", 5, F.lit(0.0), F.lit(1.0)).alias("o")).first()["o"]
    assert np.allclose(np.array(same).reshape(5, 5), img, atol=1e-4)
    turned = df.select(rotate_zoom("b", 5, F.lit(90.0), F.lit(1.0)).alias("o")).first()["o"]
    out = np.array(turned).reshape(5, 5)
    # a quarter turn maps the image onto a rotated copy of itself
    assert any(np.allclose(out, np.rot90(img, k), atol=1e-3) for k in (1, 3))


def test_epoch_batches_laws(spark):
    d = sf_dir("0.1")
    out = X.training_batches(spark, d)
    n = spark.read.parquet(f"{d}/pixel_images.parquet").filter("label is not null").count()
    pdf = out.toPandas()
    assert len(pdf) == 3 * (n // 100) * 100
    for e, g in pdf.groupby("epoch"):
        assert g["image_id"].is_unique
        assert (g.groupby("batch").size() == 100).all()
    first = pdf[pdf.epoch == 0].sort_values(["batch", "image_id"])
    ids = sorted(spark.read.parquet(f"{d}/pixel_images.parquet").filter("label is not null")
                 .select("image_id").toPandas()["image_id"])[: (n // 100) * 100]
    assert list(first["image_id"]) == ids
    assert not (pdf[pdf.epoch == 1].sort_values(["batch"])["image_id"].values[:100] == ids[:100]).all()


def test_conv_features_match_direct_numpy(spark):
    from prismark.operators.images import conv_relu_pool

    d = odd_dir()
    feats = {r["image_id"]: np.array(r["features"]) for r in X.conv_features(spark, d).collect()}
    imgs = {r["image_id"]: np.array(r["image"], dtype=np.float32).reshape(28, 28) for r in X.images(spark, d).collect()}
    assert feats.keys() == imgs.keys()
    for k, img in imgs.items():
        l1 = conv_relu_pool(img[None])
        assert np.allclose(feats[k][:4], l1.max(axis=(2, 3))[0], atol=1e-5)
