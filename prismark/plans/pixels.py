"""Pixel image jobs: wide rows to image arrays, training batches and
convolution features.

The table stores one column per pixel. ``image_array`` gathers them into one
array per row inside the scan's projection; convolution features run numpy on
Arrow batches per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prismark.operators.images import conv_feature_frame
from prismark.operators.sampling import epoch_batches
from prismark.session import read_table
from prismark.sources.schemas import PIXEL_COLUMNS

SIDE = 28
CLASSES = 10


def pixel_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pixel_images")


def image_array() -> F.Column:
    """pixel0..pixel783 scaled to [0, 1] as array<float> (null pixels stay null)."""
    return F.transform(F.array(*PIXEL_COLUMNS), lambda x: (x / 255.0).cast("float"))


def one_hot_label(label: str = "label", classes: int = CLASSES) -> F.Column:
    l = F.col(label)
    return F.when(l.isNotNull(), F.transform(F.sequence(F.lit(0), F.lit(classes - 1)),
                                             lambda i: F.when(i == l, F.lit(1.0)).otherwise(F.lit(0.0)).cast("float")))


def images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows (no null pixel) as (image_id, label, image)."""
    whole = pixel_images(spark, data_dir).dropna(subset=PIXEL_COLUMNS)
    return whole.select("image_id", "label", image_array().alias("image"))


def ingest_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return images(spark, data_dir).select(
        "image_id", "label", "image", F.lit(SIDE).alias("height"), F.lit(SIDE).alias("width"),
        F.lit(1).alias("channels"), one_hot_label().alias("onehot"))


def training_batches(spark: SparkSession, data_dir: str, batch_size: int = 100, epochs: int = 3) -> DataFrame:
    lab = pixel_images(spark, data_dir).filter(F.col("label").isNotNull()).select("image_id")
    return epoch_batches(lab, "image_id", batch_size, epochs, seed="pixel-epochs")


def conv_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two fixed conv-ReLU-max-pool layers per image, pooled and flattened into
    one feature vector (array<float>) per image."""
    return conv_feature_frame(images(spark, data_dir), "image_id", "image", SIDE, extra=["label"])
