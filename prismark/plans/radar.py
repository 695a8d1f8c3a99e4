"""Radar scan jobs: validation, angle repair, channel stacking, folds,
augmentation and the image-plus-angle classifier.

A scan is two 75x75 bands stored as flat float arrays. Per-pixel work is done
with Spark's array functions inside the scan's task; ordering work (forward
fill in id order) uses the distributed row numbering of ``operators.ordering``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from prismark.functions.columns import parse_double, uniform
from prismark.operators.images import block_pool, band_summary, flip, rotate_zoom, stack_channels, valid_band
from prismark.operators.ordering import forward_fill
from prismark.operators.rows import union_labelled
from prismark.operators.sampling import stratified_kfold
from prismark.session import read_table, work_path
from prismark.sources.files import read_json_records
from prismark.sources.schemas import RADAR_SCANS

SIDE = 75
PIXELS = SIDE * SIDE


def scans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "radar_scans")


def is_valid() -> F.Column:
    return valid_band("band_1", PIXELS) & valid_band("band_2", PIXELS)


def valid_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    return scans(spark, data_dir).filter(is_valid())


def with_angle(df: DataFrame) -> DataFrame:
    """``angle``: parsed incidence angle, gaps filled with the last readable
    angle before them in id order; ``filled`` marks filled rows."""
    parsed = df.withColumn("_parsed", parse_double("inc_angle"))
    out = forward_fill(parsed, "_parsed", [F.col("id")], "angle")
    return out.withColumn("filled", F.col("_parsed").isNull() & F.col("angle").isNotNull()).drop("_parsed")


def valid_scans_with_angle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid scans with the angle filled over all scans: a malformed scan's angle counts.
    Only ids and angles are sorted, never images."""
    angles = with_angle(scans(spark, data_dir).select("id", "inc_angle").dropDuplicates(["id"]))
    return valid_scans(spark, data_dir).join(angles.select("id", "angle", "filled"), "id", "left")


# ------------------------------------------------------------------ ingest
DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def import_scans(spark: SparkSession, train: str, test: str) -> DataFrame:
    """Scans from JSON files that hold an array of records each: ``train`` with labels, ``test`` without.

    The angle is a number in some records and text, such as ``na``, in others;
    text gives null and loses no scan. Band values that aren't finite are null."""
    known, others = (read_json_records(spark, path, schema, lines=False) for path, schema in (
        (train, RADAR_SCANS), (test, StructType([f for f in RADAR_SCANS if f.name != "is_iceberg"]))))
    finite = lambda band: F.transform(band, lambda v: F.when(F.abs(v) < float("inf"), v))
    return union_labelled(known, others).select(
        "id", "split", "is_iceberg", F.when(F.col("inc_angle").rlike(DECIMAL), F.col("inc_angle")).try_cast("double").alias("inc_angle"),
        finite("band_1").alias("band_1"), finite("band_2").alias("band_2"))


def ingest_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid scans with their parsed angle, written to the shared folder;
    malformed scans go to a quarantine table with their band lengths."""
    df = scans(spark, data_dir).withColumn("_ok", is_valid())
    bad = df.filter(~F.col("_ok")).select("id", F.size("band_1").alias("band_1_len"), F.size("band_2").alias("band_2_len"))
    bad.write.mode("overwrite").parquet(work_path(spark, "radar_quarantine"))
    good = df.filter(F.col("_ok")).select("id", parse_double("inc_angle").alias("angle"), "is_iceberg", "band_1", "band_2")
    path = work_path(spark, "radar_valid")
    good.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def angle_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_angle(scans(spark, data_dir).select("id", "inc_angle")).select("id", "angle", "filled")


def band_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    df = valid_scans(spark, data_dir)
    return df.select("id", stack_channels("band_1", "band_2").alias("image"), F.lit(SIDE).alias("height"),
                     F.lit(SIDE).alias("width"), F.lit(3).alias("channels"), "is_iceberg")


# ------------------------------------------------------------------ folds and augmentation
def stratified_folds(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    lab = scans(spark, data_dir).filter(F.col("is_iceberg").isNotNull()).select("id", "is_iceberg")
    return stratified_kfold(lab, "is_iceberg", "id", k, seed="radar-folds")


def flipped(df: DataFrame, seed: str = "radar-flip") -> DataFrame:
    h = uniform("id", seed + "#h") < 0.5
    v = uniform("id", seed + "#v") < 0.5
    return df.withColumn("hflip", h).withColumn("vflip", v).withColumns({
        "band_1": flip("band_1", SIDE, F.col("hflip"), F.col("vflip")),
        "band_2": flip("band_2", SIDE, F.col("hflip"), F.col("vflip")),
    })


def flip_augment(spark: SparkSession, data_dir: str) -> DataFrame:
    return flipped(valid_scans(spark, data_dir)).select("id", "hflip", "vflip", "band_1", "band_2", "is_iceberg")


def rotate_zoom_copies(df: DataFrame, copies: int = 1, max_degrees: float = 10.0, zoom_range=(0.8, 1.2),
                       seed: str = "radar-rotate-zoom") -> DataFrame:
    """``copies`` rotated and zoomed copies of every row; all other columns kept."""
    c = df.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(copies))))
    key = F.concat_ws("#", F.col("id"), F.col("copy").cast("string"))
    deg = (uniform(key, seed + "#angle") * 2 - 1) * max_degrees
    zoom = F.lit(zoom_range[0]) + uniform(key, seed + "#zoom") * (zoom_range[1] - zoom_range[0])
    c = c.withColumn("degrees", deg).withColumn("zoom", zoom)
    return c.withColumns({
        "band_1": rotate_zoom("band_1", SIDE, F.col("degrees"), F.col("zoom")),
        "band_2": rotate_zoom("band_2", SIDE, F.col("degrees"), F.col("zoom")),
    })


def rotate_zoom_augment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rotated/zoomed copies of labelled valid scans, keeping label, filled angle and fold."""
    base = valid_scans_with_angle(spark, data_dir)
    folds = stratified_folds(spark, data_dir).select("id", "fold")
    # Shuffled on both sides, or Spark may send all bands to every task: it takes arrays for much smaller than they are.
    lab = base.join(folds.hint("merge"), "id")
    out = rotate_zoom_copies(lab)
    return out.select("id", "copy", "fold", "angle", "is_iceberg", "degrees", "zoom", "band_1", "band_2")


# ------------------------------------------------------------------ features
def image_features(df: DataFrame) -> DataFrame:
    """Frozen featurizer over the three-channel image: whole-band statistics and
    15x15 max-pooled grids of both bands and their mean."""
    mean_band = F.zip_with("band_1", "band_2", lambda x, y: (x + y) / 2)
    d = df.withColumn("_mean", mean_band)
    cols = []
    for name in ("band_1", "band_2", "_mean"):
        cols += band_summary(name, name.strip("_"))
    pooled = F.concat(block_pool("band_1", SIDE, 15), block_pool("band_2", SIDE, 15), block_pool("_mean", SIDE, 15))
    return d.select("*", *cols, pooled.alias("pooled")).drop("_mean")
