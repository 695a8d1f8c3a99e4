"""Jobs on a few rows written by hand, with the results worked out by hand."""

import datetime

import pytest
from pyspark.sql import functions as F

from prismark.operators.quantiles import column_medians, column_quantiles, group_quantiles
from prismark.operators.stats import mutual_information, normalized_gini
from prismark.plans import households, policies, radar
from prismark.session import work_path
from prismark.sources.schemas import SCHEMAS


@pytest.fixture
def table(spark, tmp_path):
    """Writes a table from rows that name only some columns, and returns the folder."""
    def write(name, rows):
        schema = SCHEMAS[name]
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(data, schema).write.mode("overwrite").parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)
    return write


def test_years_behind_in_school(spark, table):
    years = [("a", None, 10), ("b", None, 5), ("c", None, 20), ("d", 99.0, 12), ("e", 3.0, 12), ("f", None, None)]
    folder = table("persons", [{"person_id": p, "rez_esc": r, "age": a, "dependency": "nan"} for p, r, a in years])
    got = {r.person_id: (r.rez_esc, r.dependency) for r in households.ingest_coerce(spark, folder).collect()}
    assert got == {"a": (None, None), "b": (0.0, None), "c": (0.0, None), "d": (5.0, None), "e": (3.0, None), "f": (None, None)}


def test_malformed_scans_hand_on_their_angle(spark, table):
    band = [0.0] * 5625
    folder = table("radar_scans", [
        {"id": "a", "band_1": band, "band_2": band, "inc_angle": "30.5"}, {"id": "b", "band_1": band[1:], "band_2": band, "inc_angle": "41.25"},
        {"id": "c", "band_1": band, "band_2": band, "inc_angle": "na"}])
    got = {r.id: r.angle for r in radar.valid_scans_with_angle(spark, folder).select("id", "angle").collect()}
    assert got == {"a": 30.5, "c": 41.25}


def test_rejected_policies_are_kept_once(spark, table):
    when = datetime.datetime(2025, 3, 1)
    good, bad = {"id": 1, "quote_ts": when, "target": 1}, {"id": 2, "quote_ts": when, "target": 7}
    assert policies.ingest_clean(spark, table("policies", [good, good, bad, bad])).count() == 1
    assert spark.read.parquet(work_path(spark, "policy_quarantine")).count() == 1


def test_quantiles_equal_those_of_one_buffer(spark):
    df = spark.range(500).select((F.col("id") % 3).alias("g"), F.when(F.col("id") % 11 > 0, F.rand(4) * 90).alias("x"),
                                 F.lit(None).cast("double").alias("none"), (F.col("id") % 4).alias("few"))
    probs = [0.0, 0.1, 0.25, 0.5, 0.99, 1.0]
    df = df.cache()
    want = {r[0]: r[1] for r in df.groupBy("g").agg(F.percentile("x", F.array(*map(F.lit, probs)))).collect()}
    got = {r.g: r.quantiles for r in group_quantiles(df, F.col("x"), ["g"], probs).collect()}
    assert got.keys() == want.keys() and all(got[g] == pytest.approx(want[g]) for g in got)
    assert column_quantiles(df, ["none", "few"], [0.5]) == {"none": [], "few": [1.5]}
    assert column_medians(df, ["none"]) == {"none": None}
    found = mutual_information(df.withColumn("y", F.col("few") % 2), ["few", "none"], "y", [0.0, 0.5, 1.0]).collect()
    assert {r["column"]: r.n for r in found} == {"few": 500, "none": 0}


def test_gini_of_groups(spark):
    rows = [("a", 1, 0.9), ("a", 0, 0.1), ("a", 0, 0.2), ("b", 1, 0.1), ("b", 0, 0.9), ("c", 1, 0.5), ("c", 0, 0.5), ("d", 1, 0.3)]
    df = spark.createDataFrame(rows, "g string, y int, s double")
    assert {r.g: r.gini for r in normalized_gini(df, "y", F.col("s"), ["g"]).collect()} == {"a": 1.0, "b": -1.0, "c": 0.0, "d": None}
    assert normalized_gini(df.where("g < 'c'"), "y", F.col("s")).first().gini == 0.0  # 3 of 6 pairs are in order, ties counting half
