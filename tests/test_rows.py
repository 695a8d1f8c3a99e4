"""Reading raw files, and choosing, combining and recoding rows."""

import pytest
from pyspark.sql import functions as F

from prismark.functions.columns import add_noise, recode, row_mean
from prismark.operators.rows import align_columns, drop_copies, drop_rows, slice_rows, union_labelled
from prismark.plans.policies import distinct_policies
from prismark.sources.files import read_csv, read_json_records


def test_csv_and_json(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,name,x\n1,"Braund, ""Owen""",-1\n2,,2.5\n')
    rows = read_csv(spark, str(tmp_path / "a.csv"), "id long, name string, x double", missing=["-1"]).collect()
    assert [tuple(r) for r in rows] == [(1, 'Braund, "Owen"', None), (2, None, 2.5)]
    (tmp_path / "a.json").write_text('{"id": "a", "band": [1.5, 2]}\n{"id": "b"}\n')
    (tmp_path / "b.json").write_text('[{"id": "a", "band": [1.5, 2]},\n {"id": "b"}]')
    for name, lines in (("a", True), ("b", False)):
        rows = read_json_records(spark, str(tmp_path / f"{name}.json"), "id string, band array<double>", lines).collect()
        assert [tuple(r) for r in rows] == [("a", [1.5, 2.0]), ("b", None)]


def test_rows(spark):
    df = spark.range(20).withColumn("g", F.col("id") % 3)
    assert [r.id for r in slice_rows(df, [F.desc("id")], 2, 5).orderBy("id").collect()] == [15, 16, 17]
    assert drop_rows(df, df.where("id > 4"), ["id"]).count() == 5
    both = union_labelled(df, spark.range(2))
    assert both.where("split = 'test' and g is null").count() == 2 and both.count() == 22
    a, b = align_columns(df, spark.range(1).selectExpr("1 as h", "id"))
    assert a.columns == b.columns == ["id"]


def test_columns(spark):
    df = spark.createDataFrame([("a", 1.0, None), ("b", 2.0, 4.0), (None, None, None)], "k string, x double, y double")
    got = df.select(recode("k", {"a": "z"}), row_mean(["x", "y"])).collect()
    assert [tuple(r) for r in got] == [("z", 1.0), ("b", 3.0), (None, None)]
    noisy = spark.range(4000).select(add_noise(F.lit(10.0), 0.1, "id", "noise").alias("x")).agg(F.avg("x"), F.stddev("x")).first()
    assert noisy[0] == pytest.approx(10, abs=0.1) and noisy[1] == pytest.approx(1, abs=0.1)


def test_only_rows_with_copies_are_gathered(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (None, "c"), (None, "c"), (3, None)], "k int, v string")
    assert sorted(map(tuple, drop_copies(rows, "k").collect()), key=str) == [(1, "a"), (2, "b"), (3, None), (None, "c")]
    assert "Aggregate" not in drop_copies(rows.where("k != 2"), "k")._jdf.queryExecution().optimizedPlan().toString()
    spark.range(5).write.parquet(str(tmp_path / "policies.parquet"))
    policies = distinct_policies(spark, str(tmp_path))
    assert policies.count() == 5
    assert "Aggregate" not in policies._jdf.queryExecution().optimizedPlan().toString()
