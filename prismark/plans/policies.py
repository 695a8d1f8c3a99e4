"""Insurance policy jobs: profiling of -1 missing markers, encodings, splits,
feature screening statistics and ordering.

The policy table is the largest input. Re-sent copies share an id and are
identical, so every job first keeps one row per id (only rows with copies are
gathered, with map-side de-duplication, so a hot id never lands whole in one task). Per-column
reports run as one wide aggregate; per-value statistics aggregate before any
join, and joined statistics tables are broadcast only after a size check.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prismark.operators import profile, stats
from prismark.operators.encode import (
    apply_target_encoding, fold_target_encoding, label_codes, polynomial_terms, standard_scale,
    target_encoding_table,
)
from prismark.operators.ordering import global_row_index, prefix_sums, top_k_per_group
from prismark.operators.rows import drop_copies
from prismark.operators.sampling import kfold, sample_fraction, undersample
from prismark.session import cut_lineage, read_table, work_path
from prismark.sources.schemas import (
    POLICIES, POLICY_BIN, POLICY_CAT, POLICY_COLUMNS, POLICY_INTERVAL, POLICY_ORDINAL,
)

MISSING = -1
DECILES = [i / 10 for i in range(11)]


def raw_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "policies")


def distinct_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per policy id (re-sent copies are identical, so any copy will do)."""
    return drop_copies(raw_policies(spark, data_dir), "id")


def labelled(df: DataFrame) -> DataFrame:
    return df.filter(F.col("target").isNotNull())


def as_null(c: str):
    """The column with the -1 missing marker turned into null."""
    return F.when(F.col(c) != F.lit(MISSING), F.col(c))


# ------------------------------------------------------------------ ingest
def invalid_reason() -> F.Column:
    """Why a row is rejected, or null for a valid row (first failing rule wins)."""
    bad_bin = None
    for c in POLICY_BIN:
        cond = F.col(c).isNotNull() & ~F.col(c).isin(0, 1, MISSING)
        bad_bin = cond if bad_bin is None else bad_bin | cond
    return (F.when(F.col("id").isNull(), F.lit("id is null"))
            .when(F.col("quote_ts").isNull(), F.lit("quote_ts is null"))
            .when(F.col("target").isNotNull() & ~F.col("target").isin(0, 1), F.lit("target not 0, 1 or null"))
            .when(bad_bin, F.lit("flag not 0, 1 or null")))


def ingest_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean policy table: -1 markers to null, one row per id, invalid rows to a
    quarantine table with their reason. Both tables are rewritten on every run,
    so a rerun on the same input leaves them unchanged."""
    raw = raw_policies(spark, data_dir).withColumn("_reason", invalid_reason())
    clean = ["id", "target", "quote_ts", *[as_null(c).alias(c) for c in POLICY_COLUMNS]]
    invalid = raw.filter(F.col("_reason").isNotNull()).distinct().select(*clean, "_reason")
    invalid.write.mode("overwrite").parquet(work_path(spark, "policy_quarantine"))
    valid = drop_copies(raw.filter(F.col("_reason").isNull()), "id").select(*clean)
    path = work_path(spark, "policy_clean")
    valid.write.mode("overwrite").parquet(path)
    return spark.read.schema(POLICIES).parquet(path)


# ------------------------------------------------------------------ profiles
def column_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, role, measurement level, keep flag, row count and present-value
    count of every column."""
    df = distinct_policies(spark, data_dir)
    names = {T.LongType(): "bigint", T.IntegerType(): "int", T.DoubleType(): "double",
             T.TimestampType(): "timestamp"}
    meta = []
    for f in POLICIES.fields:
        c = f.name
        role = {"id": "id", "target": "target", "quote_ts": "time"}.get(c, "input")
        if "bin" in c or c == "target":
            level = "binary"
        elif "cat" in c or c == "id":
            level = "nominal"
        elif c == "quote_ts":
            level = None
        elif isinstance(f.dataType, T.IntegerType) or isinstance(f.dataType, T.LongType):
            level = "ordinal"
        else:
            level = "interval"
        meta.append((c, names.get(f.dataType, f.dataType.simpleString()), role, level, c != "id"))
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, (c, dtype, *_rest) in enumerate(meta):
        present = F.col(c).isNotNull() if dtype == "timestamp" else (F.col(c).isNotNull() & (F.col(c) != MISSING))
        aggs.append(F.count_if(present).alias(f"p{i}"))
    one = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column"), F.lit(d).alias("dtype"), F.lit(r).alias("role"),
                        F.lit(lv).cast("string").alias("level"), F.lit(k).alias("keep"),
                        F.col("_rows").alias("rows"), F.col(f"p{i}").alias("present"))
               for i, (c, d, r, lv, k) in enumerate(meta)]
    return one.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def binary_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.binary_counts(distinct_policies(spark, data_dir), POLICY_BIN)


def cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values (ignoring -1) of every integer non-flag column."""
    cols = [c for c in POLICY_COLUMNS if c in POLICY_CAT or c in POLICY_ORDINAL]
    return profile.cardinality(distinct_policies(spark, data_dir), cols, missing=MISSING)


def sentinel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing markers per column. Each row's markers are packed into the bits of
    one number, so that taking out re-sent copies moves two columns, not forty."""
    bits = {c: 1 << i for i, c in enumerate(POLICY_COLUMNS)}
    marks = reduce(Column.bitwiseOR, [F.when(F.col(c) == MISSING, F.lit(b)).otherwise(0).cast("long") for c, b in bits.items()])
    once = raw_policies(spark, data_dir).select("id", marks.alias("_marks")).dropDuplicates(["id"])
    flags = once.select(*[F.when(F.col("_marks").bitwiseAND(F.lit(b)) != 0, MISSING).otherwise(0).alias(c) for c, b in bits.items()])
    return profile.sentinel_profile(flags, POLICY_COLUMNS, MISSING).select("column", "missing", "share")


def sparse_column_drop(spark: SparkSession, data_dir: str, max_share: float = 0.4) -> DataFrame:
    """Share of -1 markers per column and whether it exceeds ``max_share``."""
    prof = profile.sentinel_profile(distinct_policies(spark, data_dir), POLICY_COLUMNS, MISSING, keep_all=True)
    return prof.select("column", F.coalesce("share", F.lit(0.0)).alias("share"),
                       (F.coalesce("share", F.lit(0.0)) > max_share).alias("dropped"))


def variance_filter(spark: SparkSession, data_dir: str, threshold: float = 0.01) -> DataFrame:
    """Population variance of present values per column; kept when above the threshold."""
    df = distinct_policies(spark, data_dir)
    one = df.agg(*[F.var_pop(as_null(c)).alias(f"v{i}") for i, c in enumerate(POLICY_COLUMNS)])
    structs = [F.struct(F.lit(c).alias("column"), F.col(f"v{i}").alias("variance"),
                        F.coalesce(F.col(f"v{i}") > threshold, F.lit(False)).alias("kept"))
               for i, c in enumerate(POLICY_COLUMNS)]
    return one.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def nullity_by_id_range(spark: SparkSession, data_dir: str, buckets: int = 20) -> DataFrame:
    """Share of -1 markers per column in each of twenty equal id ranges."""
    df = distinct_policies(spark, data_dir)
    prof = profile.sentinel_profile(df, POLICY_COLUMNS, MISSING)
    # column names only: at most one per table column
    cols = [r["column"] for r in prof.select("column").collect()]
    order = {c: i for i, c in enumerate(POLICY_COLUMNS)}
    cols.sort(key=order.get)
    if not cols:
        return spark.createDataFrame([], "bucket int, column string, rows bigint, missing bigint, share double")
    return profile.nullity_by_range(df, "id", cols, buckets, MISSING)


# ------------------------------------------------------------------ statistics
def corr_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    df = distinct_policies(spark, data_dir).select(*[as_null(c).alias(c) for c in POLICY_INTERVAL])
    return stats.corr_pairs(df, POLICY_INTERVAL)


def feature_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized Gini of each raw ps_ column (-1 included) used as a claim score."""
    df = labelled(distinct_policies(spark, data_dir))
    long = df.select("target", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in POLICY_COLUMNS
    ])).alias("r")).select("target", "r.column", "r.value")
    return stats.normalized_gini(long, "target", F.col("value"), by=["column"])


def mutual_information(spark: SparkSession, data_dir: str) -> DataFrame:
    df = labelled(distinct_policies(spark, data_dir)).select(
        "target", *[as_null(c).alias(c) for c in POLICY_INTERVAL])
    return stats.mutual_information(df, POLICY_INTERVAL, "target", DECILES)


# ------------------------------------------------------------------ features
def polynomial_features(spark: SparkSession, data_dir: str) -> DataFrame:
    df = distinct_policies(spark, data_dir).select("id", *[as_null(c).alias(c) for c in POLICY_INTERVAL])
    return df.select("id", *polynomial_terms(POLICY_INTERVAL))


def standard_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    df = distinct_policies(spark, data_dir).select("id", "target", *[as_null(c).alias(c) for c in POLICY_INTERVAL])
    return df.select("id", *standard_scale(df, labelled(df), POLICY_INTERVAL))


def target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed claim rate of ps_car_11_cat (m = 200, s = 10), fitted on labelled rows."""
    df = distinct_policies(spark, data_dir).select("id", "target", "ps_car_11_cat")
    table, prior = target_encoding_table(labelled(df), "ps_car_11_cat", "target", 200, 10, MISSING)
    return apply_target_encoding(df, "ps_car_11_cat", table, prior, "enc").select("id", "ps_car_11_cat", "enc")


def with_folds(df: DataFrame, k: int = 5, seed: str = "policy-kfold") -> DataFrame:
    """Labelled rows get a shuffled fold 0..k-1; unlabelled rows get null."""
    folds = kfold(labelled(df).select("id"), "id", k, seed=seed)
    return df.join(folds, "id", "left")


def fold_target_encoding_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold target encoding of every _cat column over five folds."""
    df = distinct_policies(spark, data_dir).select("id", "target", *POLICY_CAT)
    # the folded table feeds several fitting aggregates and the final projection:
    # materialise it once instead of recomputing the de-duplication for each
    folded = cut_lineage(with_folds(df))
    enc = fold_target_encoding(folded, POLICY_CAT, "target", "fold", 5, 200, 10, MISSING)
    return enc.select("id", "fold", *[f"enc_{c}" for c in POLICY_CAT])


def _print(c: str) -> F.Column:
    """Value as text: -1 prints 'nan', an int as digits, a double as its
    shortest decimal (Spark's double-to-text cast keeps one fractional digit)."""
    return F.when(F.col(c) == MISSING, F.lit("nan")).otherwise(F.col(c).cast("string"))


def feature_crosses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text crosses of ps_reg_01 with ps_car_02_cat and ps_car_04_cat, each coded
    by its sorted position among all distinct crosses."""
    df = distinct_policies(spark, data_dir)
    x = df.select(
        "id",
        F.concat(_print("ps_reg_01"), F.lit("_"), _print("ps_car_02_cat")).alias("x1"),
        F.concat(_print("ps_reg_01"), F.lit("_"), _print("ps_car_04_cat")).alias("x2"),
    )
    x = label_codes(x, "x1", "x1_code")
    x = label_codes(x, "x2", "x2_code")
    return x.select("id", "x1", "x1_code", "x2", "x2_code")


# ------------------------------------------------------------------ samples and order
def kfold_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return kfold(labelled(distinct_policies(spark, data_dir)).select("id"), "id", 5, seed="policy-kfold")


def sample_tenth(spark: SparkSession, data_dir: str) -> DataFrame:
    df = labelled(distinct_policies(spark, data_dir)).select("id", "target", "ps_car_13")
    return sample_fraction(df, "id", 0.1, seed="policy-sample")


def undersample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    df = labelled(distinct_policies(spark, data_dir)).select("id", "target")
    return undersample(df, "target", "id", 0.1, seed="policy-undersample")


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    df = distinct_policies(spark, data_dir).select("id", "ps_car_04_cat", "ps_car_13")
    out = top_k_per_group(df, ["ps_car_04_cat"], [F.col("ps_car_13").desc(), F.col("id")], 5)
    return out.select("id", "ps_car_04_cat", "ps_car_13", F.col("rank").cast("int"))


def row_numbering(spark: SparkSession, data_dir: str) -> DataFrame:
    df = distinct_policies(spark, data_dir).select("id", "quote_ts")
    return global_row_index(df, [F.col("quote_ts"), F.col("id")]).select("id", "row_index")


# ------------------------------------------------------------------ drift
def scoring_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the values of every column in policies to be scored differ from those of labelled ones.

    The distance of two sets of category codes is half the sum of differences
    between their shares; that of two sets of numbers is the largest difference
    between their running shares. Missing markers are left out and reported apart."""
    rows = distinct_policies(spark, data_dir).select(F.col("target").isNotNull().alias("known"), *POLICY_COLUMNS)
    values = profile.unpivot_values(rows, POLICY_COLUMNS, cast="double", keep=["known"])
    present = (F.col("value") != MISSING) & ~F.isnan("value")
    counts = values.select("known", "column", F.when(present, F.col("value")).alias("value")).groupBy("column", "value").agg(
        F.count_if("known").alias("known"), F.count_if(~F.col("known")).alias("others"))
    counts = cut_lineage(counts)
    found = F.col("value").isNotNull()
    totals = counts.groupBy("column").agg(
        F.sum("known").alias("all_known"), F.sum("others").alias("all_others"),
        F.coalesce(F.sum(F.when(found, F.col("known"))), F.lit(0)).alias("n_known"),
        F.coalesce(F.sum(F.when(found, F.col("others"))), F.lit(0)).alias("n_others"))
    gaps = counts.where(found).join(totals.where("n_known > 0 and n_others > 0"), "column").select(
        "column", "value", (F.col("known") / F.col("n_known") - F.col("others") / F.col("n_others")).alias("gap"))
    # The gaps of a column add up to nothing, so one running sum serves all columns.
    running = prefix_sums(gaps, [F.col("column"), F.col("value")], "gap", "before")
    distance = F.when(F.col("column").endswith("_cat"), F.sum(F.abs("gap")) / 2).otherwise(F.max(F.abs(F.col("before") + F.col("gap"))))
    share = lambda part, whole: F.try_divide(F.col(whole) - F.col(part), F.col(whole))
    return totals.join(running.groupBy("column").agg(F.least(distance, F.lit(1.0)).alias("distance")), "column", "left").select(
        "column", share("n_known", "all_known").alias("missing_labelled"), share("n_others", "all_others").alias("missing_unlabelled"),
        "distance")
