"""Household survey jobs: ingest, label repair, head features, member rollups,
profiles, correlations and the household feature table.

Persons are listed per household; re-sent copies share a ``person_id`` and are
identical, so jobs keep one row per ``person_id``. Household level statistics
are grouped aggregates (map-side combined, so a very large household costs one
partial row per task) and are joined back to persons on ``household_id``;
adaptive execution can split that join when one household is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prismark.functions.columns import argmax_position, first_flag_code, flag, yes_no_number
from prismark.functions.distributions import correlation_p
from prismark.operators import profile, stats
from prismark.operators.encode import minmax_from
from prismark.operators.quantiles import column_medians
from prismark.session import read_table, work_path
from prismark.sources.schemas import PERSONS

ROLLUP_COLUMNS = ["age", "escolari", "rez_esc", "male", "v18q", "mobilephone"]
FILL_SCALE_COLUMNS = ["age", "escolari", "meaneduc", "overcrowding", "v2a1", "rooms"]
# Head columns checked for near-duplicates, in priority order (earlier wins).
CORRELATION_COLUMNS = ["age", "SQBage", "agesq", "escolari", "SQBescolari", "male", "female", "area1", "area2",
                       "hhsize", "tamviv", "hogar_nin", "meaneduc", "SQBmeaned", "rooms", "bedrooms",
                       "overcrowding", "qmobilephone"]
TARGET_CORRELATION_FEATURES = ["meaneduc", "escolari", "age", "rooms", "overcrowding", "hhsize", "v2a1",
                               "qmobilephone", "hogar_nin", "dependency"]
TENURE_COLUMNS = [f"tipovivi{i}" for i in range(1, 6)]
YES_NO_COLUMNS = ["dependency", "edjefe", "edjefa"]
MAX_YEARS_BEHIND = 5


def persons(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "persons")


def distinct_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per person (re-sent copies are identical, so any copy will do)."""
    return persons(spark, data_dir).dropDuplicates(["person_id"])


def heads(df: DataFrame) -> DataFrame:
    return df.filter(F.col("parentesco1") == 1)


def labelled(df: DataFrame) -> DataFrame:
    return df.filter(F.col("target").isNotNull())


def household_heads(df: DataFrame) -> DataFrame:
    """Per household: whether it has a head, and the head (smallest person_id
    among members with parentesco1 = 1) with its target."""
    is_head = F.col("parentesco1") == 1
    return df.groupBy("household_id").agg(
        F.count(F.lit(1)).alias("members"),
        F.max(flag(is_head)).alias("has_head"),
        F.min(F.when(is_head, F.col("person_id"))).alias("head_id"),
        F.min_by(F.when(is_head, F.col("target")), F.when(is_head, F.col("person_id"))).alias("head_target"),
    ).select("household_id", "members", (F.col("has_head") == 1).alias("has_head"), "head_id", "head_target")


# ------------------------------------------------------------------ ingest
def coerce_columns(df: DataFrame) -> DataFrame:
    """yes/no texts to numbers, capped years behind in school and explained gaps filled."""
    age = F.col("age")
    rez = F.when(F.col("rez_esc") > MAX_YEARS_BEHIND, F.lit(float(MAX_YEARS_BEHIND))).otherwise(F.col("rez_esc"))
    rez = F.when(F.col("rez_esc").isNull() & ((age < 7) | (age > 19)), F.lit(0.0)).otherwise(rez)
    rent = F.when(F.col("v2a1").isNull() & (F.col("tipovivi1") == 1), F.lit(0.0)).otherwise(F.col("v2a1"))
    return df.withColumns({
        **{c: yes_no_number(c) for c in YES_NO_COLUMNS},
        "rez_esc": rez,
        "v18q1": F.coalesce(F.col("v18q1"), F.lit(0.0)),
        "v2a1": rent,
    })


def ingest_coerce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerced person table, written to the shared folder (replacing any earlier
    write) and read back."""
    df = coerce_columns(distinct_persons(spark, data_dir)).select(
        "person_id", "household_id", "target", *YES_NO_COLUMNS, "rez_esc", "v18q1", "v2a1")
    path = work_path(spark, "persons_coerced")
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ------------------------------------------------------------------ profiles
def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.null_profile(distinct_persons(spark, data_dir), [f.name for f in PERSONS.fields])


def rent_missing_by_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    df = distinct_persons(spark, data_dir)
    aggs = []
    for i, t in enumerate(TENURE_COLUMNS):
        aggs += [F.count_if((F.col(t) == 1) & F.col("v2a1").isNull()).alias(f"m{i}"),
                 F.count_if(F.col(t) == 1).alias(f"p{i}")]
    one = df.agg(*aggs)
    structs = [F.struct(F.lit(t).alias("tenure"), F.col(f"m{i}").alias("missing_rent"), F.col(f"p{i}").alias("persons"),
                        F.try_divide(F.col(f"m{i}"), F.col(f"p{i}")).alias("share"))
               for i, t in enumerate(TENURE_COLUMNS)]
    return one.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


# ------------------------------------------------------------------ labels
def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    df = distinct_persons(spark, data_dir)
    g = df.groupBy("household_id").agg(F.count(F.lit(1)).alias("members"),
                                       F.count_distinct("target").alias("labels"))
    return g.filter(F.col("labels") >= 2)


def headless_members(spark: SparkSession, data_dir: str) -> DataFrame:
    df = distinct_persons(spark, data_dir)
    hh = df.groupBy("household_id").agg(F.sum("parentesco1").alias("_heads")).filter(F.col("_heads") == 0)
    return df.join(hh.select("household_id"), "household_id", "left_semi").select(
        "person_id", "household_id", "target")


def repair_labels(df: DataFrame) -> DataFrame:
    """Every member takes the head's target; headless households keep theirs.
    Adds ``before`` (the stored target)."""
    hh = household_heads(df).select("household_id", "has_head", "head_target")
    j = df.join(hh, "household_id", "left")
    return j.withColumn("before", F.col("target")).withColumn(
        "target", F.when(F.col("has_head"), F.col("head_target")).otherwise(F.col("before"))
    ).drop("has_head", "head_target")


def label_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    return repair_labels(distinct_persons(spark, data_dir)).select("person_id", "household_id", "before", "target")


def predictions_to_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in household predictions (1 + members mod 4 for households with a
    head) copied to every unlabelled member; headless households get 4."""
    df = distinct_persons(spark, data_dir)
    hh = household_heads(df).select(
        "household_id", F.when(F.col("has_head"), F.lit(1) + F.col("members") % 4).alias("predicted"))
    return members_of_unlabelled(df, hh)


def members_of_unlabelled(df: DataFrame, predicted: DataFrame, default: int = 4) -> DataFrame:
    """Give every person with a null target its household's ``predicted`` class,
    or ``default`` when the household has none."""
    todo = df.filter(F.col("target").isNull()).select("person_id", "household_id")
    j = todo.join(predicted.select("household_id", "predicted"), "household_id", "left")
    return j.select("person_id", F.coalesce(F.col("predicted"), F.lit(default)).cast("int").alias("target"))


# ------------------------------------------------------------------ household features
def rollup_columns(cols=ROLLUP_COLUMNS) -> list:
    out = []
    for c in cols:
        x = F.col(c).cast("double")
        out += [F.min(x).alias(f"{c}_min"), F.max(x).alias(f"{c}_max"),
                F.coalesce(F.sum(x), F.lit(0.0)).alias(f"{c}_sum"), F.count(x).alias(f"{c}_count"),
                F.stddev_samp(x).alias(f"{c}_std"), (F.max(x) - F.min(x)).alias(f"{c}_range")]
    return out


def member_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_persons(spark, data_dir).groupBy("household_id").agg(*rollup_columns())


def head_feature_columns() -> dict:
    walls = argmax_position(["epared1", "epared2", "epared3"])
    roof = argmax_position(["etecho1", "etecho2", "etecho3"])
    floor = argmax_position(["eviv1", "eviv2", "eviv3"])
    elec = first_flag_code([("noelec", 0), ("coopele", 1), ("public", 2), ("planpri", 3)])
    warning = (F.coalesce(F.col("sanitario1"), F.lit(0)) + flag(elec == 0)
               + F.coalesce(F.col("pisonotiene"), F.lit(0)) + F.coalesce(F.col("abastaguano"), F.lit(0))
               + flag(F.col("cielorazo") == 0))
    bonus = (F.coalesce(F.col("refrig"), F.lit(0)) + F.coalesce(F.col("computer"), F.lit(0))
             + flag(F.col("v18q1") > 0) + F.coalesce(F.col("television"), F.lit(0)))

    def per(c):
        return F.try_divide(F.col(c).cast("double"), F.col("tamviv"))

    return {
        "walls": walls, "roof": roof, "floor": floor, "wrf": (walls + roof + floor).cast("int"),
        "elec": elec.cast("int"), "warning": warning.cast("int"), "bonus": bonus.cast("int"),
        "phones_pc": per("qmobilephone"), "tablets_pc": per("v18q1"), "rooms_pc": per("rooms"),
        "rent_pc": per("v2a1"),
    }


def head_features(spark: SparkSession, data_dir: str) -> DataFrame:
    h = heads(distinct_persons(spark, data_dir))
    return h.select("person_id", "household_id", *[e.alias(n) for n, e in head_feature_columns().items()])


def class_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    h = labelled(heads(distinct_persons(spark, data_dir)))
    counts = h.groupBy(head_feature_columns()["wrf"].alias("wrf"), "target").agg(F.count(F.lit(1)).alias("n"))
    # one row per (score, class): a handful of rows
    per_score = Window.partitionBy("wrf")
    return counts.select("wrf", "target", "n", (F.col("n") / F.sum("n").over(per_score)).alias("share"))


# ------------------------------------------------------------------ scaling and statistics
def fit_median_minmax(fit: DataFrame, cols) -> dict:
    """Medians, then min and max of the median-filled values, per column (two small aggregates)."""
    med = column_medians(fit, cols)
    filled = [F.coalesce(F.col(c).cast("double"), F.lit(med[c])) for c in cols]
    aggs = []
    for c, e in zip(cols, filled):
        aggs += [F.min(e).alias(f"lo_{c}"), F.max(e).alias(f"hi_{c}")]
    r = fit.agg(*aggs).first()
    return {c: (med[c], r[f"lo_{c}"], r[f"hi_{c}"]) for c in cols}


def apply_median_minmax(df: DataFrame, fitted: dict, prefix: str = "s_") -> list:
    out = []
    for c, (m, lo, hi) in fitted.items():
        x = F.coalesce(F.col(c).cast("double"), F.lit(m).cast("double"))
        out.append(minmax_from(lo, hi, x).alias(f"{prefix}{c}"))
    return out


def fill_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    h = heads(distinct_persons(spark, data_dir))
    fitted = fit_median_minmax(labelled(h), FILL_SCALE_COLUMNS)
    return h.select("person_id", *apply_median_minmax(h, fitted))


def correlated_columns(df: DataFrame, cols, threshold: float = 0.95) -> list[tuple[str, str | None]]:
    """(column, first earlier partner with |r| > threshold or None) in column order.

    The pair table has one row per column pair, so it is read on the driver."""
    pairs = stats.corr_pairs(df.select(*[F.col(c).cast("double").alias(c) for c in cols]), cols)
    r = {(row["a"], row["b"]): row["r"] for row in pairs.collect()}
    out = []
    for j, c in enumerate(cols):
        partner = next((cols[i] for i in range(j) if r.get((cols[i], c)) is not None
                        and abs(r[(cols[i], c)]) > threshold), None)
        out.append((c, partner))
    return out


def correlated_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    h = heads(distinct_persons(spark, data_dir))
    rows = [(c, p is not None, p) for c, p in correlated_columns(h, CORRELATION_COLUMNS)]
    return spark.createDataFrame(rows, "column string, dropped boolean, partner string")


def dependency_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    h = labelled(heads(distinct_persons(spark, data_dir)))
    xs = {"dependency": yes_no_number("dependency"),
          "rooms_per_capita": F.try_divide(F.col("rooms").cast("double"), F.col("tamviv"))}
    return stats.linear_trend(h, xs, F.col("target"))


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson, Spearman (Pearson of average ranks), their difference and the
    two-sided p-value of the Spearman coefficient, per feature."""
    h = labelled(heads(distinct_persons(spark, data_dir)))
    x = {c: (yes_no_number(c) if c == "dependency" else F.col(c).cast("double")) for c in TARGET_CORRELATION_FEATURES}
    structs = [F.struct(F.lit(c).alias("feature"), e.alias("x")) for c, e in x.items()]
    long = h.select("person_id", F.col("target").cast("double").alias("y"),
                    F.explode(F.array(*structs)).alias("r")).select("person_id", "y", "r.feature", "r.x")
    long = long.filter(F.col("x").isNotNull())
    ranked = stats.add_average_rank(long, ["feature"], "x", "rx")
    ranked = stats.add_average_rank(ranked, ["feature"], "y", "ry")
    per = ranked.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n"),
        stats.safe_corr(F.col("x"), F.col("y")).alias("pearson"),
        stats.safe_corr(F.col("rx"), F.col("ry")).alias("spearman"))
    names = spark.createDataFrame([(c,) for c in TARGET_CORRELATION_FEATURES], "feature string")
    out = names.join(per, "feature", "left").select(
        "feature", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "pearson", "spearman",
        (F.col("pearson") - F.col("spearman")).alias("diff"))
    return out.withColumn("p_value", correlation_p(F.col("spearman"), F.col("n")))


# ------------------------------------------------------------------ storage
def checkpoint_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the head table to the shared folder (replacing an earlier write)
    and read it back as a later modelling run would."""
    h = heads(distinct_persons(spark, data_dir)).select("person_id", "household_id", "target")
    path = work_path(spark, "household_heads")
    h.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
