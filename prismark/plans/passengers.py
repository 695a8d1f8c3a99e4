"""Passenger manifest jobs: profiling, cleaning, features, splits and segment reports.

Every job takes ``(spark, data_dir)`` and reads ``passengers`` from
``data_dir``. Labelled rows have ``survived`` set; the others are scored.
Fitted values (medians, quantile edges, vocabularies) are small aggregates; the
per-row work is a projection or a join against a broadcast statistics table.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from prismark.functions.columns import count_edges, flag, safe_log, strip_ws, uniform
from prismark.functions.titles import (
    TITLE_CODE_A, TITLE_CODE_B, TITLE_CODE_C, TITLE_GROUP_A, comma_title, deck, dotted_word, ticket_prefix,
    title_code,
)
from prismark.operators import profile, stats
from prismark.operators.encode import bins_from_edges, equal_width_edges, one_hot, quantile_edges
from prismark.operators.quantiles import column_medians, column_quantiles
from prismark.operators.rows import union_labelled
from prismark.operators.sampling import holdout_split, stratified_split
from prismark.session import read_table, work_path
from prismark.sources.files import read_csv
from prismark.sources.schemas import PASSENGERS

# Fixed bands used across the passenger reports.
AGE_DECADE_EDGES = [10, 20, 30, 40, 50, 60, 70]  # left-closed
AGE_BAND_EDGES = [16, 32, 48, 64]  # right-closed
FARE_BAND_EDGES = [7.91, 14.454, 31]  # right-closed

NUMERIC_COLUMNS = ["pclass", "age", "sibsp", "parch", "fare", "survived"]
TEXT_COLUMNS = ["name", "sex", "ticket", "cabin", "embarked"]


def passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "passengers")


def labelled(df: DataFrame) -> DataFrame:
    return df.filter(F.col("survived").isNotNull())


# ------------------------------------------------------------------ ingest
def import_manifest(spark: SparkSession, train: str, test: str) -> DataFrame:
    """The manifest from its CSV files: ``train`` with known survival, ``test`` without that column.

    ``split`` names the set a passenger came from. Text is taken over as it is; empty fields are null."""
    known = read_csv(spark, train, PASSENGERS, line_breaks=True)
    others = read_csv(spark, test, StructType([f for f in PASSENGERS if f.name != "survived"]), line_breaks=True)
    both = union_labelled(known, others)
    return both.select("passenger_id", "split", *(f.name for f in PASSENGERS if f.name != "passenger_id"))


def normalise_text(c: str) -> F.Column:
    """Trimmed, inner white-space runs collapsed to one space, empty -> null."""
    t = F.regexp_replace(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""), r"\s+", " ")
    return F.when(t != "", t)


def passenger_violation() -> F.Column:
    """Why a normalised row breaks the manifest's rules, or null."""
    return (F.when(F.col("pclass").isNull() | ~F.col("pclass").isin(1, 2, 3), F.lit("pclass"))
            .when(F.col("sex").isNull() | ~F.col("sex").isin("male", "female"), F.lit("sex"))
            .when((F.col("age") < 0) | (F.col("age") > 120), F.lit("age"))
            .when(F.col("fare") < 0, F.lit("fare"))
            .when((F.col("sibsp") < 0) | (F.col("parch") < 0), F.lit("relatives"))
            .when(F.col("embarked").isNotNull() & ~F.col("embarked").isin("S", "C", "Q"), F.lit("embarked")))


def ingest_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised manifest rows that pass the rules, written as the clean table;
    the others are written to quarantine with the rule they break."""
    p = passengers(spark, data_dir)
    text = {c: normalise_text(c) for c in TEXT_COLUMNS}
    text["sex"] = F.lower(text["sex"])
    norm = p.withColumns(text).withColumn("_violation", passenger_violation())
    norm.filter(F.col("_violation").isNotNull()).write.mode("overwrite").parquet(
        work_path(spark, "passenger_quarantine"))
    path = work_path(spark, "passenger_clean")
    norm.filter(F.col("_violation").isNull()).drop("_violation").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ------------------------------------------------------------------ features
def fixed_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age decades (left-closed), four age bands and four fare bands (right-closed)."""
    p = passengers(spark, data_dir)
    return p.select(
        "passenger_id",
        count_edges("age", AGE_DECADE_EDGES, "left").alias("age_decade"),
        count_edges("age", AGE_BAND_EDGES, "right").alias("age_band"),
        count_edges("fare", FARE_BAND_EDGES, "right").alias("fare_band"),
    )


def equal_width_age_bins(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Five right-closed equal-width age bins between min and max (min in bin 0)."""
    p = passengers(spark, data_dir).filter(F.col("age").isNotNull())
    r = p.agg(F.min("age").alias("lo"), F.max("age").alias("hi")).first()
    if r["lo"] is None:
        return p.select("passenger_id", F.lit(0).alias("bin"), F.lit(0.0).alias("lo"), F.lit(0.0).alias("hi")).limit(0)
    edges = equal_width_edges(r["lo"], r["hi"], n)
    if r["hi"] == r["lo"]:
        return p.select("passenger_id", F.lit(0).alias("bin"), F.lit(edges[0]).alias("lo"), F.lit(edges[1]).alias("hi"))
    b = count_edges("age", edges[1:-1], "right")
    lo_arr = F.array(*[F.lit(e) for e in edges[:-1]])
    hi_arr = F.array(*[F.lit(e) for e in edges[1:]])
    return p.select("passenger_id", b.alias("bin"), F.get(lo_arr, b).alias("lo"), F.get(hi_arr, b).alias("hi"))


def fare_quartile_bins(p: DataFrame) -> DataFrame:
    edges = quantile_edges(p, "fare", [0.0, 0.25, 0.5, 0.75, 1.0])
    rows = p.filter(F.col("fare").isNotNull())
    if not edges:
        return rows.select("*", F.lit(None).cast("int").alias("bin"), F.lit(None).cast("double").alias("lo"),
                           F.lit(None).cast("double").alias("hi"))
    b, lo, hi = bins_from_edges(F.col("fare"), edges)
    return rows.select("*", b.alias("bin"), lo.alias("lo"), hi.alias("hi"))


def fare_quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare quartile bins at interpolated quartiles, repeated edges merged."""
    return fare_quartile_bins(passengers(spark, data_dir)).select("passenger_id", "bin", "lo", "hi")


def one_hot_port_sex_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot port, sex and class with vocabularies fitted on labelled rows."""
    p = passengers(spark, data_dir)
    out = one_hot(p, labelled(p), ["embarked", "sex", "pclass"])
    keep = [c for c in out.columns if c.startswith(("embarked_", "sex_", "pclass_"))]
    return out.select("passenger_id", *keep)


def title_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title between comma and dot, coded under the three title groupings."""
    p = passengers(spark, data_dir)
    t = comma_title("name")
    return p.select(
        "passenger_id", t.alias("title"),
        title_code(t, TITLE_CODE_A).cast("int").alias("code_a"),
        title_code(t, TITLE_CODE_B).cast("int").alias("code_b"),
        title_code(t, TITLE_CODE_C, default=0).cast("int").alias("code_c"),
    )


def ticket_cabin_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deck letter, ticket prefix, name length and cabin presence."""
    p = passengers(spark, data_dir)
    return p.select(
        "passenger_id", deck("cabin").alias("deck"), ticket_prefix("ticket").alias("ticket_prefix"),
        F.char_length("name").cast("int").alias("name_length"), flag(F.col("cabin").isNotNull()).alias("has_cabin"),
    )


def family_columns() -> list:
    fsize = F.col("sibsp") + F.col("parch") + 1
    return [
        fsize.cast("int").alias("fsize"),
        flag(fsize == 1).alias("single"), flag(fsize == 2).alias("small"),
        flag(fsize.between(3, 4)).alias("medium"), flag(fsize >= 5).alias("large"),
        safe_log("fare").alias("log_fare"),
    ]


def family_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Family size, size flags and log fare."""
    return passengers(spark, data_dir).select("passenger_id", *family_columns())


# ------------------------------------------------------------------ fills
def group_median_age(p: DataFrame) -> DataFrame:
    """Fill null ages with the median of rows with equal sibsp, parch and pclass,
    else the overall median; medians are taken once, before any fill."""
    overall = p.agg(F.median("age")).first()[0]
    med = p.groupBy("sibsp", "parch", "pclass").agg(F.median("age").alias("_gmed"))
    j = p.join(F.broadcast(med), ["sibsp", "parch", "pclass"], "left")
    return j.withColumn("filled", F.col("age").isNull()).withColumn(
        "age", F.coalesce(F.col("age"), F.col("_gmed"), F.lit(overall)).cast("double")).drop("_gmed")


def age_group_median_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    return group_median_age(passengers(spark, data_dir)).select("passenger_id", "age", "filled")


def age_title_mean_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null ages with the rounded-up mean age of the grouped title."""
    p = passengers(spark, data_dir)
    code = title_code(comma_title("name"), TITLE_CODE_A)
    names = F.create_map(*[x for k, v in TITLE_GROUP_A.items() for x in (F.lit(k), F.lit(v))])
    g = p.withColumn("grp", F.coalesce(F.try_element_at(names, code), F.lit("Other")))
    overall = g.agg(F.avg("age")).first()[0]
    means = g.groupBy("grp").agg(F.ceil(F.avg("age")).cast("double").alias("_fill"))
    fallback = float(math.ceil(overall)) if overall is not None else None
    j = g.join(F.broadcast(means), "grp", "left")
    return j.select("passenger_id", "grp", F.coalesce(F.col("age"), F.col("_fill"), F.lit(fallback)).alias("age"))


def age_random_fill(spark: SparkSession, data_dir: str, seed: str = "age-random-fill") -> DataFrame:
    """Fill null ages with seeded random whole numbers in [int(mean-std), int(mean+std));
    every age is then truncated toward zero."""
    p = passengers(spark, data_dir)
    r = labelled(p).agg(F.avg("age").alias("m"), F.stddev_samp("age").alias("s")).first()
    m, s = r["m"] or 0.0, r["s"] or 0.0
    lo, hi = int(m - s), int(m + s)
    draw = F.lit(lo) + F.floor(uniform("passenger_id", seed) * F.lit(max(hi - lo, 0))).cast("int")
    if hi <= lo:
        draw = F.lit(lo)
    return p.select("passenger_id", F.coalesce(F.col("age").cast("int"), draw).cast("int").alias("age"))


def fill_port_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null port -> 'S'; null fare -> median fare of labelled rows."""
    p = passengers(spark, data_dir)
    med = column_medians(labelled(p), ["fare"])["fare"]
    return p.select("passenger_id", F.coalesce("embarked", F.lit("S")).alias("embarked"),
                    F.coalesce(F.col("fare"), F.lit(med)).alias("fare"))


# ------------------------------------------------------------------ profiles and reports
def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.describe_numeric(passengers(spark, data_dir), NUMERIC_COLUMNS)


def categorical_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.describe_categorical(passengers(spark, data_dir), TEXT_COLUMNS)


def title_methods_agree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the dotted-word and comma-to-dot readings of the title."""
    p = passengers(spark, data_dir)
    return profile.columns_agree(p, dotted_word("name"), comma_title("name"))


def tukey_flags(df: DataFrame, cols=("age", "sibsp", "parch", "fare"), k: float = 1.5) -> DataFrame:
    """Add ``n_outlier_cols``: columns where the value lies strictly outside
    [Q1 - k IQR, Q3 + k IQR]; quartiles over the non-null values of ``df``."""
    q = column_quantiles(df, cols, [0.25, 0.75])
    flags = []
    for c in cols:
        if not q[c]:
            continue
        q1, q3 = q[c]
        iqr = q3 - q1
        flags.append(flag((F.col(c) < q1 - k * iqr) | (F.col(c) > q3 + k * iqr)))
    total = flags[0]
    for f in flags[1:]:
        total = total + f
    return df.withColumn("n_outlier_cols", total.cast("int"))


def tukey_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled passengers with Tukey outliers in more than two columns."""
    p = labelled(passengers(spark, data_dir))
    return tukey_flags(p).filter(F.col("n_outlier_cols") > 2).select("passenger_id", "n_outlier_cols")


def gender_rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of 'survives exactly when female' per class and overall."""
    p = labelled(passengers(spark, data_dir))
    pred = flag(F.lower(strip_ws("sex")) == "female")
    scored = p.select("pclass", (pred == F.col("survived")).alias("ok"))
    agg = [F.count(F.lit(1)).alias("rows"), F.count_if("ok").alias("correct")]
    per = scored.groupBy("pclass").agg(*agg).filter(F.col("pclass").isNotNull())
    total = scored.agg(*agg).select(F.lit(None).cast("int").alias("pclass"), "rows", "correct")
    return per.unionByName(total).withColumn("accuracy", F.col("correct") / F.col("rows"))


def cumulative_survival(spark: SparkSession, data_dir: str, max_t: int = 79) -> DataFrame:
    """Survival rate among labelled passengers younger than t, for t = 1..79.

    Ages are bucketed by the first threshold above them (ceil-like), counted
    once, and a running sum over the 79-row threshold table gives the rates."""
    p = labelled(passengers(spark, data_dir)).filter(F.col("age").isNotNull())
    first_t = F.greatest(F.floor(F.col("age")) + 1, F.lit(1)).cast("int")
    per = p.groupBy(first_t.alias("t")).agg(F.count(F.lit(1)).alias("n"), F.sum("survived").alias("s"))
    ts = spark.range(1, max_t + 1).select(F.col("id").cast("int").alias("t"))
    from pyspark.sql import Window

    w = Window.orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    # the threshold table has 79 rows: the window runs over it, not over passengers
    j = ts.join(F.broadcast(per), "t", "left").select(
        "t", F.sum(F.coalesce("n", F.lit(0))).over(w).alias("rows"), F.sum(F.coalesce("s", F.lit(0))).over(w).alias("s"))
    return j.select("t", F.col("rows").cast("long"), F.try_divide(F.col("s").cast("double"), F.col("rows")).alias("rate"))


def segment_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, labelled rows, mean filled age and survival rate per class and fare quartile."""
    p = group_median_age(passengers(spark, data_dir))
    binned = fare_quartile_bins(p)
    return binned.groupBy("pclass", F.col("bin").alias("fare_bin")).agg(
        F.count(F.lit(1)).alias("rows"), F.count("survived").alias("labelled"),
        F.avg("age").alias("mean_age"), F.avg(F.col("survived").cast("double")).alias("rate"))


def crosstab_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of (sex, survived) by class with 'All' margins, zero-filled."""
    p = labelled(passengers(spark, data_dir))
    base = p.groupBy("sex", "survived", F.col("pclass").cast("string").alias("pclass")).agg(
        F.count(F.lit(1)).alias("n"))
    row_tot = base.groupBy("sex", "survived").agg(F.sum("n").alias("n")).withColumn("pclass", F.lit("All"))
    col_tot = base.groupBy("pclass").agg(F.sum("n").alias("n")).select(
        F.lit("All").alias("sex"), F.lit(None).cast("int").alias("survived"), "pclass", "n")
    grand = base.agg(F.sum("n").alias("n")).select(
        F.lit("All").alias("sex"), F.lit(None).cast("int").alias("survived"), F.lit("All").alias("pclass"), "n")
    cells = base.unionByName(row_tot).unionByName(col_tot).unionByName(grand)
    # class values: at most a handful, so they are expanded per row key
    classes = sorted(r[0] for r in base.select("pclass").distinct().collect()) + ["All"]
    keys = base.select("sex", "survived").distinct().unionByName(
        spark.createDataFrame([("All", None)], "sex string, survived int"))
    grid = keys.select("sex", "survived", F.explode(F.array(*[F.lit(c) for c in classes])).alias("pclass"))
    c = cells.select(*[F.col(x).alias(f"_{x}") for x in ("sex", "survived", "pclass")], "n")
    on = (grid["sex"].eqNullSafe(c["_sex"]) & grid["survived"].eqNullSafe(c["_survived"])
          & (grid["pclass"] == c["_pclass"]))
    return grid.join(c, on, "left").select(
        "sex", "survived", "pclass", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def skewness(spark: SparkSession, data_dir: str) -> DataFrame:
    p = passengers(spark, data_dir)
    return stats.skewness_report(p, {"fare": F.col("fare"), "log_fare": safe_log("fare"), "age": F.col("age")})


def age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    p = labelled(passengers(spark, data_dir)).filter(F.col("age").isNotNull())
    return stats.histogram(p, "age", "survived", 20)


def age_density(spark: SparkSession, data_dir: str) -> DataFrame:
    p = labelled(passengers(spark, data_dir)).filter(F.col("age").isNotNull())
    return stats.kde_on_grid(p, "age", "survived", 50)


def age_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    p = passengers(spark, data_dir).filter(F.col("age").isNotNull())
    return stats.box_stats(p, "age", "pclass")


def violin_stats(spark: SparkSession, data_dir: str, points: int = 50) -> DataFrame:
    """Violin numbers per class and sex: age density on a shared grid with the
    group's quartiles; ``width_area`` scales every violin to the same peak and
    ``width_count`` additionally by its share of the largest group."""
    p = passengers(spark, data_dir).filter(F.col("age").isNotNull()).withColumn(
        "grp", F.concat_ws("|", F.col("pclass").cast("string"), F.col("sex")))
    dens = stats.kde_on_grid(p, "age", "grp", points)
    q = p.groupBy("grp", "pclass", "sex").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile("age", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"))
    from pyspark.sql import Window

    j = dens.join(F.broadcast(q), "grp")
    peak = F.max("density").over(Window.partitionBy("grp"))
    biggest = F.max("n").over(Window.partitionBy())
    return j.select(
        "pclass", "sex", "i", "x", "density", F.col("n").cast("long"),
        F.get("_q", 0).alias("q1"), F.get("_q", 1).alias("median"), F.get("_q", 2).alias("q3"),
        (F.col("density") / peak).alias("width_area"),
        (F.col("density") / peak * F.col("n") / biggest).alias("width_count"))


def holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    p = labelled(passengers(spark, data_dir)).select("passenger_id")
    return holdout_split(p, "passenger_id", 0.3, seed="passenger-holdout")


def stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    p = labelled(passengers(spark, data_dir)).select("passenger_id", "survived")
    return stratified_split(p, "survived", "passenger_id", 0.3, seed="passenger-stratified")


# ------------------------------------------------------------------ travel parties
def ticket_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who travelled on one ticket, and how the others of each passenger's party fared.

    Tickets are compared without dots, slashes, white space and the case of
    letters. One without a digit names no party: its holders travel alone. A
    passenger's own fate stays out of the passenger's row, so the columns can be
    used as features."""
    written = F.regexp_replace(F.translate("ticket", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"), r"[./\s]", "")
    p = passengers(spark, data_dir).select("passenger_id", "survived", F.when(written.rlike("[0-9]"), written).alias("party"))
    known = F.col("survived").isNotNull().cast("long")
    parties = p.where("party is not null").groupBy("party").agg(
        F.count("*").alias("party_size"), F.sum(known).alias("labelled"), F.sum(F.coalesce("survived", F.lit(0))).alias("saved"))
    rows = p.join(parties, "party", "left").select(
        "passenger_id", F.coalesce("party_size", F.lit(1)).alias("party_size"),
        F.coalesce(F.col("labelled") - known, F.lit(0)).alias("others_labelled"),
        F.coalesce(F.col("saved") - F.coalesce("survived", F.lit(0)), F.lit(0)).alias("others_survived"))
    return rows.withColumn("others_rate", F.try_divide("others_survived", "others_labelled"))
