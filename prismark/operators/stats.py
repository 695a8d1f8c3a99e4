"""Aggregate statistics: moments, histograms, densities, box numbers,
correlations, trends, cross tabulations and information measures.

All of them are grouped aggregates with partial (map-side) aggregation; only
tiny result tables are windowed or joined back. Correlations use the
regression aggregates, which are defined for a constant side (they give null)
where ``corr`` raises under ANSI mode.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prismark.functions.columns import col
from prismark.operators.ordering import prefix_sums
from prismark.operators.quantiles import group_quantiles


def safe_corr(x: Column, y: Column) -> Column:
    """Pearson correlation over rows where both are non-null; null when either
    side is constant or fewer than two rows remain."""
    sxx, syy, sxy = F.regr_sxx(y, x), F.regr_syy(y, x), F.regr_sxy(y, x)
    r = F.try_divide(sxy, F.sqrt(sxx * syy))
    return F.when((F.regr_count(y, x) >= 2) & (sxx > 0) & (syy > 0), F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))


def skewness_report(df: DataFrame, cols: dict[str, Column]) -> DataFrame:
    """Bias-corrected sample skewness per named expression:
    (m3 / m2^1.5) * sqrt(n(n-1)) / (n-2); null when n < 3 or m2 = 0."""
    aggs = []
    for i, (name, e) in enumerate(cols.items()):
        x = e.cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"a{i}")]
    means = df.agg(*aggs).first()
    aggs2 = []
    for i, (name, e) in enumerate(cols.items()):
        mu = means[f"a{i}"] or 0.0
        d = e.cast("double") - F.lit(mu)
        aggs2 += [F.avg(d * d).alias(f"m2_{i}"), F.avg(d * d * d).alias(f"m3_{i}")]
    m = df.agg(*aggs2)
    structs = []
    for i, name in enumerate(cols):
        n = means[f"n{i}"]
        m2, m3 = F.col(f"m2_{i}"), F.col(f"m3_{i}")
        corr = math.sqrt(n * (n - 1)) / (n - 2) if n >= 3 else None
        sk = F.lit(None).cast("double") if corr is None else F.when(
            m2 > 0, F.try_divide(m3, F.pow(m2, 1.5)) * F.lit(corr))
        structs.append(F.struct(F.lit(name).alias("column"), F.lit(n).cast("long").alias("n"), sk.alias("skew")))
    return m.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def histogram(df: DataFrame, x: str, by: str, bins: int) -> DataFrame:
    """Equal-width histogram per group, left-closed with the maximum in the last
    bin; empty bins included; density = n / (group rows * width)."""
    g = df.groupBy(by).agg(F.min(x).alias("_lo"), F.max(x).alias("_hi"), F.count(F.lit(1)).alias("_rows"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(bins)
    j = df.select(by, x).join(F.broadcast(g), by)
    b = F.when(F.col("_hi") == F.col("_lo"), F.lit(0)).otherwise(
        F.least(F.floor((F.col(x) - F.col("_lo")) / width), F.lit(bins - 1))).cast("int")
    counts = j.groupBy(by, b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = g.select(by, "_lo", "_hi", "_rows", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, [by, "bin"], "left")
    w = (F.col("_hi") - F.col("_lo")) / F.lit(bins)
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return out.select(
        F.col(by), F.col("bin").cast("int"), (F.col("_lo") + F.col("bin") * w).alias("lo"),
        (F.col("_lo") + (F.col("bin") + 1) * w).alias("hi"), n.alias("n"),
        F.when(F.col("_hi") > F.col("_lo"), n / (F.col("_rows") * w)).alias("density"))


def kde_on_grid(df: DataFrame, x: str, by: str, points: int) -> DataFrame:
    """Gaussian kernel density per group on a shared grid over all rows.

    h = sample std * n^(-1/5). Values are first pre-aggregated to (group, value,
    count), so each distinct value is weighed once; the grid (``points`` rows per
    group) is generated by ``explode`` and the kernel sums are grouped aggregates.
    """
    rng = df.agg(F.min(x).alias("lo"), F.max(x).alias("hi")).first()
    lo, hi = rng["lo"], rng["hi"]
    if lo is None:
        return df.sparkSession.createDataFrame([], f"{by} int, i int, x double, density double")
    g = df.groupBy(by).agg(F.count(F.lit(1)).alias("_n"), F.stddev_samp(x).alias("_sd"))
    g = g.filter((F.col("_n") >= 2) & (F.col("_sd") > 0)).withColumn("_h", F.col("_sd") * F.pow(F.col("_n"), -0.2))
    vals = df.groupBy(by, F.col(x).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    step = (hi - lo) / (points - 1) if points > 1 else 0.0
    grid = g.select(by, "_n", "_h", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i"))
    grid = grid.withColumn("x", F.lit(lo) + F.col("i") * F.lit(step))
    pairs = grid.join(vals, by)
    z = (F.col("x") - F.col("_v")) / F.col("_h")
    k = F.col("_c") * F.exp(-(z * z) / 2)
    dens = pairs.groupBy(by, "i", "x", "_n", "_h").agg(F.sum(k).alias("_s"))
    return dens.select(F.col(by), F.col("i").cast("int"), "x",
                       (F.col("_s") / (F.col("_n") * F.col("_h") * F.lit(math.sqrt(2 * math.pi)))).alias("density"))


def box_stats(df: DataFrame, x: str, by: str) -> DataFrame:
    """Quartiles, whiskers (furthest values within 1.5 IQR) and outlier counts per group."""
    q = df.groupBy(by).agg(F.count(x).alias("n")).join(
        group_quantiles(df, F.col(x), [by], [0.25, 0.5, 0.75]).withColumnRenamed("quantiles", "_q"), by, "left")
    q = q.select(by, "n", F.get("_q", 0).alias("q1"), F.get("_q", 1).alias("median"), F.get("_q", 2).alias("q3"))
    q = q.withColumn("_iqr", F.col("q3") - F.col("q1"))
    j = df.select(by, x).join(F.broadcast(q), by)
    lo_fence = F.col("q1") - 1.5 * F.col("_iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("_iqr")
    w = j.groupBy(by).agg(
        F.min(F.when(F.col(x) >= lo_fence, F.col(x))).alias("low"),
        F.max(F.when(F.col(x) <= hi_fence, F.col(x))).alias("high"))
    out = q.join(w, by)
    outl = df.select(by, x).join(F.broadcast(out.select(by, "low", "high")), by).groupBy(by).agg(
        F.count_if((F.col(x) < F.col("low")) | (F.col(x) > F.col("high"))).alias("outliers"))
    return out.join(outl, by).select(by, F.col("n").cast("long"), "q1", "median", "q3", "low", "high",
                                     F.col("outliers").cast("long"))


def linear_trend(df: DataFrame, named_x: dict[str, Column], y: Column) -> DataFrame:
    """Least-squares slope and intercept of y on each x, over rows where x is not null."""
    aggs = []
    for i, (name, x) in enumerate(named_x.items()):
        yy = F.when(x.isNotNull(), y.cast("double"))
        xx = F.when(yy.isNotNull(), x.cast("double"))
        aggs += [F.regr_count(yy, xx).alias(f"n{i}"), F.regr_sxx(yy, xx).alias(f"sxx{i}"),
                 F.regr_slope(yy, xx).alias(f"b{i}"), F.regr_intercept(yy, xx).alias(f"a{i}")]
    one = df.agg(*aggs)
    structs = [F.struct(F.lit(name).alias("x"), F.col(f"n{i}").cast("long").alias("n"),
                        F.when(F.col(f"sxx{i}") > 0, F.col(f"b{i}")).alias("slope"),
                        F.when(F.col(f"sxx{i}") > 0, F.col(f"a{i}")).alias("intercept"))
               for i, name in enumerate(named_x)]
    return one.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def corr_pairs(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair (a, b), a = b included, over rows where
    both are non-null, with the pair's row count.

    Each row is expanded into one (a, b, x, y) entry per unordered pair and a
    single grouped aggregate of co-moments runs over them; partial aggregation
    keeps one row per pair per task, so the expansion never reaches a shuffle.
    The mirror half of the matrix is produced from the result.
    """
    structs = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            x, y = F.col(a).cast("double"), F.col(b).cast("double")
            both = x.isNotNull() & y.isNotNull()
            structs.append(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"),
                                    F.when(both, x).alias("x"), F.when(both, y).alias("y")))
    long = df.select(F.explode(F.array(*structs)).alias("p")).select("p.*")
    agg = long.groupBy("a", "b").agg(
        F.regr_count("y", "x").alias("n"), F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"), F.regr_sxy("y", "x").alias("sxy"))
    r = F.when((F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0),
               F.least(F.greatest(F.try_divide(F.col("sxy"), F.sqrt(F.col("sxx") * F.col("syy"))), F.lit(-1.0)),
                       F.lit(1.0)))
    half = agg.select("a", "b", F.col("n").cast("long").alias("n"), r.alias("r"))
    mirror = half.filter(F.col("a") != F.col("b")).select(F.col("b").alias("a"), F.col("a").alias("b"), "n", "r")
    names = [(a, b) for a in cols for b in cols]
    grid = df.sparkSession.createDataFrame(names, "a string, b string")
    return grid.join(half.unionByName(mirror), ["a", "b"], "left").select(
        "a", "b", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "r")


def add_average_rank(df: DataFrame, by: Sequence[str], x: str, name: str) -> DataFrame:
    """Add ``name``: the average rank (1-based, ties share their mean rank) of
    ``x`` within each ``by`` group; null values get a null rank.

    Ranks come from per-value counts and an exclusive running sum over the
    distinct values in (group, value) order, computed with a range-partitioned
    sort so a group with many distinct values is spread over many tasks.
    """
    from prismark.operators.ordering import prefix_sums

    by = list(by)
    counts = df.filter(F.col(x).isNotNull()).groupBy(*by, F.col(x).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    run = prefix_sums(counts, [*[F.col(b) for b in by], F.col("_v")], "_c", "_before")
    if by:
        # one row per group (groups are a short list such as feature names)
        start = run.groupBy(*by).agg(F.min("_before").alias("_start"))
        run = run.join(F.broadcast(start), by)
    else:
        run = run.withColumn("_start", F.lit(0))
    ranks = run.select(*by, "_v", (F.col("_before") - F.col("_start") + (F.col("_c") + 1) / 2.0).alias(name))
    out = df.join(ranks.withColumnsRenamed({b: f"_r_{b}" for b in by}),
                  [F.col(b).eqNullSafe(F.col(f"_r_{b}")) for b in by] + [F.col(x) == F.col("_v")], "left")
    return out.drop("_v", *[f"_r_{b}" for b in by])


def mutual_information(df: DataFrame, cols: Sequence[str], label: str, probs: Sequence[float]) -> DataFrame:
    """MI (natural log) between each column cut at its quantile edges and the label.

    A column without values has no rows, no bins and an MI of 0."""
    from prismark.operators.encode import bins_from_edges, decile_edges_per_column

    edges = decile_edges_per_column(df, cols, probs)
    structs = []
    for c in cols:
        e = edges[c]
        if not e:
            continue
        b, _, _ = bins_from_edges(F.col(c).cast("double"), e)
        structs.append(F.struct(F.lit(c).alias("column"), b.alias("bin"), F.lit(len(set(e)) - 1).alias("bins")))
    if not structs:
        return df.sparkSession.createDataFrame([], "column string, n bigint, bins int, mi double")
    long = df.select(F.col(label).alias("_t"), F.explode(F.array(*structs)).alias("r")).select(
        "_t", "r.column", "r.bin", "r.bins").filter(F.col("bin").isNotNull())
    joint = long.groupBy("column", "bins", "bin", "_t").agg(F.count(F.lit(1)).alias("nbt"))
    wc = Window.partitionBy("column")
    j = joint.withColumn("n", F.sum("nbt").over(wc)) \
        .withColumn("nb", F.sum("nbt").over(Window.partitionBy("column", "bin"))) \
        .withColumn("nt", F.sum("nbt").over(Window.partitionBy("column", "_t")))
    term = (F.col("nbt") / F.col("n")) * F.log((F.col("nbt") * F.col("n")) / (F.col("nb") * F.col("nt")))
    found = j.groupBy("column", "bins").agg(F.first("n").alias("n"), F.sum(term).alias("mi")).select(
        "column", F.col("n").cast("long"), F.greatest(F.col("bins"), F.lit(1)).cast("int").alias("bins"),
        F.greatest(F.col("mi"), F.lit(0.0)).alias("mi"))
    empty = [(c, 0, 0, 0.0) for c in cols if not edges[c]]
    return found.union(df.sparkSession.createDataFrame(empty, found.schema)) if empty else found


def normalized_gini(df: DataFrame, label: str, score: Column, by: Sequence[str] = ()) -> DataFrame:
    """Normalized Gini (2 AUC - 1) with ties counted half, per group.

    Rows are reduced to (group, score, positives, negatives); a running sum of
    negatives over distinct scores (descending) gives, for every positive, the
    negatives ranked above it."""
    by = list(by)
    per = df.groupBy(*by, score.cast("double").alias("_s")).agg(
        F.count_if(F.col(label) == 1).alias("_p"), F.count_if(F.col(label) == 0).alias("_n"))
    per = prefix_sums(per, [*map(F.col, by), F.col("_s").desc()], "_n", "_above")
    # Sums run over all groups; what stands before a group is taken off once for each of its positives.
    d = per.groupBy(*by).agg(
        F.sum(F.col("_p") * (F.col("_above") + F.col("_n") * 0.5)).alias("_all"), F.min("_above").alias("_start"),
        F.sum("_p").alias("_P"), F.sum("_n").alias("_N")).withColumn("_d", F.col("_all") - F.col("_start") * F.col("_P"))
    return d.select(*by, F.when((F.col("_P") > 0) & (F.col("_N") > 0),
                                1 - 2 * F.col("_d") / (F.col("_P").cast("double") * F.col("_N"))).alias("gini"))
