"""Exact interpolated quantiles without a column, or a group, in one task.

Rows are first counted per distinct value. Running sums over the sorted values
give each value's positions, from which the wanted ones are picked.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prismark.operators.ordering import prefix_sums


def group_quantiles(df: DataFrame, value: Column, by: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """``by`` columns and ``quantiles``: an array with one number per probability.

    Nulls don't count; groups without values have no row. Between two
    positions the result is interpolated linearly.
    """
    by = list(by)
    counts = (df.select(*by, value.cast("double").alias("_v")).where("_v is not null")
              .groupBy(*by, "_v").agg(F.count(F.lit(1)).alias("_n")))
    placed = prefix_sums(counts, [*map(F.col, by), F.col("_v")], "_n", "_before")
    groups = placed.groupBy(*by).agg(F.min("_before").alias("_start"), F.sum("_n").alias("_total"))
    groups = groups.withColumnsRenamed({b: f"_g_{b}" for b in by})
    same = [F.col(b).eqNullSafe(F.col(f"_g_{b}")) for b in by]
    placed = placed.join(groups, same) if by else placed.crossJoin(groups)
    first = F.col("_before") - F.col("_start")

    def at(position: Column) -> Column:
        return F.max(F.when((first <= position) & (position < first + F.col("_n")), F.col("_v")))

    wanted = [(F.col("_total") - 1) * F.lit(float(p)) for p in probs]
    picked = placed.groupBy(*by).agg(
        F.max("_total").alias("_total"),
        *[at(f(t)).alias(f"{name}{i}") for i, t in enumerate(wanted) for name, f in (("_lo", F.floor), ("_hi", F.ceil))])
    between = [F.when(F.floor(t) == F.ceil(t), F.col(f"_lo{i}")).otherwise(
        (F.ceil(t) - t) * F.col(f"_lo{i}") + (t - F.floor(t)) * F.col(f"_hi{i}")) for i, t in enumerate(wanted)]
    return picked.select(*by, F.array(*between).alias("quantiles"))


def column_quantiles(df: DataFrame, columns: Mapping[str, Column] | Sequence[str],
                     probs: Sequence[float]) -> dict[str, list[float]]:
    """Quantiles of each column, or an empty list for one without values."""
    named = columns if isinstance(columns, Mapping) else {c: F.col(c) for c in columns}
    if not named:
        return {}
    pairs = [F.struct(F.lit(i).alias("_c"), x.cast("double").alias("_x")) for i, x in enumerate(named.values())]
    long = df.select(F.explode(F.array(*pairs)).alias("_p")).select("_p._c", "_p._x")
    found = {r["_c"]: list(r["quantiles"]) for r in group_quantiles(long, F.col("_x"), ["_c"], probs).collect()}
    return {name: found.get(i, []) for i, name in enumerate(named)}


def column_medians(df: DataFrame, columns: Mapping[str, Column] | Sequence[str]) -> dict[str, float | None]:
    """Median of each column, or null for one without values."""
    return {c: (q[0] if q else None) for c, q in column_quantiles(df, columns, [0.5]).items()}
