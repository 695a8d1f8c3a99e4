"""Distribution functions needed by significance tests.

Student's t tail probabilities come from the regularised incomplete beta
function, evaluated with Lentz's continued fraction. They run inside an
Arrow-batched pandas UDF on per-feature statistic tables (one row per tested
feature), never per data row.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

_EPS = 1e-15
_TINY = 1e-300


def _beta_fraction(a: float, b: float, x: float) -> float:
    c, d = 1.0, 1.0 - (a + b) * x / (a + 1.0)
    d = 1.0 / (d if abs(d) > _TINY else _TINY)
    h = d
    for m in range(1, 500):
        m2 = 2 * m
        for num in (m * (b - m) * x / ((a + m2 - 1) * (a + m2)),
                    -(a + m) * (a + b + m) * x / ((a + m2) * (a + m2 + 1))):
            d = 1.0 + num * d
            d = 1.0 / (d if abs(d) > _TINY else _TINY)
            c = 1.0 + num / c
            c = c if abs(c) > _TINY else _TINY
            h *= d * c
        if abs(d * c - 1.0) < _EPS:
            break
    return h


def incomplete_beta(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b) for a, b > 0 and 0 <= x <= 1."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                 + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(log_front) * _beta_fraction(a, b, x) / a
    return 1.0 - math.exp(log_front) * _beta_fraction(b, a, 1.0 - x) / b


def t_two_sided_p(t: float | None, dof: float | None) -> float | None:
    """P(|T| >= |t|) for Student's t with ``dof`` degrees of freedom."""
    if t is None or dof is None or dof <= 0 or math.isnan(t):
        return None
    if math.isinf(t):
        return 0.0
    return incomplete_beta(dof / 2.0, 0.5, dof / (dof + t * t))


@pandas_udf(DoubleType())
def _t_p_udf(t: pd.Series, dof: pd.Series) -> pd.Series:
    out = [t_two_sided_p(None if pd.isna(a) else float(a), None if pd.isna(b) else float(b))
           for a, b in zip(t, dof)]
    return pd.Series(out, dtype="float64")


def t_test_p(t: Column, dof: Column) -> Column:
    """Two-sided Student's t p-value as a column expression."""
    return _t_p_udf(t.cast("double"), dof.cast("double"))


def correlation_p(r: Column, n: Column) -> Column:
    """Two-sided p-value of a correlation r over n rows (t = r sqrt((n-2)/(1-r^2)));
    |r| = 1 gives 0, n < 3 or a null r gives null."""
    dof = n - F.lit(2)
    t = r * F.sqrt(dof.cast("double") / (F.lit(1.0) - r * r))
    return (F.when(r.isNull() | (n < 3), F.lit(None).cast("double"))
            .when(F.abs(r) >= 1.0, F.lit(0.0))
            .otherwise(t_test_p(t, dof)))
