"""Column -> Column helpers built only from Spark SQL expressions.

Everything here stays inside whole-stage code generation: no Python runs per
row. Null handling is explicit because Spark skips nulls in places where the
feature definitions do not (``concat_ws``, ``least``) and ANSI mode raises on
division by zero or bad casts.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_52 = float(2 ** 52)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def uniform(key: str | Column, seed: str) -> Column:
    """Reproducible uniform number in (0, 1) drawn from a row key and a seed text.

    ``u = (int(first 13 hex digits of md5(seed || ':' || key)) + 0.5) / 2^52``.
    It depends only on the key and seed, never on partitioning, so a split or
    a sample is the same on any cluster size and after any task retry. Put the
    operation name and a draw number in ``seed`` so that two draws differ.
    """
    digest = F.md5(F.concat(F.lit(seed + ":"), col(key).cast("string")))
    as_long = F.conv(F.substring(digest, 1, 13), 16, 10).cast("long")
    return (as_long.cast("double") + F.lit(0.5)) / F.lit(TWO_POW_52)


def strip_ws(c: str | Column) -> Column:
    """Trim leading and trailing white space of any kind."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def safe_log(c: str | Column) -> Column:
    """ln(x) for x > 0, else 0; a null value also gives 0."""
    x = col(c)
    return F.when(x > 0, F.log(x)).otherwise(F.lit(0.0))


def count_edges(c: str | Column, edges: Sequence[float], closed: str) -> Column:
    """Bin index as the number of edges at or below (left-closed) or strictly
    below (right-closed) the value; a null value gives a null bin."""
    x = col(c)
    if closed == "left":
        flags = [F.when(x >= F.lit(e), 1).otherwise(0) for e in edges]
    elif closed == "right":
        flags = [F.when(x > F.lit(e), 1).otherwise(0) for e in edges]
    else:
        raise ValueError("closed must be 'left' or 'right'")
    total = flags[0]
    for f in flags[1:]:
        total = total + f
    return F.when(x.isNull(), F.lit(None).cast("int")).otherwise(total.cast("int"))


def argmax_position(cols: Sequence[str | Column]) -> Column:
    """Zero-based position of the largest value; the first wins ties."""
    arr = F.array(*[col(c) for c in cols])
    return (F.array_position(arr, F.array_max(arr)) - 1).cast("int")


def first_flag_code(pairs: Sequence[tuple[str | Column, int]]) -> Column:
    """Code of the first flag equal to 1, else null."""
    out = None
    for flag, code in pairs:
        cond = col(flag) == 1
        out = F.when(cond, F.lit(code)) if out is None else out.when(cond, F.lit(code))
    return out


def flag(cond: Column) -> Column:
    """1 when the condition holds, 0 otherwise (a null comparison gives 0)."""
    return F.when(cond, 1).otherwise(0)


def yes_no_number(c: str | Column) -> Column:
    """'yes' -> 1.0, 'no' -> 0.0, other text parsed as a number, unparsable -> null."""
    t = F.lower(strip_ws(c))
    return (F.when(t == "yes", F.lit(1.0))
            .when(t == "no", F.lit(0.0))
            .otherwise(parse_double(t)))


def parse_double(c: str | Column) -> Column:
    """Trimmed text read as a double; unreadable text (such as 'na' or 'nan') gives null."""
    x = strip_ws(c).try_cast("double")
    return F.when(~F.isnan(x), x)


def lookup(c: Column, mapping: dict, default=None) -> Column:
    """Dictionary lookup as a literal map; unlisted values give ``default``."""
    m = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in mapping.items()))
    hit = F.try_element_at(m, c)
    return hit if default is None else F.coalesce(hit, F.lit(default))


def recode(c: str | Column, mapping: dict) -> Column:
    """Replace the listed values; all others stay."""
    return lookup(col(c), mapping, default=col(c))


def row_mean(cols: Sequence[str | Column]) -> Column:
    """Mean of a row's values over several columns; nulls don't count."""
    values = F.array_compact(F.array(*[col(c).cast("double") for c in cols]))
    return F.try_divide(F.aggregate(values, F.lit(0.0), lambda total, x: total + x), F.size(values))


def add_noise(c: str | Column, level: float, key: str | Column, seed: str) -> Column:
    """``c`` times 1 + ``level`` z, with a standard normal z drawn from the row key and the seed text."""
    radius = F.sqrt(F.lit(-2.0) * F.log(uniform(key, seed + "#1")))
    return col(c) * (1 + level * radius * F.cos(F.lit(2 * 3.141592653589793) * uniform(key, seed + "#2")))
