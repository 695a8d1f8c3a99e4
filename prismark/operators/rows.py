"""Choosing and combining whole rows of tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prismark.operators.ordering import global_row_index
from prismark.session import cut_lineage

#: So many keys, of some bytes each, fit into every task.
FEW_KEYS = 2_000_000


def slice_rows(df: DataFrame, order: Sequence[Column], start: int, stop: int) -> DataFrame:
    """Rows ``start`` to ``stop`` (excluded) of the total order ``order``, counted from 0."""
    numbered = global_row_index(df, order, name="_at")
    return numbered.where((F.col("_at") >= start) & (F.col("_at") < stop)).drop("_at")


def drop_rows(df: DataFrame, unwanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``df`` without the rows whose keys occur in ``unwanted``."""
    return df.join(unwanted.select(*keys), list(keys), "left_anti").select(df.columns)


def drop_copies(df: DataFrame, key: str) -> DataFrame:
    """One row for each value of ``key``, null included.

    Keys are counted first. Rows that are alone with theirs pass as they are
    read; only the others are gathered, so wide rows don't fill a task's memory.
    """
    shared = cut_lineage(df.groupBy(F.col(key).alias("_shared")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_shared"))
    if (n := shared.count()) == 0:
        return df
    shared = F.broadcast(shared) if n <= FEW_KEYS else shared
    same = F.col(key).eqNullSafe(F.col("_shared"))
    return df.join(shared, same, "left_anti").unionByName(df.join(shared, same, "left_semi").dropDuplicates([key]))


def union_labelled(train: DataFrame, test: DataFrame) -> DataFrame:
    """All rows of both tables by column name; ``split`` says where a row is from.
    A column that one table lacks is null there."""
    return train.withColumn("split", F.lit("train")).unionByName(
        test.withColumn("split", F.lit("test")), allowMissingColumns=True)


def align_columns(a: DataFrame, b: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both tables cut down to the columns they share, in the order of the first."""
    shared = [c for c in a.columns if c in set(b.columns)]
    return a.select(shared), b.select(shared)
