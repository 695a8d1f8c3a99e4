"""Global positions without a single-task window.

An unpartitioned ``row_number()`` pulls the whole table into one task. The two
helpers here give exact 0-based positions while every window stays bounded:

* ``rank_in_buckets`` cuts an order-preserving key in [0, 1) into many buckets,
  counts each bucket (a small table), turns the counts into offsets and ranks
  rows inside their own bucket. Ideal for hash-uniform random orders, where
  buckets are even by construction.
* ``global_row_index`` handles any sort order: Spark's range-partitioned sort
  samples the full composite key, so even a hot leading value is spread over
  several partitions; positions are the partition offset plus the position
  inside the partition. The numbered frame is checkpointed so a lost executor
  cannot renumber rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prismark.session import cut_lineage

DEFAULT_BUCKETS = 1024


def rank_in_buckets(
    df: DataFrame,
    order: Sequence[Column],
    bucket_key: Column,
    by: Sequence[str] = (),
    name: str = "rank",
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``order`` within ``by``.

    ``bucket_key`` must lie in [0, 1) and never decrease along ``order``; ``by``
    must be a low-cardinality stratum (a label, an epoch), because the offset
    table has one row per (stratum, bucket) and is broadcast.
    """
    by = list(by)
    b = F.least(F.greatest(F.floor(bucket_key * F.lit(buckets)), F.lit(0)), F.lit(buckets - 1)).cast("int")
    d = df.withColumn("_bkt", b)
    counts = d.groupBy(*by, "_bkt").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*by).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*by, "_bkt", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    d = d.join(F.broadcast(offsets), on=[*by, "_bkt"], how="inner")
    inner = Window.partitionBy(*by, "_bkt").orderBy(*order)
    return d.withColumn(name, (F.row_number().over(inner) - 1 + F.col("_off")).cast("long")).drop("_bkt", "_off")


def rank_by_uniform(
    df: DataFrame, u: str, key: str, by: Sequence[str] = (), name: str = "rank", buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Position in ascending order of the uniform column ``u`` (ties by ``key``)."""
    return rank_in_buckets(df, [F.col(u), F.col(key)], F.col(u), by=by, name=name, buckets=buckets)


def global_row_index(df: DataFrame, order: Sequence[Column], name: str = "row_index") -> DataFrame:
    """Add ``name`` = 0-based position of each row in the total order ``order``.

    ``order`` must be a total order (end it with a unique key) for the result
    to be reproducible.
    """
    numbered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    numbered = cut_lineage(numbered)
    numbered = numbered.withColumn("_part", F.shiftright(F.col("_mid"), 33))
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per sort partition: bounded by the partition count.
    offsets = counts.select("_part", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    out = numbered.join(F.broadcast(offsets), on="_part", how="inner")
    pos = F.col("_mid") - F.shiftleft(F.col("_part"), 33)
    return out.withColumn(name, (F.col("_off") + pos).cast("long")).drop("_mid", "_part", "_off")


def prefix_sums(df: DataFrame, order: Sequence[Column], value: str, name: str) -> DataFrame:
    """Add ``name`` = sum of ``value`` over all rows strictly before this one in
    the total order ``order`` (an exclusive running sum).

    Like ``global_row_index``: a range-partitioned sort, per-partition totals
    turned into offsets on a table with one row per partition, and running sums
    inside each partition, so no task ever holds more than one sort partition.
    """
    numbered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    numbered = cut_lineage(numbered).withColumn("_part", F.shiftright(F.col("_mid"), 33))
    totals = numbered.groupBy("_part").agg(F.sum(value).alias("_tot"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", F.coalesce(F.sum("_tot").over(before), F.lit(0)).alias("_off"))
    inside = Window.partitionBy("_part").orderBy("_mid").rowsBetween(Window.unboundedPreceding, -1)
    out = numbered.join(F.broadcast(offsets), on="_part", how="inner")
    return out.withColumn(name, F.col("_off") + F.coalesce(F.sum(value).over(inside), F.lit(0))).drop(
        "_mid", "_part", "_off")


def forward_fill(
    df: DataFrame, value: str, order: Sequence[Column], out: str, chunk_rows: int = 1_000_000
) -> DataFrame:
    """Carry the last non-null ``value`` forward along ``order``; leading nulls stay.

    Rows are numbered globally, cut into chunks of ``chunk_rows``, filled inside
    each chunk by a window, and the remaining leading gaps of a chunk take the
    carry: the last non-null value of any earlier chunk, computed on the small
    per-chunk table.
    """
    idx = global_row_index(df, order, name="_pos")
    idx = idx.withColumn("_chunk", F.floor(F.col("_pos") / F.lit(chunk_rows)).cast("long"))
    last_per_chunk = (
        idx.filter(F.col(value).isNotNull())
        .groupBy("_chunk")
        .agg(F.max_by(F.col(value), F.col("_pos")).alias("_last"))
    )
    earlier = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = idx.select("_chunk").distinct()
    carry = (
        chunks.join(last_per_chunk, "_chunk", "left")
        .select("_chunk", F.last("_last", ignorenulls=True).over(earlier).alias("_carry"))
    )
    within = Window.partitionBy("_chunk").orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
    filled = idx.join(F.broadcast(carry), "_chunk", "left").withColumn(
        out, F.coalesce(F.last(F.col(value), ignorenulls=True).over(within), F.col("_carry"))
    )
    return filled.drop("_chunk", "_carry", "_pos")


def top_k_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, with their 1-based rank.

    Rows are shuffled once by the group key; a window with a row_number limit
    lets Spark keep only ``k`` rows per group in each task (the WindowGroupLimit
    optimisation), so a hot group costs a sort of its own rows but never more
    than ``k`` rows of output.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= k)
