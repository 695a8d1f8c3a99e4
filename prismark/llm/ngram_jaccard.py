"""Join of documents whose sets of word n-grams are similar, by a token-group matrix."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prismark.llm.components import connected_components
from prismark.llm.words import Batches, mix, rows, shingle_set, stored

#: Largest size over smallest size within a size class.
CLASS_WIDTH = 1.4


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                      percent: int = 80) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Returns one row per row of ``docs``: the id, ``n_shingles`` (size of the
    set of lower-cased ``width``-word shingles) and ``component_id``, the
    smallest id that can be reached over links, itself included. Ids are
    integers. Equal texts are linked; a text with fewer than ``width`` words is
    one shingle; a null or empty text, or one without words, is linked with
    nothing. A row without an id is linked with nothing and has no component.

    The work, whose result loses no link that joins two components:

    1. Documents with equal sets become one, that with the smallest id.
    2. Sets are cut into more parts than two linked sets can differ in
       elements, so linked documents share a whole part. Documents that share
       parts form the groups.
    3. Each group has a central document, that which shares most of its parts.
       All others are compared with it, which leaves each document's tokens
       that only one of the two holds.
    4. The matrix of these tokens by group counts the members that have them. It bounds a
       document's overlap with any member. Only for documents that the centre
       doesn't link, yet whose bound qualifies, is the group opened: they are
       compared with members that share one of their rarest tokens.
    """
    ids = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    sets = stored(ids.mapInArrow(lambda it: _parts(it, width, percent),
                                 "id long, n long, mark long, parts array<long>"), "shingle-sets")
    first = sets.where("id is not null and n > 0").groupBy("n", "mark").agg(
        F.min("id").alias("first"), F.first("parts").alias("parts"))
    part = Window.partitionBy("part")
    shared = stored(first.select(F.explode("parts").alias("part"), F.col("first").alias("id"))
                    .withColumn("holders", F.count("*").over(part)).withColumn("lead", F.min("id").over(part))
                    .where("holders > 1").drop("holders"), "shared-parts")
    links = _links(ids, shared, width, percent)
    components = connected_components(links).toDF("first", "component")
    named = first.select("n", "mark", "first").join(components, "first", "left").select(
        "n", "mark", F.coalesce("component", "first").alias("component"))
    return sets.join(named, ["n", "mark"], "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"))


def _links(ids: DataFrame, shared: DataFrame, width: int, percent: int) -> DataFrame:
    """Verified links between documents that share a part, enough to connect what is connected."""
    groups = connected_components(shared.select("id", "lead").distinct()).toDF("id", "grp")
    central = shared.groupBy("id").agg(F.count("*").alias("shared")).join(groups, "id")
    sets = stored(ids.join(central, "id").mapInArrow(
        lambda it: _sets(it, width), "id long, grp long, share double, n long, tokens array<long>"), "grouped-sets")
    centre = sets.groupBy("grp").agg(F.max_by("id", F.struct("share", -F.col("id"))).alias("id")).join(
        sets.select("id", "n", "tokens"), "id").select(
        "grp", F.col("id").alias("c_id"), F.col("n").alias("c_n"), F.col("tokens").alias("c_tokens"))
    apart = F.concat(F.array_except("tokens", "c_tokens"), F.array_except("c_tokens", "tokens"))
    compared = stored(sets.join(centre, "grp").withColumn("apart", apart).select(
        "grp", "id", "n", "c_id", "apart", F.size("apart").alias("d"),
        (F.size("apart") <= _allowed(F.col("n") + F.col("c_n"), percent)).alias("linked")), "compared-sets")

    # What two members differ in is what their differences from the centre differ in. So linked members have many
    # of these in common, and one of them among the rarest of each.
    tokens = compared.select("grp", "id", "n", "d", "linked", F.explode("apart").alias("token"))
    matrix = tokens.groupBy("grp", "token").agg(F.count("*").alias("members"))
    rarest = Window.partitionBy("id").orderBy("members", "token")
    most = F.least(F.floor(F.col("n") * (100 - percent) / percent) + 1,
                   F.when(F.col("linked"), F.col("d") - F.ceil(F.col("d") * percent / (100 + percent)) + 1).otherwise(F.col("d")))
    near = stored(tokens.join(matrix, ["grp", "token"]).withColumn("at", F.row_number().over(rarest) - 1)
                  .where((F.col("at") < most) & (F.col("members") > 1)).drop("members"), "rarest-tokens")
    x, y = near.where("not linked").alias("x"), near.alias("y")
    allowed = _allowed(F.col("x.n") + F.col("y.n"), percent)
    pairs = (x.join(y, ["grp", "token"]).where("x.id != y.id and (y.linked or x.id < y.id)")
             .where((2 * F.col("x.at") <= F.col("x.d") - F.col("y.d") + allowed)
                    & (2 * F.col("y.at") <= F.col("y.d") - F.col("x.d") + allowed))
             .select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct())
    held = compared.select("id", "n", "d", "apart")
    both = pairs.join(held.toDF("a", "a_n", "a_d", "a_apart"), "a").join(held.toDF("b", "b_n", "b_d", "b_apart"), "b")
    differ = F.col("a_d") + F.col("b_d") - 2 * F.size(F.array_intersect("a_apart", "b_apart"))
    checked = both.where(differ <= _allowed(F.col("a_n") + F.col("b_n"), percent))
    return compared.where("linked").select("id", "c_id").union(checked.select("a", "b"))


def _allowed(sizes, percent: int):
    """In how many elements two linked sets with ``sizes`` elements together can differ."""
    return F.floor(sizes * (100 - percent) / (100 + percent))


def size_classes(n: int, percent: int) -> Iterator[tuple[int, int]]:
    """Number and largest size of each class in which a set of ``n`` elements can meet linked sets of no smaller size."""
    c, top = 0, 0
    while top < n:
        c, top = c + 1, max(top + 1, int(top * CLASS_WIDTH))
    yield c, top
    while 100 * n >= percent * (top + 1):
        c, top = c + 1, max(top + 1, int(top * CLASS_WIDTH))
        yield c, top


def set_parts(tokens: np.ndarray, percent: int) -> list[np.ndarray]:
    """Names of the parts of a token set; two linked sets have at least one name in common.

    Tokens fall into parts by hash. There are more parts than tokens in which
    linked sets can differ, so one part is equal. It could be an empty one if
    few parts hold tokens; such sets also name their first tokens in hash
    order, of which linked sets share at least one.
    """
    n, names = len(tokens), []
    for c, top in size_classes(n, percent):
        differ = 2 * top * (100 - percent) // (100 + percent)
        parts = differ + differ // 16 + 2 if differ else 1
        part = (tokens % np.uint64(parts)).astype(np.int64)
        sums = np.zeros(parts, np.uint64)
        np.add.at(sums, part, mix(tokens))
        used = np.flatnonzero(np.bincount(part, minlength=parts))
        names.append(mix(sums[used] + mix(used.astype(np.uint64) + np.uint64(c << 40))))
        if len(used) <= (n + min(top, n * 100 // percent)) * (100 - percent) // (100 + percent):
            names.append(mix(tokens[:n - -(-n * percent // 100) + 1] + np.uint64(c)))
    return names


def _parts(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    out = Batches(id=pa.int64(), n=pa.int64(), mark=pa.int64(), parts=pa.list_(pa.int64()))
    for key, text in rows(batches):
        tokens = shingle_set(text, width)
        names = np.concatenate([*set_parts(tokens, percent), tokens[:0]]) if len(tokens) else tokens
        mark = int(mix(tokens).sum(dtype=np.uint64).view(np.int64))
        yield from out.add(key, len(tokens), mark, names.view(np.int64), weight=len(names))
    yield from out.flush()


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    out = Batches(id=pa.int64(), grp=pa.int64(), share=pa.float64(), n=pa.int64(), tokens=pa.list_(pa.int64()))
    for key, text, shared, group in rows(batches):
        tokens = shingle_set(text, width).view(np.int64)
        yield from out.add(key, group, shared / len(tokens), len(tokens), tokens, weight=len(tokens))
    yield from out.flush()
