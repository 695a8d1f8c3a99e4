"""Merkle manifest of a dataset: one root digest for all rows, and a short proof for each row.

Rows are leaves. The leaves of a group (a source, say) form a tree in the order of their ids, and the groups' roots form
one more tree. Trees are stored as records of a digest and its children, one table for each height.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prismark.llm.words import stored
from prismark.operators.ordering import global_row_index

FANOUT = 3
_SEGMENT = "array<struct<left: string, right: string>>"


@dataclass
class Manifest:
    """``root``: digest of the whole table, null for an empty one. ``leaves``: the given rows with ``tree`` and ``rank``.

    ``heights`` has the nodes of the groups' trees from the leaves up, ``top``
    those of the tree over the groups: ``tree, rank, size, digest, children``,
    where ``size`` counts the nodes of that tree at that height.
    """

    root: str | None
    leaves: DataFrame
    heights: list[DataFrame]
    top: list[DataFrame]


def row_digest(*values: Column) -> Column:
    """Hex SHA-256 of the values one after another: ``-`` for null, else UTF-8 byte count, ``:`` and the value."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def build_manifest(rows: DataFrame, id_col: str = "doc_id", group_col: str = "source", leaf_col: str = "leaf") -> Manifest:
    """Hash the digests in ``leaf_col`` up to one root.

    Leaves of a group are ordered by id (null first), then digest; groups by
    name (null first). Every three consecutive nodes become the digest of their
    digests, until one is left. Repeated rows are leaves of their own. Other
    columns of ``rows`` stay in ``leaves``.
    """
    own = stored(rows.select(F.struct(*rows.columns).alias("row"), F.col(group_col).alias("grp"), F.col(id_col).alias("key"),
                             F.col(leaf_col).alias("digest")), "leaf-digests")
    placed = global_row_index(own, [F.col("grp"), F.col("key"), F.col("digest")], "at")
    groups = global_row_index(placed.groupBy("grp").agg(F.count("*").alias("size"), F.min("at").alias("start")), [F.col("grp")], "tree")
    joined = placed.withColumnRenamed("grp", "own").join(groups, F.col("own").eqNullSafe(F.col("grp")))
    leaves = stored(joined.select("row", "tree", (F.col("at") - F.col("start")).alias("rank"), "size", "digest"), "leaves")
    heights = _heights(leaves.select("tree", "rank", "size", "digest", F.lit(None).cast("array<string>").alias("children")))
    roots = _union([level.where("size = 1").select("tree", "digest") for level in heights])
    top = _heights(stored(roots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("rank"),
                                       F.lit(groups.count()).cast("long").alias("size"), "digest",
                                       F.lit(None).cast("array<string>").alias("children")), "group-roots"))
    root = top[-1].first()
    return Manifest(root and root.digest, leaves, heights, top)


def _heights(nodes: DataFrame) -> list[DataFrame]:
    """The given nodes and those of every height above them."""
    levels, most = [nodes], nodes.agg(F.max("size")).first()[0] or 0
    while most > 1:
        most = -(-most // FANOUT)
        children = F.transform(F.array_sort(F.collect_list(F.struct("rank", "digest"))), lambda c: c["digest"])
        above = levels[-1].where("size > 1").groupBy("tree", F.expr(f"rank div {FANOUT}").alias("rank")).agg(
            F.ceil(F.first("size") / FANOUT).alias("size"), children.alias("children"))
        levels.append(stored(above.select("tree", "rank", "size", F.sha2(F.concat_ws("", "children"), 256).alias("digest"),
                                          "children"), f"height-{len(levels)}"))
    return levels


def proofs(manifest: Manifest, wanted: Column | None = None) -> DataFrame:
    """The path from every leaf to the root: the leaf's row with ``subroot`` (its group's digest) and ``path``.

    ``path`` has, for each height from the leaf up, the joined digests to the
    left and to the right of the node on the way. ``wanted``, a condition on the
    leaves' rows, limits the answer to some of them. Given columns of these two
    names are replaced.

    Requests descend together from the root: at each height the record of a digest is looked up, the digit of the rank
    selects a child, and the others are noted. A node is looked up once, however many leaves below it are asked for.
    """
    leaves = manifest.leaves.select(F.struct("tree", "rank").alias("_at"), "row.*").drop("subroot", "path")
    leaves = leaves if wanted is None else leaves.where(wanted)
    asked = None if wanted is None else stored(leaves.select("_at.*"), "asked-leaves")
    start = manifest.top[-1].select("tree", "rank", "digest", F.lit(None).cast("string").alias("subroot"),
                                    F.array().cast(_SEGMENT).alias("path"))
    groups = None if asked is None else asked.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("rank")).distinct()
    found = _descend(manifest.top, {len(manifest.top) - 1: start}, groups)
    found = stored(found.select(F.col("rank").alias("tree"), "digest", "path"), "group-paths")
    starts = {h: found.join(level.where("size = 1").select("tree", "rank"), "tree").select(
        "tree", "rank", "digest", F.col("digest").alias("subroot"), "path") for h, level in enumerate(manifest.heights)}
    paths = _descend(manifest.heights, starts, asked)
    found = paths.select(F.struct("tree", "rank").alias("_at"), "subroot", F.reverse("path").alias("path"))
    return leaves.join(found, "_at").drop("_at")


def _descend(levels: Sequence[DataFrame], starts: dict[int, DataFrame], asked: DataFrame | None) -> DataFrame:
    """Follow records from the trees' roots, which lie at the heights that ``starts`` names, to the leaves."""
    reached = None
    for height in range(len(levels) - 1, -1, -1):
        reached = _union([d for d in (reached, starts.get(height)) if d is not None])
        if asked is not None:
            above = asked.select("tree", F.expr(f"rank div {FANOUT ** height}").alias("rank")).distinct()
            reached = reached.join(above, ["tree", "rank"], "left_semi")
        if height:
            records = levels[height].select("digest", "children").dropDuplicates(["digest"])
            each = reached.join(records, "digest").select(
                "tree", "rank", "subroot", "path", "children", F.posexplode("children").alias("digit", "digest"))
            others = F.struct(F.concat_ws("", F.expr("slice(children, 1, digit)")).alias("left"),
                              F.concat_ws("", F.expr(f"slice(children, digit + 2, {FANOUT})")).alias("right"))
            reached = each.select("tree", (F.col("rank") * FANOUT + F.col("digit")).alias("rank"), "digest", "subroot",
                                  F.concat("path", F.array(others)).alias("path"))
    return reached


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its path."""
    return F.aggregate(path, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def path_digest(path: Column) -> Column:
    """One digest of all digests of a path, from the leaf up and left to right."""
    return F.sha2(F.concat_ws("", F.transform(path, lambda s: F.concat(s["left"], s["right"]))), 256)
