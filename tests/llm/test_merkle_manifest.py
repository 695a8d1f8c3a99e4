import hashlib

from pyspark.sql import functions as F

from prismark.llm.merkle_manifest import build_manifest, fold, path_digest, proofs, row_digest


def sha(*values):
    return hashlib.sha256("".join(values).encode()).hexdigest()


def fold_up(nodes):
    """Root of the nodes and, for each, the others of its runs of three from the leaf up."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            first = place // 3 * 3
            paths[i] += [n for j, n in enumerate(nodes[first:first + 3], first) if j != place]
        nodes, at = [sha(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)], [place // 3 for place in at]
    return nodes[0], paths


def manifest_by_hand(leaves):
    """``leaves``: (group, id, digest)."""
    groups = {g: sorted(((i, d) for h, i, d in leaves if h == g)) for g in {g for g, _, _ in leaves}}
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [fold_up([d for _, d in groups[g]]) for g in order]
    root, above = fold_up([t[0] for t in trees])
    return root, {(g, i): (t[0], sha(*path, *up)) for g, t, up in zip(order, trees, above)
                  for (i, _), path in zip(groups[g], t[1])}


def test_equals_a_tree_built_by_hand(spark):
    rows = [(i, ["web", "wiki", "é", None, "", "lone"][0 if i % 3 else i % 5] if i else "lone", f"text {i}" * (i % 4)) for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("leaf", row_digest(F.col("doc_id"), F.col("text")))
    df = df.selectExpr("*", "1 as tree", "2 as rank", "3 as digest", "4 as path")
    leaves = [(s, i, sha(f"{len(str(i))}:{i}", f"{len(t)}:{t}")) for i, s, t in rows]
    root, want = manifest_by_hand(leaves)
    manifest = build_manifest(df.repartition(7))
    assert manifest.root == root
    found = proofs(manifest).select("doc_id", "source", "subroot", path_digest(F.col("path")).alias("proof"),
                                    fold(F.col("leaf"), F.col("path")).alias("root")).collect()
    assert {(r.source, r.doc_id): (r.subroot, r.proof) for r in found} == want and len(found) == len(rows)
    assert {r.root for r in found} == {root}
    some = proofs(manifest, F.col("doc_id") % 90 == 7).select("doc_id", fold(F.col("leaf"), F.col("path")).alias("root")).collect()
    assert sorted(map(tuple, some)) == [(i, root) for i in range(7, 400, 90)]


def test_small_and_repeated(spark):
    df = spark.createDataFrame([(5, None, "one")], "doc_id long, source string, leaf string")
    manifest = build_manifest(df)
    row = proofs(manifest).select("subroot", path_digest(F.col("path")).alias("proof")).first()
    assert (manifest.root, row.subroot, row.proof) == ("one", "one", sha(""))
    same = build_manifest(spark.createDataFrame([(1, "a", "x")] * 30 + [(None, "a", "y")], df.schema))
    assert [r.root for r in proofs(same).select(fold(F.col("leaf"), F.col("path")).alias("root")).collect()] == [same.root] * 31
    empty = build_manifest(df.limit(0))
    assert empty.root is None and proofs(empty).count() == 0


def test_null_and_empty_differ(spark):
    row = spark.sql("select 12 as a, cast(null as string) as b, '' as c, 'é' as d").select(row_digest(*map(F.col, "abcd"))).first()
    assert row[0] == sha("2:12", "-", "0:", "2:é")
