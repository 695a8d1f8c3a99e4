import random

import pytest

from made_up import words
from prismark.llm.ngram_jaccard import similar_documents


def brute_force(docs, width, percent):
    sets = {}
    for key, text in docs:
        w = (text or "").encode().lower().split()
        sets[key] = {tuple(w[i:i + width]) for i in range(len(w) - width + 1)} or ({tuple(w)} if w else set())
    label = {k: k for k in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if label[b] < label[a] and common and 100 * common >= percent * len(sets[a] | sets[b]):
                    label[a], changed = label[b], True
    return {(k, len(sets[k]), label[k]) for k in sets}


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_equals_all_pairs(spark, words, width, percent):
    rng, docs = random.Random(1), []
    for size in (4, 9, 14, 30, 60, 200):
        for _ in range(3):
            base = words(size)
            for _ in range(8):
                copy = list(base)
                for _ in range(rng.randrange(0, 2 + size // 25)):
                    copy[rng.randrange(size)] = words(1)[0]
                docs.append(" ".join(copy[rng.randrange(0, 1 + size // 15):]))
    docs += ["", None, "  \n", "Ab cd", "aB  cd", "x", "x", "x y", "á b c d e f", "Á b c d e f"]
    rng.shuffle(docs)
    rows = [(3 * i + 1, t) for i, t in enumerate(docs)]
    df = spark.createDataFrame([(k, t, 7) for k, t in rows], "doc_id long, text string, n int")
    got = {tuple(r) for r in similar_documents(df, width=width, percent=percent).collect()}
    assert got == brute_force(rows, width, percent)


def test_odd_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert similar_documents(empty).count() == 0
    df = spark.createDataFrame([(5, "a b c"), (5, "a b c"), (None, "a b c"), (2, "a b c"), (9, None)],
                               "doc_id long, text string")
    got = sorted((tuple(r) for r in similar_documents(df).collect()), key=str)
    assert got == [(2, 1, 2), (5, 1, 2), (5, 1, 2), (9, 0, 9), (None, 1, None)]
