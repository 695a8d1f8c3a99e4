import random

import pytest

from made_up import words
from prismark.llm.repeated_passages import remove_repeated_passages, window_lengths


def brute_force(docs, m):
    out = []
    starts = {}
    for key, text in docs:
        w = (text or "").encode().split()
        for i in range(len(w) - m + 1):
            k = tuple(w[i:i + m])
            starts[k] = min(starts.get(k, key), key)
    for key, text in docs:
        w = (text or "").encode().split()
        gone = set()
        for i in range(len(w) - m + 1):
            if starts[tuple(w[i:i + m])] < key:
                gone.update(range(i, i + m))
        out.append((key, len(w), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()))
    return sorted(out)


@pytest.mark.parametrize("m", [5, 13])
def test_equals_brute_force(spark, words, m):
    rng = random.Random(2)
    passages = [words(n) for n in (m - 1, m, m + 1, 3 * m, 8 * m)]
    docs = ["", None, " \n ", " ".join(words(m)), "a " * 90, "a " * 40]
    for _ in range(50):
        text = words(rng.randrange(1, 60))
        for _ in range(rng.randrange(3)):
            text += rng.choice(passages) + words(rng.randrange(4))
        docs.append(rng.choice([" ", "\n", " \t"]).join(text))
    docs += docs[8:12]
    rng.shuffle(docs)
    data = [(i * 5 - 20, t) for i, t in enumerate(docs)]
    got = remove_repeated_passages(spark.createDataFrame(data, "doc_id long, text string"), min_words=m).collect()
    assert sorted((r.doc_id, r.n_words, r.kept_text) for r in got) == brute_force(data, m)
    for r in got:
        assert r.n_words - len(r.kept_text.split()) == sum(s.end - s.start for s in r.removed)


def test_odd_rows(spark):
    assert window_lengths(50) == [7, 13, 25, 50]
    df = spark.createDataFrame([(None, "a b c d"), (3, "a b c d"), (3, "a b c d"), (4, "a b c d e")],
                               "doc_id long, text string").selectExpr("*", "1 as id", "2 as shared", "3 as win")
    got = sorted(((r.doc_id, r.kept_text) for r in remove_repeated_passages(df, min_words=3).collect()), key=str)
    assert got == [(3, "a b c d"), (3, "a b c d"), (4, "e"), (None, "a b c d")]
    assert remove_repeated_passages(df.limit(0)).count() == 0
