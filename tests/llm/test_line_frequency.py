import random
from collections import Counter

from made_up import words
from prismark.llm.line_frequency import line_frequency_rules


def counts(text):
    words = (text or "").encode().split()
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if x.encode().split()]
    n = len(words)
    return (n, sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)),
            len(covered), n < 50 or 100 * len(covered) > 50 * n)


def test_counts_equal_brute_force(spark, words):
    rng = random.Random(4)
    texts = [None, "", " \n\t\n", "a b", "a b c", "a a a a", "é#é <b> x y | z", "x\x85y\x1cz w", "go on " * 9000]
    for _ in range(60):
        own = words(rng.randrange(1, 150))
        texts.append("".join(w + rng.choice([" ", "  ", "\n", "\r\n", " $"]) for w in own + own[:rng.randrange(90)]))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'h' source", "1 words", "2 row")
    got = {r[0]: tuple(r[1:7]) for r in line_frequency_rules(df).collect()}
    assert got == {i: counts(t) for i, t in enumerate(texts)}


def test_documents_of_frequent_lines_are_rejected(spark, words):
    bar = " ".join(words(30))
    rows = [(i, " ".join(words(60)) + "\n " + bar.upper(), "a") for i in range(40)]
    rows += [(100 + i, bar + "\n" + " ".join(words(5)) + "\n" + bar + "\n", "a") for i in range(3)]
    rows += [(200, rows[-1][1] + " ".join(words(20)), "b"), (None, " ".join(words(70)), None)]
    own = " ".join(words(80))
    rows += [(300 + i, own, "c") for i in range(50)]
    got = line_frequency_rules(spark.createDataFrame(rows, "doc_id long, text string, source string"), repeated_percent=100)
    found = {r.doc_id: (r.kept, r.frequent_lines) for r in got.collect()}
    assert all(found[i] == (True, [1]) for i in range(40))
    assert all(found[100 + i] == (False, [0, 2]) for i in range(3))
    assert found[200] == (True, []) and found[None] == (True, []) and all(found[300 + i] == (True, []) for i in range(50))
    assert line_frequency_rules(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0


def test_a_large_host_hides_no_frequent_line(spark, words):
    bar, rare = " ".join(words(60)), " ".join(words(60))
    rows = [(i, " ".join(words(55)) + "\n" + (bar if i < 21 else rare if i < 41 else ""), "a") for i in range(1500)]
    rows.append((2000, bar + "\nand a few more", "b"))
    got = line_frequency_rules(spark.createDataFrame(rows, "doc_id long, text string, source string"), repeated_percent=100)
    assert {r.doc_id for r in got.collect() if r.frequent_lines == [1]} == set(range(21))
