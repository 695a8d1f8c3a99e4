import random

from made_up import words
from prismark.llm.decontamination import best_match, find_leaks, plain_words


def table(pattern, text):
    """Distance of the pattern to the best run of the text, by the full table."""
    row, best = list(range(len(pattern) + 1)), len(pattern)
    for x in text:
        before, row[0] = row[0], 0
        for i, y in enumerate(pattern, 1):
            before, row[i] = row[i], min(row[i] + 1, row[i - 1] + 1, before + (x != y))
        best = min(best, row[-1])
    return best


def test_equals_brute_force(spark, words):
    rng = random.Random(8)
    items = [(i, " ".join(words(n))) for i, n in enumerate([1, 3, 5, 9, 16, 30, 60, 90])]
    docs = [(0, None), (1, ""), (2, "...")]
    for i in range(3, 80):
        text = words(rng.randrange(1, 70))
        for _ in range(rng.randrange(3)):
            own = rng.choice(items)[1].split()
            for _ in range(rng.randrange(1 + len(own) // 4)):
                k = rng.randrange(len(own))
                own[k:k + 1] = rng.choice([[], words(1), words(2)])
            text += [w.upper() + "," for w in own] + words(rng.randrange(9))
        docs.append((i, " ".join(text)))
    got = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                     spark.createDataFrame([*items, (99, None), (98, "")], "item_id long, text string")).collect()
    want = set()
    for i, text in docs:
        for k, item in items:
            a, b = plain_words(item)[0].tolist(), plain_words(text)[0].tolist()
            if b and (d := table(a, b)) <= len(a) // 5:
                want.add((i, k, d))
    assert {(r.doc_id, r.item_id, r.distance) for r in got} == want and len(want) > 60
    texts = dict(docs)
    for r in got:
        own, item = plain_words(" ".join(texts[r.doc_id].split()[r.start:r.end]))[0], plain_words(items[r.item_id][1])[0]
        assert best_match(item, own)[0] == r.distance and abs(len(own) - len(item)) <= r.distance


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e")], "doc_id long, text string")
    items = spark.createDataFrame([(4, "a b c d e")], "item_id long, text string")
    assert find_leaks(docs, items.limit(0)).count() == 0 and find_leaks(docs.limit(0), items).count() == 0
    assert find_leaks(docs, items).first().asDict() == {"doc_id": 1, "item_id": 4, "distance": 0, "start": 0, "end": 5}
