import random

import numpy as np

from made_up import words
from prismark.llm.quality_classifier import document_statistics, fit_quality, isotonic, quality_scores
from prismark.llm.toxicity import fit_toxicity, toxicity_scores

ODD = [(None, "a b"), (7, None), (7, ""), (8, "word " * 30000), (9, "éé\x00 \t")]


def texts(words, n, mark):
    """Made-up labelled texts; ``mark`` changes those of label 1."""
    rng = random.Random(n)
    out = []
    for i in range(n):
        own, label = words(rng.randrange(20, 120)), i % 3 == 0
        out.append((i, " ".join(mark(own, rng) if label else own), int(label)))
    return out


def accuracy(scores, data, column):
    found = {r.doc_id: r[column] for r in scores.collect()}
    return np.mean([(found[i] >= 0.5) == label for i, _, label in data])


def test_unseen_misspellings_are_toxic(spark, words):
    def insult(own, rng):
        for _ in range(1 + len(own) // 20):
            own[rng.randrange(len(own))] = rng.choice(["zurkish", "vilnark"])
        return own

    def misspelt(own, rng):
        return [w.replace("zurkish", "zurkissh").replace("vilnark", "vvilnark") for w in insult(own, rng)]

    schema = "doc_id long, text string, toxic int"
    train = spark.createDataFrame(texts(words, 1200, insult) + [(2000, "a", None), (2001, None, 0), (None, "b", 1)], schema)
    model = fit_toxicity(train, train)
    held = texts(words, 301, misspelt)
    assert accuracy(toxicity_scores(spark.createDataFrame(held, schema), model), held, "toxicity") > 0.9
    odd = toxicity_scores(spark.createDataFrame(ODD, "doc_id long, text string"), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r.toxicity <= 1 for r in odd)
    constant = fit_toxicity(train, train.limit(0))
    assert constant.scores(["a", None]).tolist() == constant.scores(["b", ""]).tolist()


def test_quality_of_held_out_texts(spark, words):
    schema = "doc_id long, text string, quality int"
    train, held = (texts(words, n, lambda own, rng: [w.capitalize() + "." for w in own]) for n in (900, 301))
    def measured(data):
        df = spark.createDataFrame(data, schema)
        return document_statistics(df).join(df.select("doc_id", "quality"), "doc_id")
    model = fit_quality(measured(train))
    assert accuracy(quality_scores(measured(held), model), held, "quality_score") > 0.95
    odd = quality_scores(document_statistics(spark.createDataFrame(ODD, "doc_id long, text string")), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r.quality_score <= 1 for r in odd)
    assert quality_scores(measured(held), fit_quality(measured([]))).first().quality_score == 0.5


def test_isotonic_rates_never_fall():
    count, positive = np.array([0, 4, 4, 0, 8, 0]), np.array([0, 3, 1, 0, 8, 0])
    rates = isotonic(count, positive)
    assert (np.diff(rates) >= 0).all() and abs(rates[1] - (4 + 0.75) / 9) < 1e-9 and rates[1] == rates[2]
