import math
from collections import Counter

from prismark.llm.language_model import fit_language_model, text_probabilities


def test_counts_and_context(spark):
    pairs = [("north", "wind"), ("south", "rain"), ("old", "tree"), ("new", "road")]
    texts = [" ".join(" ".join(pairs[(i * k) % 4]) for k in range(1, 30)) for i in range(1, 240)]
    train = [(i, t) for i, t in enumerate([*texts, "", None, "Rare"])]
    held = [(1, "North wind old tree"), (2, "wind north tree old"), (3, None), (3, "unseen RARE"), (None, "é"), (5, "")]
    schema = "doc_id long, text string"
    model = fit_language_model(spark.createDataFrame(train, schema))
    got = text_probabilities(spark.createDataFrame(held, schema), model).collect()
    count = Counter(w for _, t in train for w in [*(t or "").lower().split(), None])
    n, v = sum(count.values()), len(count)
    want = []
    for key, text in held:
        tokens = [*(text or "").lower().split(), None]
        base = sum(math.log10((count[w] + 1) / (n + v + 1)) for w in tokens)
        want.append((key, len(tokens), sum(count[w] > 0 for w in tokens), round(base, 6)))
    found = [(r.doc_id, r.n_tokens, r.n_known, round(r.count_score, 6)) for r in got]
    assert sorted(found, key=str) == sorted(want, key=str) and model.tokens == n
    score = {r.doc_id: r.log_probability for r in got if r.doc_id in (1, 2)}
    assert score[1] > score[2] + 1 and all(math.isfinite(r.log_probability) and r.log_probability < 0 for r in got)


def test_without_training_text(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    model = fit_language_model(empty)
    row = text_probabilities(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), model).first()
    assert (row.n_tokens, row.n_known, row.count_score) == (3, 0, 0.0) and math.isfinite(row.log_probability)
    assert text_probabilities(empty, model).count() == 0
