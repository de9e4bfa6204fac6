"""Language-model scores: counts by brute force, probabilities that add up, gain on held-out texts."""

import math
from collections import Counter

import numpy as np
import pytest

from progression.llm import class_model


def _texts(n: int, seed: int) -> list[str]:
    """Made-up sentences: an article, a noun and a verb in turn, so that classes help."""
    rng = np.random.default_rng(seed)
    kinds = [["the", "a", "this"], [f"noun{i}" for i in range(40)], [f"verb{i}" for i in range(40)]]
    return [" ".join(str(rng.choice(kinds[i % 3])) for i in range(3 * int(rng.integers(1, 9)))) for _ in range(n)]


@pytest.mark.parametrize("share", [class_model.SHARE, 60])
def test_scores_of_held_out_texts(spark, monkeypatch, share):
    monkeypatch.setattr(class_model, "SHARE", share)  # 60: only the articles and a few others are frequent
    learned = _texts(400, 1)
    model = class_model.train(spark.createDataFrame([(t,) for t in [*learned, None]], "text string"), classes=6)
    counts = Counter(w for t in [*learned, ""] for w in class_model.tokens(t.encode()))
    total, distinct = sum(counts.values()), len(counts)
    assert (model.total, model.distinct) == (total, distinct)

    new = [*_texts(60, 2), "THE new noun1 É", "", None, " \n", "noun1 " * 3000]
    rows = [(i % 64, t, "x", 1) for i, t in enumerate(new)]  # one id occurs twice
    got = class_model.score(spark.createDataFrame(rows, "doc_id long, text string, word string, n int"), model).collect()
    assert len(got) == len(new)
    want = []
    for i, t in enumerate(new):
        words = class_model.tokens((t or "").encode())
        want.append((i % 64, len(words), sum(w in counts for w in words), sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words)))
    key = lambda r: (r[0], r[1])
    for r, w in zip(sorted(got, key=key), sorted(want, key=key)):
        assert tuple(r)[:3] == w[:3] and r.base_score == pytest.approx(w[3])
    plain = [r for r in got if 3 < r.n_tokens < 100 and r.n_known == r.n_tokens]
    assert sum(r.score for r in plain) > 0.85 * sum(r.base_score for r in plain)


def test_probabilities_after_each_word_add_up_to_one(spark):
    model = class_model.train(spark.createDataFrame([(t,) for t in _texts(200, 3)], "text string"), classes=5)
    steps, within = 10.0**model.steps, model.counts / np.maximum(model.members[model.classes], 1)
    for before in range(len(steps)):
        known = (steps[before][model.classes[1:]] * within[1:]).sum()
        assert known + 10.0 ** model.unseen[before] == pytest.approx(1)
    assert len(model.frequent) > 50


def test_a_model_of_nothing_scores_every_token_alike(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    model = class_model.train(none)
    assert class_model.score(none, model).count() == 0
    r = class_model.score(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), model).first()
    assert (r.n_tokens, r.n_known, r.base_score, r.score) == (3, 0, 0.0, 0.0)
