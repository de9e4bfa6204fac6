"""Near words and their forms against a comparison of all words."""

from collections import Counter

import numpy as np

from progression.llm import spelling


def _near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _expected(counts: dict[str, int]) -> dict:
    near = {w: [x for x in counts if _near(w, x)] for w in counts}
    best = {w: min(xs, key=lambda x: (-counts[x], x)) for w, xs in near.items() if xs}
    form = {w: b for w, b in best.items() if counts[b] >= 2 * counts[w]}
    root = lambda w: root(form[w]) if w in form else w
    return {w: (form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def test_forms_equal_brute_force_in_groups_of_any_size(spark, monkeypatch):
    rng = np.random.default_rng(1)
    # Made-up words over few letters, so that many are near; some are too long for one group.
    words = ["".join(rng.choice(list("abé"), rng.integers(5, 9))) for _ in range(400)]
    words += ["x" * 300, "x" * 299 + "y", "x" * 301, "aaaaa", "aaaaaa"] * 3
    text = " ".join(words * 2)
    rows = [(text.upper().replace("É", "é"), 1), (None, 2), ("", 3), ("aaaaa-aaaaa, aaaaa漢aaaaa", 4)]
    counts = Counter(words * 2) + Counter({"aaaaa": 4})
    want = _expected({w: n for w, n in counts.items() if n >= 3})
    for size in (spelling.GROUP, 4):
        monkeypatch.setattr(spelling, "GROUP", size)
        got = spelling.spelling_variants(spark.createDataFrame(rows, "text string, word int")).collect()
        assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in got} == want


def test_no_texts_have_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
