import numpy as np

from progression.llm.minhash_dedup import BAND_ROWS, BANDS, near_duplicates, sketch, without_gaps
from progression.llm.shingles import shingle_set


def _keys(text: str) -> np.ndarray:
    return without_gaps(sketch(shingle_set(text.encode(), 3)))[: BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS)


def test_a_shared_phrase_does_not_bring_short_texts_together():
    """Made-up texts of 24 words that share a phrase of eight."""
    rng = np.random.default_rng(3)
    phrase = " please read our terms of use before posting "
    texts = [" ".join(rng.choice(5000, 8).astype(str)) + phrase + " ".join(rng.choice(5000, 8).astype(str)) for _ in range(3000)]
    keys = np.stack([_keys(t) for t in texts])
    met = sum((np.unique(keys[:, b], axis=0, return_counts=True)[1].astype(float) ** 2).sum() - len(texts) for b in range(BANDS))
    assert met < 0.01 * len(texts) ** 2


def test_similar_short_texts_share_a_band():
    """One word added to an end changes one shingle of 8 to 58."""
    rng = np.random.default_rng(4)
    missed = 0
    for _ in range(3000):
        words = rng.choice(9000, rng.integers(10, 60)).astype(str)
        missed += not (_keys(" ".join(words)) == _keys(" ".join([*words, "more"]))).all(1).any()
    assert missed <= 1


def test_short_texts_group_as_their_sets_do(spark):
    """Made-up texts: families of a text, the same with a further word, and one with another word inside."""
    rng = np.random.default_rng(5)
    rows, want = [], {}
    for family in range(0, 900, 3):
        words = rng.choice(9000, 16).astype(str)
        inside = [*words[:8], "other", *words[9:]]
        rows += [(family + i, " ".join(w)) for i, w in enumerate((words, [*words, "more"], inside))]
        want |= {family: family, family + 1: family, family + 2: family + 2}
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width=3, percent=85)
    assert {r.doc_id: r.component_id for r in got.collect()} == want
