"""Every operator against a brute-force version, an exact round trip or held-out accuracy."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from progression.llm import (
    embedding_dedup, language, licences, main_text, minhash_dedup, mixing, packing, quality_rules, token_edits, tokens, warc,
)
from progression.llm.components import connected_components
from progression.llm.scratch import Scratch

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Made-up texts: nulls, blanks, short and long ones, repeats and near copies.
BASE = " ".join(f"w{i * 7 % 101}x{i}" for i in range(120))
TEXTS = [None, "", " \n\t ", "One", "one", "two words", "a b c d", BASE, BASE.upper(), BASE + " tail", BASE.replace("w7x1 ", ""),
         "other " * 60, "a\n\na\na b a b a b", "long " + " ".join(map(str, range(30_000)))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", 1, 2, 3) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, id int, component int, length int")


def _closure(pairs, ids):
    least = {i: i for i in ids}
    for _ in ids:
        for a, b in pairs:
            least[a] = least[b] = min(least[a], least[b])
    return least


def test_components_of_a_chain_a_star_and_a_loop(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 201), (201, 200)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), Scratch(spark, "t"))
    got = {r.node: r.component for r in found.collect()}
    assert got == {i: c for i, c in _closure(links, {x for p in links for x in p}).items()}


def test_near_duplicates_equal_brute_force(docs):
    sets = {}
    for i, t in enumerate(TEXTS):
        w = [x.lower() for x in WORD.findall(t or "")]
        sets[i] = set(zip(w, w[1:], w[2:])) if len(w) > 2 else {tuple(w)} if w else set()
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    want = {i: (len(sets[i]), c, c == i) for i, c in _closure(pairs, sets).items()}
    got = minhash_dedup.near_duplicates(docs, width=3, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == want


def test_large_groups_split_over_blocks_stay_whole(spark, monkeypatch):
    monkeypatch.setattr(minhash_dedup, "BLOCK", 8)
    near = [BASE.replace(f"x{i} ", "y ") for i in range(1, 60)]
    got = minhash_dedup.near_duplicates(spark.createDataFrame(list(enumerate(near)), "doc_id long, text string"))
    assert {r.component_id for r in got.collect()} == {0}


def test_near_duplicates_of_an_empty_table(docs):
    assert minhash_dedup.near_duplicates(docs.where("false")).count() == 0


def test_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 32)
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 16))
    x[:90] = x[0] + rng.normal(size=(90, 16)) * 0.12  # one large group
    x[100] = x[101] * 1e30
    unit = x / np.abs(x).max(1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    want = {i: (int(linked[i].sum()), c) for i, c in _closure(np.argwhere(linked).tolist(), range(300)).items()}
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16]
    rows = list(enumerate(x.tolist() + odd))
    got = embedding_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == want | {i: (0, i) for i in range(300, 306)}


def test_rare_links_of_vectors_far_from_zero_are_found(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(12_000, 64)) + 1.5
    x[-600:] = x[:600] + rng.normal(size=(600, 64)) * 0.8  # pairs near the threshold
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    pairs = np.argwhere(np.triu(unit @ unit.T >= 0.9, 1))
    assert len(pairs) > 400
    got = embedding_dedup.near_duplicate_vectors(spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<double>"))
    group = {r.vec_id: r.component_id for r in got.collect()}
    assert sum(group[a] != group[b] for a, b in pairs) == 0


def test_more_tables_for_larger_inputs():
    chance = 1 - np.arccos(0.9) / np.pi
    for bits in (1, 8, 19):
        assert 1 - (1 - chance**bits) ** embedding_dedup.tables_needed(bits, 0.9, np.zeros(64)) >= 0.98


def test_quality_counts_equal_brute_force(docs):
    for r in quality_rules.assess(docs).select("doc_id", "quality.*").collect():
        text = TEXTS[r.doc_id] or ""
        w = WORD.findall(text)
        windows = list(zip(w, w[1:], w[2:]))
        seen = {x for i, g in enumerate(windows) if windows.count(g) > 1 for x in (i, i + 1, i + 2)} if len(w) < 1000 else set()
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(seen)
        )
        assert r.base_failed == (len(w) < 50 or 2 * len(seen) > len(w))


def test_pieces_are_gapless_and_give_back_all_ids(docs):
    from tokenizers import Tokenizer

    import os

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack(packing.token_pieces(docs, capacity=64), capacity=64).collect()
    for i, t in enumerate(TEXTS):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        ids = np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist()
        assert ids == whole.encode(t or "", add_special_tokens=False).ids + [0]
        assert all(r.length == 64 for r in own[1:])
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 64 and len(ends) <= -(-sum(r.length for r in rows) // 64) + 1


def test_mix_meets_targets_and_caps(spark):
    rows = [(i, "w " * (1 + i % 7), None if i % 10 == 9 else "b" if i % 10 else "a") for i in range(3000)]
    docs = spark.createDataFrame([*rows, (9999, None, "a")], "doc_id long, text string, source string").withColumn("k", F.col("source"))
    got, again = (
        mixing.mix(docs).join(docs.select("doc_id", "k"), "doc_id").toPandas().sort_values("doc_id", ignore_index=True)
        for _ in range(2)
    )
    assert got.equals(again)
    assert len(got) == 3001
    for _, g in got.groupby("k", dropna=False):
        assert abs(g.taken.sum() - g.target.iloc[0]) <= 7 and (g.taken <= 3 * g["size"]).all()
        assert g.source_size.iloc[0] == g["size"].sum()
    target = got.groupby("k", dropna=False).target.first()
    assert target.sum() == pytest.approx(got["size"].sum())


def test_targets_stop_at_the_cap_and_others_take_the_excess(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 600), (None, 390)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.targets(sizes, (5, 2, 1), 1.0, 3.0).collect()}
    assert got == pytest.approx({"a": 30, "b": 970 * 2 / 3, None: 970 / 3})


def test_archives_round_trip_and_push_predicates_down(spark, scratch):
    warc.register(spark)
    big = "<p>é</p>" * 200
    pages = spark.createDataFrame(
        [(1, "u1", big), (2, None, big), (3, "a\nb", "small"), (4, "u4", "small"), (5, "u5", None)], "page_id long, url string, html string"
    )
    warc.with_revisits(pages, "page_id", "url", "html").write.format("warc").mode("append").save(scratch)
    back = spark.read.format("warc").load(scratch)
    got = {r.record_id: r for r in back.collect()}
    assert bytes(got["urn:page:2"].payload).decode() == big and got["urn:page:1"].payload is None
    assert (got["urn:page:1"].record_type, got["urn:page:1"].refers_to) == ("revisit", "urn:page:2")
    assert got["urn:page:1"].payload_digest == hashlib.sha1(big.encode()).hexdigest()
    assert got["urn:page:1"].payload_bytes == len(big.encode())
    assert [got[f"urn:page:{i}"].record_type for i in (3, 4, 5)] == ["response"] * 3
    assert back.where("record_type = 'revisit'").count() == 1
    heads = spark.read.format("warc").option("payload", "false").load(scratch)
    assert heads.where("payload is null").count() == 5


def test_main_text_of_unseen_layouts(spark):
    page = """<html><body><nav><ul><li><a href=/>Home</a></ul></nav><div class="cookie-notice"><p>We use cookies.</p></div>
    <article><h1>A &amp; B</h1><p>First\n  line<br>goes on.<p>Second.<script>var t="</p>";</script></article>
    <section id=comments><p>Nice post!</p></section><footer>&copy; me</footer></body></html>"""
    rows = spark.createDataFrame([(1, page), (2, None), (3, "")], "page_id long, html string")
    got = {r.page_id: r.text for r in main_text.main_text(rows).collect()}
    assert got == {1: "A & B\nFirst line goes on.\nSecond.", 2: "", 3: ""}


def test_edited_counts_equal_counting_anew():
    content = tokens.vocabulary()
    count = lambda t: len(tokens.token_ids(content, t))
    rng = np.random.default_rng(2)
    text = "".join(rng.choice(["word ", " ", "\n", "é", "1", "'s", "."], 3000))
    tree = token_edits.CountTree(text, count)
    for _ in range(60):
        a = int(rng.integers(len(text) + 1))
        b, new = a + int(rng.choice([0, 1, 5, 900])), str(rng.choice(["", " ", "x", "two words"]))
        tree.replace(a, b, new)
        text = text[:a] + new + text[b:]
        assert (tree.text, tree.total) == (text, count(text))


def test_edits_of_null_and_plain_texts(docs):
    edited = token_edits.with_replacements(docs, {r"\d+": "#"})
    got = {r.doc_id: r for r in token_edits.count_edited(edited).collect()}
    content = tokens.vocabulary()
    for i, t in enumerate(TEXTS):
        assert got[i].n_tokens_edited == len(tokens.token_ids(content, re.sub(r"\d+", "#", t or "")))


def test_languages_of_held_out_texts(spark):
    # Made-up word lists that stand for two languages.
    rng = np.random.default_rng(3)
    words = {"aa": ["the", "thing", "other", "with"], "bb": ["der", "nicht", "schule", "und"]}
    rows = [(i, " ".join(rng.choice(words[k], 8)), k) for i in range(60) for k in words]
    model = language.train(spark.createDataFrame([*rows, (0, None, "aa"), (1, "x", None)], "doc_id long, text string, lang string"))
    new = [(0, "other thing", "aa"), (1, "nicht und", "bb"), (2, None, "und"), (3, "12 !?", "und")]
    got = language.identify(spark.createDataFrame(new, "doc_id long, text string, lang string"), model).collect()
    assert {r.doc_id: r.lang_pred for r in got} == {i: k for i, _, k in new}
    assert all(0 <= r.score <= 1 for r in got)


def test_licences_in_and_around_other_text(spark):
    filler = " ".join(f"word{i}" for i in range(200))
    texts = [None, "", filler, f"{filler}\nReleased under the MIT License.", f"{filler} Licensed under the Apache License, Version 2.0. {filler}",
             "She got her driving licence yesterday.", "Licensed under CC BY-NC 4.0.\nReleased under the MIT License."]
    found = licences.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), licences.train(spark))
    assert [r.licences for r in found.orderBy("doc_id").collect()] == [[], [], [], ["MIT"], ["Apache"], [], ["CC-BY-NC", "MIT"]]
