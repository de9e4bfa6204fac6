"""Appended archives, empty tables, stray marks and groups of copies."""

import numpy as np

from progression.llm import embedding_dedup, language, main_text, minhash_dedup, warc


def _write(spark, folder, ids, mode="append"):
    pages = spark.createDataFrame([(i, "u", f"<p>{i}") for i in ids], "page_id long, url string, html string")
    warc.with_revisits(pages, "page_id", "url", "html").write.format("warc").mode(mode).save(folder)


def test_appended_archives_add_up(spark, scratch):
    warc.register(spark)
    read = lambda: sorted(r.record_id for r in spark.read.format("warc").load(scratch).collect())
    _write(spark, scratch, [1])
    _write(spark, scratch, [2, 3])
    assert read() == ["urn:page:1", "urn:page:2", "urn:page:3"]
    _write(spark, scratch, [4], "overwrite")
    _write(spark, scratch, [5])
    assert read() == ["urn:page:4", "urn:page:5"]


def test_an_archive_of_no_pages_is_empty(spark, scratch):
    warc.register(spark)
    _write(spark, scratch, [])
    assert spark.read.format("warc").load(scratch).count() == 0


def test_a_stray_quote_stays_inside_its_tag(spark):
    pages = [(1, '<article><p class=x">Hello there, dear readers of this page.</p><p title="a>b">It goes on.</p></article>')]
    got = main_text.main_text(spark.createDataFrame(pages, "page_id long, html string")).first()
    assert got.text == "Hello there, dear readers of this page.\nIt goes on."


def test_number_signs_are_no_letters():
    assert not language.has_letter("½ ² ① 12 _") and language.has_letter("½ é")


def test_many_copies_of_few_vectors(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 4)
    x = np.eye(8)[:5] + 0.05
    x[1] = x[0] + 0.1  # near the first
    rows = [(i, x[i % 5].tolist()) for i in range(60)]
    got = embedding_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    want = {i: (23, 0) if i % 5 < 2 else (11, i % 5) for i in range(60)}
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == want


def test_blocks_bounded_by_bytes_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(minhash_dedup, "BLOCK_BYTES", 4096)  # a set of 200 shingles takes 1600
    words = [f"w{i}" for i in range(200)]
    texts = [" ".join(words[:i] + words[i + 1 :]) for i in range(0, 200, 4)]
    got = minhash_dedup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.component_id for r in got.collect()} == {0}
