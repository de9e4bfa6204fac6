"""Texts in a language without training texts."""

import numpy as np

import corpus_pipeline


def test_texts_in_an_unlearned_language_go(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text", "lang").where("length(text) > 300")
    # Made-up texts: Finnish prose and letter junk, without a label.
    finnish = "Vanha kalastaja lähti aamulla järvelle, koska hän halusi nähdä auringon nousevan metsän yli. " * 4
    junk = "".join(np.random.default_rng(6).choice(list("abcdefghijklmnopqrstuvwxyz "), 600))
    russian = "Старый рыбак утром вышел на озеро, потому что хотел увидеть восход солнца над лесом. " * 4
    strange = spark.createDataFrame([(-1, finnish, None), (-2, junk, None), (-3, russian, None)], "doc_id long, text string, lang string")
    kept = {r.doc_id for r in corpus_pipeline.known_language(spark, docs.union(strange), sf_small).collect()}
    assert not kept & {-1, -2, -3}
    assert len(kept) >= 0.98 * docs.count()
