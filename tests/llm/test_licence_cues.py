import pytest
from pyspark.sql import functions as F

from progression.llm import licences


def test_grants_without_the_word_licence_are_found(spark):
    # Made up for the test: short grants that name a licence in other words.
    texts = [("Available under GPLv3.", ["GPL"]), ("The code is available under MPL-2.0", ["MPL"]), ("We met under the old bridge.", [])]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.licences for r in licences.scan(docs, licences.train(spark)).collect()}
    assert got == {i: want for i, (_, want) in enumerate(texts)}


@pytest.mark.parametrize("family", licences.NOTICES)
def test_three_quarters_of_a_notice_always_hold_a_cue(spark, family):
    for notice in licences.NOTICES[family]:
        words = sorted(set(licences._split(notice)), key=len)
        least = " ".join(words[: -(-3 * len(words) // 4)])
        assert spark.createDataFrame([(least,)], "t string").where(f"t rlike r'{licences.CUE}'").count() == 1


def test_templates_read_only_words_of_notices(spark):
    # Made up for the test: a notice without two of its words, among words of no notice.
    words = "zebra made available under terms of the eclipse public license quokka".split()
    window = spark.createDataFrame([(words,)], "w array<string>").select(licences._window(F.col("w")).alias("x")).select("x.*")
    assert "zebra" not in window.first().listed and "eclipse" in window.first().listed
    assert [f for f in licences.NOTICES if window.where(licences._mostly(f)).count()] == ["EPL"]
