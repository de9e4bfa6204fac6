"""Batches of edits that start from stored trees."""

import re

from pyspark.sql import functions as F

from progression.llm import token_edits, tokens

# Made-up texts: long, short, empty, missing.
TEXTS = ["one word 12 and another. " * 400, "call 34", "", None]


def _count(text: str) -> int:
    return len(tokens.token_ids(tokens.vocabulary(), text))


def test_second_batch_encodes_only_what_it_touches(spark, scratch):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    first = token_edits.count_edited(token_edits.with_replacements(docs, {"call": "phone"}))
    first.select("doc_id", "text", "tree").write.parquet(f"{scratch}/trees")
    kept = spark.read.parquet(f"{scratch}/trees")
    start = F.greatest(F.length("text") - 3, F.lit(0))
    edits = F.array(F.struct(start.alias("start"), (start + 2).alias("end"), F.lit("new words").alias("text")))
    second = {r.doc_id: r for r in token_edits.count_edited(kept.withColumn("edits", edits), tree_col="tree").collect()}
    for i, text in enumerate(TEXTS):
        text = re.sub("call", "phone", text or "")
        at = max(len(text) - 3, 0)
        want = text[:at] + "new words" + text[at + 2 :]
        got = second[i]
        assert (got.text, got.n_tokens, got.n_tokens_edited) == (want, _count(text), _count(want))
        assert got.tree.tokens[1] == got.n_tokens_edited
    assert second[0].n_chars_built == second[1].n_chars_built == 0
    assert second[0].n_chars_encoded < 3 * token_edits.PART < len(TEXTS[0])


def test_tree_of_another_text_is_built_anew(spark):
    docs = spark.createDataFrame([(1, "some words here")], "doc_id long, text string").withColumn("edits", F.array())
    other = token_edits.count_edited(docs).withColumn("text", F.lit("longer than it was before")).withColumn("edits", F.array())
    row = token_edits.count_edited(other, tree_col="tree").first()
    assert (row.n_chars_built, row.n_tokens) == (len(row.text), _count(row.text))
