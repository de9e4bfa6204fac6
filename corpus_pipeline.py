"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept.  ``run`` writes every
stage as Parquet and reads it back, so a lost executor never repeats an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from progression.llm import language, minhash_dedup, mixing, packing, quality_rules
from progression.llm.scratch import Scratch


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that break no quality rule."""
    return quality_rules.assess(docs, result="_quality").where("_quality.kept").drop("_quality")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents written in a language of the corpus."""
    model = language.train(docs, order=F.xxhash64("doc_id"), familiarity=True)
    rejected = language.identify(docs, model).where(F.col("lang_pred") == language.UNKNOWN)
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    repeats = minhash_dedup.near_duplicates(docs).where(~F.col("kept"))
    return docs.join(repeats.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the source mix takes them."""
    taken = mixing.mix(docs).where("copies > 0").select("doc_id", F.col("copies").cast("int").alias("_copies"))
    repeated = docs.join(taken, "doc_id").withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies")))
    return repeated.select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all document pieces with their places in sequences of 2048 tokens."""
    return packing.pack(packing.token_pieces(docs))


STAGES = [
    ("quality rules", good_quality),
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents`` table."""
    scratch = Scratch(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, sf_dir))
    return docs
