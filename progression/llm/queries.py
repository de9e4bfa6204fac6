"""The operators applied to whole tables of a data folder, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from progression.llm import (
    class_model,
    embedding_dedup,
    language,
    licences,
    main_text,
    minhash_dedup,
    mixing,
    packing,
    quality_rules,
    token_edits,
    warc,
    whitening,
)
from progression.operators.stage import new_run_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles; one of each is kept."""
    return minhash_dedup.near_duplicates(table(spark, data_dir, "documents"), width=3, percent=85)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict per document."""
    return quality_rules.assess(table(spark, data_dir, "documents")).select("doc_id", "quality.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that each document gives to a mix with source weights 5, 2 and 1 in turn."""
    return mixing.mix(table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document piece in training sequences of 2048 tokens."""
    pieces = packing.token_pieces(table(spark, data_dir, "documents"))
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out of the training."""
    docs = table(spark, data_dir, "documents")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    model = language.train(docs.where(fold != 2), order=F.xxhash64("doc_id"))
    return language.identify(docs, model).select("doc_id", (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2).alias("held_out"), "lang_pred", "score")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more; one of each is kept."""
    return embedding_dedup.near_duplicate_vectors(table(spark, data_dir, "embeddings"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and describe the records read back from them."""
    warc.register(spark)
    folder = new_run_dir(spark, "warc")
    rows = warc.with_revisits(table(spark, data_dir, "pages"), "page_id", "url", "html")
    rows.write.format("warc").mode("append").save(folder)
    back = spark.read.format("warc").load(folder)
    number = lambda c: F.substring_index(c, ":", -1).cast("long")
    return back.select(
        number("record_id").alias("page_id"),
        F.coalesce(F.length("payload"), "payload_bytes").cast("long").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"),
        "record_type",
        number("refers_to").alias("refers_to"),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article text of every web page."""
    pages = table(spark, data_dir, "pages").select("page_id", "url", "html")
    return main_text.main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


#: Contact data in texts and the marks that replace it.
REDACTIONS = {
    r"[\w.+-]{1,64}@[\w-]{1,63}(?:\.[\w-]{1,63})+": "<email>",
    r"\b(?:\d{1,3}\.){3}\d{1,3}\b": "<ip>",
    r"(?<!\w)\+?\d[\d ()-]{7,17}\d\b": "<phone>",
}


def redacted_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document before and after its contact data is redacted."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return token_edits.count_edited(token_edits.with_replacements(docs, REDACTIONS)).drop("text", "tree")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence families that every document names."""
    return licences.scan(table(spark, data_dir, "documents"), licences.train(spark))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on up to 16 whitened principal components, one row per component.

    Entries become whole numbers (steps of 1/64, from one million on), so that sums and
    ``deviation``, the squared distance from the mean times n², are exact; one that
    does not fit a long is null.
    """
    rows = table(spark, data_dir, "embeddings").where(whitening.usable(F.col("embedding")) & (F.size("embedding") > 0))
    steps = F.transform("embedding", lambda c: F.floor(64 * c.cast("double")).cast("long") + 1_000_000)
    rows = rows.select("vec_id", steps.alias("x"))
    model = whitening.fit(rows, "x")
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    sums = F.array(*[F.lit(int(s)) for s in model.sums])
    off = F.transform("x", lambda x, i: F.try_subtract(F.try_multiply(x, F.lit(model.size)), F.get(sums, i).cast("long")))
    deviation = F.aggregate(off, F.lit(0).cast("long"), lambda a, d: F.try_add(a, F.try_multiply(d, d)))
    explained = F.array(*[F.lit(float(v / model.total)) for v in model.variances]).cast("array<double>")
    rows = whitening.whiten(rows.withColumn("deviation", deviation), model, "x")
    rows = rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.size).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document; a fifth of them is held out of the training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    docs = table(spark, data_dir, "documents")
    model = class_model.train(docs.where(~held_out))
    scored = class_model.score(docs, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score"
    )
