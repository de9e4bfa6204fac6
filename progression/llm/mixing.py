"""Mix sources to target weights by weighted sampling with exponential keys.

Every document draws the key -ln(u) / quality, with u a hash of its id: sorted by
it, documents come in the order of weighted sampling without replacement.  A
source whose target exceeds its size is first taken whole as often as it fits;
the rest of the target takes the documents with the smallest keys.

Sources can be of any size: sizes are summed per source and key bin before the
shuffle, and only the one bin in which a source's budget ends is sorted row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from progression.llm.scratch import Scratch

#: Key bins per source; only one of them is sorted by rows.
BINS = 65536


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def quality_weight(text: Column) -> Column:
    """Sampling weight in (0, 1]: falls with the share of markup-like symbols in the text."""
    symbols = F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>{}\\]+", ""))
    return 1 / (1 + 20 * F.coalesce(F.try_divide(symbols, F.length(text)), F.lit(0.0)))


def targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Word targets per source from rows (source, source_size).

    Sources, in code-point order with null last, take ``weights`` in turn and share
    ``share`` of all words.  A target stops at ``most`` times its source's size and
    the excess goes to the others by weight.  Sorted by size per weight, the capped
    sources come first, so running sums find all caps without iterating.
    """
    name = F.col("source").cast("binary")
    order = Window.orderBy(F.col("source").isNull(), name)
    by_need = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").isNull(), name)
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    after = by_need.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    out = sizes.withColumn(
        "weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (F.row_number().over(order) - 1) % len(weights) + 1)
    )
    budget = share * F.sum("source_size").over(everything)
    out = out.withColumn(
        "level", (budget - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))) / F.sum("weight").over(after)
    ).withColumn("full", most * F.col("source_size") <= F.col("level") * F.col("weight"))
    # The level of the first source that is not capped holds for all after it.
    level = F.min_by(F.when(~F.col("full"), F.col("level")), F.when(~F.col("full"), F.col("source_size") / F.col("weight")))
    return out.withColumn("level", level.over(everything)).select(
        "source",
        "source_size",
        F.when(F.col("full"), most * F.col("source_size")).otherwise(F.col("level") * F.col("weight")).cast("double").alias("target"),
    )


def mix(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.0,
    most: float = 3.0,
    seed: int = 17,
) -> DataFrame:
    """How often the mix takes each document: one row per row of ``docs``.

    Columns: ``id_col``, ``size`` (words), ``source_size``, ``target`` (both of the
    document's source, in words), ``copies`` and ``taken`` (words, repeats counted).
    A null source is a source of its own; documents without words are never
    taken.  Equal keys are ordered by id, so reruns agree.
    """
    scratch = Scratch(docs.sparkSession, "mix")
    text = F.col(text_col)
    u = (F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.lit(seed)), 11) + 0.5) / 2.0**53
    sized = scratch.keep(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).alias("source"),
            word_count(text).alias("size"),
            (-F.log(u) / quality_weight(text)).alias("draw"),
        ).withColumn("bin", F.floor((1 - F.exp(-F.coalesce("draw", F.lit(0.0)))) * BINS))
    )
    bins = scratch.keep(sized.groupBy("source", "bin").agg(F.sum("size").alias("words")))
    goal = targets(bins.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most)
    goal = scratch.keep(
        goal.withColumn("epochs", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
        .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
        # The cap is whole epochs; rounding must not start another one.
        .withColumn("rest", F.when(F.col("epochs") >= most, 0.0).otherwise(F.col("rest")))
    )

    running = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = bins.withColumn("before", F.coalesce(F.sum("words").over(running), F.lit(0)))
    last = (
        bins.join(goal, bins.source.eqNullSafe(goal.source))
        .where("before < rest")
        .groupBy(bins.source)
        .agg(F.max("bin").alias("last_bin"), F.max("before").alias("before"))
    )
    goal = scratch.keep(
        goal.join(last, goal.source.eqNullSafe(last.source), "left").select(
            goal.source.alias("of"), "source_size", "target", "epochs", "rest", "before", F.coalesce("last_bin", F.lit(-1)).alias("last_bin")
        )
    )

    sized = sized.join(goal, sized.source.eqNullSafe(goal.of))
    within = Window.partitionBy("source").orderBy("draw", "id").rowsBetween(Window.unboundedPreceding, -1)
    edge = sized.where("bin = last_bin").withColumn("sum", F.col("before") + F.coalesce(F.sum("size").over(within), F.lit(0)))
    # The document at the border is taken if that brings the sum nearer to the target.
    edge = edge.withColumn("more", (F.col("sum") + F.col("size") / 2 <= F.col("rest")).cast("long")).drop("sum")
    rest = sized.where("bin != last_bin").withColumn("more", (F.col("bin") < F.col("last_bin")).cast("long"))
    copies = F.when(F.col("size") > 0, F.col("epochs") + F.col("more")).otherwise(0).cast("long")
    return edge.unionByName(rest).select(
        F.col("id").alias(id_col), "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")
    )
