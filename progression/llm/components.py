"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from progression.llm.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Smallest reachable node per linked node: ``node``, ``component`` (longs).

    ``links`` has the columns ``a`` and ``b``; direction, repeats and self-links do
    not matter.  Nodes without a link to another node are absent from the result.

    Alternating large-star and small-star steps: each hangs a node's neighbours on
    its smallest one, so the links shrink to one star per component within about
    log(n) steps, whatever the shape.  Only minima are aggregated, so a node with
    very many neighbours is combined before the shuffle.
    """
    links = scratch.keep(
        links.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
        .where("hi > lo")
        .distinct()
    )
    before = None
    while True:
        both = links.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(
            links.select("lo", "hi")
        )
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo"))
        least = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(least, "hi").select(F.explode(F.array("hi", "lo")).alias("hi"), F.col("m").alias("lo"))
        links = scratch.keep(small.where("hi > lo").distinct())
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if state == before:
            return links.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
                links.select("lo", "lo").distinct()
            )
        before = state
