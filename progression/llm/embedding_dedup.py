"""Near-duplicate vectors by cosine, found on a refined neighbour graph (NN-descent).

Equal vectors count as one until the end, however many there are.

1. Random hyperplanes through the mean put vectors into small blocks several times
   over, the more often the larger the table; the nearest others in those blocks
   start each vector's neighbour list.  Where a block had to be split, its members
   outside the block's main group then meet all its others.
2. Refinement: a vector's neighbours, and those it is a neighbour of, are compared
   with each other, for a neighbour's neighbour is likely to be one's own.  Lists
   keep the nearest.
3. Every block also emits the links at or above the threshold that hold its groups
   together, so a full list cannot cut a large group apart.
4. An audit compares samples of vectors with all others.  A link that the groups miss
   is added, and new planes and another refinement follow.  The search ends when
   samples with enough linked vectors show no miss, or every vector was sampled.
5. Lists full of links are enlarged to all members of their group, compared in
   blocks of bounded size in double precision, which also counts everyone's links.
"""

from __future__ import annotations

import warnings

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from progression.llm.blocks import bounded_blocks, map_arrow, map_blocks
from progression.llm.components import connected_components
from progression.llm.scratch import Scratch

#: Least and most times that vectors are dealt into starting blocks at once, and the size aimed at.
TABLES, MOST_TABLES, LEAF = 12, 128, 256
#: Chance that two vectors at the threshold share a starting block.
MEET = 0.98
#: Most vectors compared with each other at once.
BLOCK = 1024
NEIGHBOURS = 8
#: Vectors in one audit sample, and samples in a row that may lack linked vectors.
AUDIT, SAMPLES = 8192, 8
#: With no miss among so many linked vectors, 99 % of all are complete at 95 % confidence.
ENOUGH = 300

_LISTS = "id long, near array<struct<sim: float, id: long>>, link long"


def _unit(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.stack([np.frombuffer(v, np.float64) for v in column.to_pylist()])


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Unit vectors as bytes; rows that can link with nothing are left out."""

    def run(batches):
        for batch in batches:
            ids, out = [], []
            for i, v in zip(batch["id"].to_pylist(), batch["v"].to_pylist()):
                x = np.array(v, float) if v else np.zeros(1)  # nulls become nan
                top = np.abs(x).max()
                if np.isfinite(top) and top > 0:
                    x = x / top  # keeps very large and very small ones in range
                    ids.append(i)
                    out.append((x / np.sqrt(x @ x)).tobytes())
            yield pa.RecordBatch.from_pydict({"id": pa.array(ids, pa.int64()), "vector": pa.array(out, pa.binary())})

    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    return map_arrow(rows, run, "id long, vector binary")


def _group_least(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Smallest id reachable over ``linked`` (a symmetric matrix with a true diagonal)."""
    label = ids
    while True:
        new = np.where(linked, label, np.iinfo(np.int64).max).min(1)
        if (new == label).all():
            return label
        label = new


def _compare(blocks: DataFrame, k: int, threshold: float) -> DataFrame:
    """Per block and member: its nearest others in the block, and a link that joins its group."""

    def nearest(table: pa.Table, bounds: np.ndarray) -> dict:
        ids, x = table["id"].to_numpy(), table["vector"].to_pylist()
        out: dict[str, list] = {"id": [], "near": [], "link": []}
        for lo, hi in zip(bounds[:-1], bounds[1:]):
            own, first = np.unique(ids[lo:hi], return_index=True)
            if len(own) < 2:
                continue
            v = np.frombuffer(b"".join([x[lo + i] for i in first]), np.float64).reshape(len(own), -1)
            sim = v @ v.T
            linked = sim >= threshold
            np.fill_diagonal(linked, True)
            link = _group_least(linked, own) if linked.sum() > len(own) else own
            np.fill_diagonal(sim, -2)
            most = min(k, len(own) - 1)
            at = np.argpartition(-sim, most - 1, axis=1)[:, :most]
            value = np.take_along_axis(sim, at, 1).round(5)
            out["id"] += own.tolist()
            out["link"] += link.tolist()
            out["near"] += [[{"sim": s, "id": i} for s, i in zip(*r)] for r in zip(value.tolist(), own[at].tolist())]
        near = pa.list_(pa.struct([("sim", pa.float32()), ("id", pa.int64())]))
        return {"id": pa.array(out["id"], pa.int64()), "near": pa.array(out["near"], near), "link": pa.array(out["link"], pa.int64())}

    return map_blocks(blocks.select("block", "id", "vector"), "block", nearest, _LISTS)


def _mean(data: DataFrame, size: int) -> np.ndarray:
    def run(batches):
        total = sum(_unit(batch["vector"]).sum(0) for batch in batches if batch.num_rows)
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"total": pa.array([total.tolist()], pa.list_(pa.float64()))})

    return np.sum([r["total"] for r in map_arrow(data, run, "total array<double>").collect()], axis=0) / size


def tables_needed(bits: int, threshold: float, mean: np.ndarray) -> int:
    """Tables in which two vectors at the threshold share a code at least once, with chance ``MEET``.

    Seen from the mean, their angle is wider than from zero.
    """
    off = min(float(mean @ mean), 0.999)
    angle = np.arccos(np.clip((threshold - off) / (1 - off), -1, 1))
    together = min((1 - angle / np.pi) ** bits, MEET)
    return int(np.clip(np.ceil(np.log(1 - MEET) / np.log1p(-together)), TABLES, MOST_TABLES))


def _codes(data: DataFrame, bits: int, tables: int, mean: np.ndarray, seed: int) -> DataFrame:
    """For each table, the side of each of ``bits`` random planes through ``mean`` on which a vector lies."""
    planes = np.random.default_rng(seed).standard_normal((len(mean), tables * max(bits, 1)))
    if not bits:
        planes[:] = 0

    def run(batches):
        for whole in batches:
            for lo in range(0, whole.num_rows, 1024):
                batch = whole.slice(lo, 1024)
                side = ((_unit(batch["vector"]) - mean) @ planes > 0).reshape(batch.num_rows, tables, -1)
                code = (side * (1 << np.arange(side.shape[2]))).sum(2) * tables + np.arange(tables)
                yield pa.RecordBatch.from_pydict({"id": batch["id"], "vector": batch["vector"], "codes": pa.array(code.tolist(), pa.list_(pa.int64()))})

    coded = map_arrow(data, run, "id long, vector binary, codes array<long>")
    return coded.select("id", "vector", F.explode("codes").alias("code"))


def _crossing(codes: DataFrame, groups: DataFrame) -> DataFrame:
    """Blocks (id, block) in which the parts of codes with over ``BLOCK`` vectors meet.

    Only members outside a code's largest group need to meet all others, so a
    great many copies of one vector cost one pass.
    """
    large = codes.groupBy("code").agg(F.count("*").alias("all")).where(F.col("all") > BLOCK)
    rows = codes.select("id", "code").join(large, "code").join(groups, F.col("id") == F.col("node"), "left")
    rows = rows.select("id", "code", "all", F.coalesce("component", "id").alias("component"))
    sizes = rows.groupBy("code", "component").agg(F.count("*").alias("n"))
    main = sizes.groupBy("code").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.max("n").alias("most"))
    rows = rows.join(main, "code").where("all > most").withColumns(
        {"wide": F.ceil(2 * F.col("all") / BLOCK).cast("int"), "high": F.ceil(2 * (F.col("all") - F.col("most")) / BLOCK).cast("int")}
    )
    place = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    everyone = rows.select("id", "code", place("wide").alias("i"), F.explode(F.sequence(F.lit(0), F.col("high") - 1)).alias("j"))
    outside = rows.where("component != main").select(
        "id", "code", F.explode(F.sequence(F.lit(0), F.col("wide") - 1)).alias("i"), place("high").alias("j")
    )
    return everyone.union(outside).select("id", F.xxhash64("code", "i", "j").alias("block"))


def _audit(rows: DataFrame, sample: DataFrame, threshold: float) -> DataFrame:
    """Links (a, b, missed) of the sampled vectors b to all others.

    ``rows`` and ``sample`` have the columns id, vector and group.  For each sampled
    vector and task there is one link inside its group, if any, and one to every
    foreign group and batch, which is enough to mend the graph.
    """
    taken = sample.collect()
    ids, group = np.array([r["id"] for r in taken], np.int64), np.array([r["group"] for r in taken], np.int64)
    queries = np.stack([np.frombuffer(r["vector"], np.float64) for r in taken]) if taken else None

    def run(batches):
        inside = np.zeros(len(ids), bool)
        for whole in batches:
            for lo in range(0, whole.num_rows if len(ids) else 0, 512):
                batch = whole.slice(lo, 512)
                other, home = batch["id"].to_numpy(), batch["group"].to_numpy()
                near = _unit(batch["vector"]) @ queries.T >= threshold
                foreign = home[:, None] != group
                inside |= (near & ~foreign & (other[:, None] != ids)).any(0)
                row, q = np.nonzero(near & foreign)
                if len(row):
                    _, one = np.unique(np.stack([home[row], q]), axis=1, return_index=True)
                    yield pa.RecordBatch.from_pydict({"a": other[row[one]], "b": ids[q[one]], "missed": np.ones(len(one), bool)})
        yield pa.RecordBatch.from_pydict({"a": ids[inside], "b": ids[inside], "missed": np.zeros(inside.sum(), bool)})

    return map_arrow(rows, run, "a long, b long, missed boolean")


def _count_links(data: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """Exact number of links of every grouped vector, its own copies included: all of a group's blocks meet in pairs."""
    wide = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("wide"))
    rows = groups.join(wide, "component").withColumn("part", F.pmod(F.xxhash64("node"), F.col("wide")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("wide") - 1)))
    block = F.xxhash64("component", F.least("part", "other"), F.greatest("part", "other"))
    rows = rows.select(F.col("node").alias("id"), "part", (F.col("part") == F.col("other")).alias("own"), block.alias("block")).join(data, "id")

    def count(table: pa.Table, bounds: np.ndarray) -> dict:
        ids, part, own, x = table["id"].to_numpy(), table["part"].to_numpy(), table["own"].to_pylist(), _unit(table["vector"])
        copies = table["copies"].to_numpy()
        n = np.zeros(len(ids), np.int64)
        for lo, hi in zip(bounds[:-1], bounds[1:]):
            if own[lo]:
                linked = x[lo:hi] @ x[lo:hi].T >= threshold
                np.fill_diagonal(linked, True)
                n[lo:hi] = linked @ copies[lo:hi] - 1
            else:
                one = lo + np.flatnonzero(part[lo:hi] == part[lo])
                two = lo + np.flatnonzero(part[lo:hi] != part[lo])
                linked = x[one] @ x[two].T >= threshold
                n[one], n[two] = linked @ copies[two], copies[one] @ linked
        return {"id": ids, "n": n}

    return map_blocks(rows, "block", count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n_links"))


def _linked_groups(data: DataFrame, size: int, threshold: float, seed: int, scratch: Scratch) -> DataFrame:
    """Component of every linked vector: ``node``, ``component``."""
    mean = _mean(data, size)
    bits = max(0, int(np.ceil(np.log2(size / LEAF))))
    tables = tables_needed(bits, threshold, mean)
    samples = int(np.ceil(size / AUDIT))
    known = links = None
    turn = sampled = 0
    while True:
        codes = _codes(data, bits, tables, mean, seed + turn)
        found = scratch.keep(_compare(bounded_blocks(codes, "code", "id", BLOCK), NEIGHBOURS, threshold))
        new = found.where("id != link").select(F.col("id").alias("a"), F.col("link").alias("b"))
        links = new if links is None else links.union(new)
        crossing = scratch.keep(_crossing(codes, connected_components(links, scratch)))
        if not crossing.isEmpty():
            met = scratch.keep(_compare(crossing.join(data, "id"), NEIGHBOURS, threshold))
            links = links.union(met.where("id != link").select("id", "link"))
            found = found.union(met)
        found = found if known is None else found.union(known)
        near = scratch.keep(
            found.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))
            .select("id", F.slice(F.sort_array("near", asc=False), 1, NEIGHBOURS).alias("near"))
        )
        pairs = near.select(F.col("id").alias("centre"), F.explode("near.id").alias("id"))
        pairs = pairs.union(pairs.select("id", "centre")).union(near.select("id", "id")).distinct()
        around = bounded_blocks(pairs, "centre", "id", BLOCK).select("id", "block").join(data, "id")
        better = scratch.keep(_compare(around, NEIGHBOURS, threshold))
        known = near.select("id", "near", F.col("id").alias("link")).union(better)
        links = links.union(better.where("id != link").select("id", "link"))
        groups = connected_components(links, scratch)

        rows = data.join(groups, data.id == groups.node, "left")
        rows = scratch.keep(rows.select("id", "vector", F.coalesce("component", "id").alias("group")))
        linked = clean = 0
        while True:
            sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(samples)) == sampled)
            seen = scratch.keep(_audit(rows, sample, threshold))
            sampled += 1
            missed = seen.where("missed").select("a", "b")
            if not missed.isEmpty():
                links = links.union(missed)
                break
            linked, clean = linked + seen.select("b").distinct().count(), clean + 1
            if linked >= ENOUGH or sampled == samples:
                return groups
            if clean == SAMPLES:
                warnings.warn(f"only {linked} of about {clean * AUDIT} sampled vectors have links: none is missed, but that is too few to confirm 99 %")
                return groups
        if sampled == samples:
            return connected_components(links, scratch)
        turn += 1


def near_duplicate_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = 0.9, seed: int = 11
) -> DataFrame:
    """Groups of vectors linked by a cosine of ``threshold`` or more.

    One row per input row: ``id_col``, ``n_links`` (others linked directly),
    ``component_id`` (smallest id reachable over links) and ``kept`` (true for that
    smallest one).  Vectors that are null, empty, zero or hold a null or non-finite
    value link with nothing and are kept.  Ids are unique non-null longs; all
    usable vectors have the same length.  Other columns are ignored.
    """
    scratch = Scratch(vectors.sparkSession, "near-vectors")
    rows = scratch.keep(_usable(vectors, id_col, vector_col).withColumn("key", F.md5("vector")))
    data = scratch.keep(
        rows.groupBy("key").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.min("vector").alias("vector"))
    )
    size = data.count()
    groups = vectors.sparkSession.createDataFrame([], "node long, component long")
    counts = vectors.sparkSession.createDataFrame([], "id long, n_links long")
    if size:
        groups = _linked_groups(data, size, threshold, seed, scratch)
        counts = _count_links(data, groups, threshold)

    classes = data.join(groups, data.id == groups.node, "left").join(counts, "id", "left").select(
        "key", F.coalesce("component", "id").alias("component"), F.coalesce("n_links", F.col("copies") - 1).alias("n_links")
    )
    found = rows.select("id", "key").join(classes, "key").drop("key")
    ids = vectors.select(F.col(id_col).cast("long").alias("id"))
    least = F.coalesce("component", "id")
    return (
        ids.join(found, "id", "left")
        .select(
            F.col("id").alias(id_col),
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            least.alias("component_id"),
            (least == F.col("id")).alias("kept"),
        )
    )
