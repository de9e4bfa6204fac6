"""Near-duplicate texts by compressed min-hash registers, confirmed on full shingle sets.

1. One pass over the texts gives each its distinct word shingles, an order-free
   128-bit key of that set and a sketch.  The sketch deals shingles over 128
   buckets and keeps, per bucket, the smallest hash as leading-zero count plus ten
   mantissa bits: 16 bits instead of 64.
2. Texts with equal sets fold into one class, so thousands of copies cost one row.
3. Runs of six registers are band keys.  A short text leaves most buckets empty; each
   takes over the register of another, so a key always rests on six registers and one
   phrase in common is not enough to share it.  Classes that share a band key are
   compared in blocks of bounded size: a Jaccard estimate from the sketches,
   corrected for chance register collisions, picks the pairs that the full sets
   then confirm or reject.
4. Only links that join two groups are emitted, never all pairs of a group.  Later
   bands skip keys whose members are already one group.  Where a key had to be
   split over blocks, its members outside the key's main group then meet all its
   others, so that splitting loses no link.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from progression.llm.blocks import map_arrow, map_blocks
from progression.llm.components import connected_components
from progression.llm.scratch import Scratch
from progression.llm.shingles import mix, shingle_set

REGISTERS = 128
MANTISSA_BITS = 10
BAND_ROWS = 6
BANDS = REGISTERS // BAND_ROWS
#: Bands handled together; most groups are complete after the first of these rounds.
ROUNDS = ((0, 2), (2, 7), (7, BANDS))
#: Most classes of one band key, and bytes of their sets, that are compared in one block.
BLOCK, BLOCK_BYTES = 1024, 4 << 20


def sketch(shingles: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of a set of 64-bit hashes; 0 marks an empty bucket."""
    out = np.zeros(REGISTERS, np.uint16)
    if len(shingles):
        h = mix(shingles)
        least = np.full(REGISTERS, 2.0)
        # The high bits are a fraction in (0, 1]; frexp splits it into zeros and mantissa.
        np.minimum.at(least, (h % np.uint64(REGISTERS)).astype(np.int64), ((h >> np.uint64(11)) + np.uint64(1)) / 2.0**53)
        mantissa, exponent = np.frexp(least)
        low = ((mantissa - 0.5) * 2 ** (MANTISSA_BITS + 1)).astype(np.int64)
        zeros = np.clip(1 - exponent, 0, 62)
        out = np.where(least > 1, 0, (zeros + 1) << MANTISSA_BITS | low).astype(np.uint16)
    return out


#: For every bucket, all buckets in an order of its own.
_ORDERS = np.argsort(mix(np.arange(REGISTERS**2, dtype=np.uint64)).reshape(REGISTERS, -1), axis=1)


def without_gaps(registers: np.ndarray) -> np.ndarray:
    """A sketch whose empty buckets hold the register of the first filled one in their own order.

    Two sketches still agree in a bucket about as often as their sets are similar.
    """
    filled = registers > 0
    if filled.all() or not filled.any():
        return registers
    first = _ORDERS[np.arange(REGISTERS), np.argmax(filled[_ORDERS], axis=1)]
    return np.where(filled, registers, registers[first])


def estimates(one: np.ndarray, others: np.ndarray, size: int, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated Jaccard similarity of one sketch to others, and the number of registers used.

    Two different minima fall into the same register value with a small chance
    that depends on both set sizes; it is taken out of the share of equal registers.
    """
    used = ((one > 0) | (others > 0)).sum(1)
    equal = ((one == others) & (one > 0)).sum(1)
    chance = 0.72 * 2.0**-MANTISSA_BITS * size * sizes / np.maximum(size + sizes, 1.0) ** 2
    return (equal / np.maximum(used, 1) - chance) / (1 - chance), used


def joined_by_links(sets: list[np.ndarray], sketches: np.ndarray, group: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between members of different groups, as many as it takes to join them.

    ``group`` labels members already known to be connected.  A pair is compared on
    its full sets unless its estimate lies five standard errors below the
    threshold or both are connected by then.
    """
    links, group = [], group.copy()
    sizes = np.array([len(s) for s in sets], float)
    t = percent / 100
    for i in range(len(sets) - 1):
        rest = np.flatnonzero(group[i + 1 :] != group[i]) + i + 1
        rest = rest[np.minimum(sizes[rest], sizes[i]) >= t * np.maximum(sizes[rest], sizes[i]) - 1e-9]
        if not len(rest):
            continue
        value, used = estimates(sketches[i], sketches[rest], sizes[i], sizes[rest])
        likely = value >= t - 5 * np.sqrt(t * (1 - t) / np.maximum(used, 1))
        for j in rest[likely][np.argsort(-value[likely], kind="stable")]:
            if group[j] != group[i]:
                common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * common >= percent * (len(sets[i]) + len(sets[j]) - common):
                    links.append((i, int(j)))
                    group[group == group[j]] = group[i]
    return links


def _binary_rows(column: pa.Array, dtype) -> list[np.ndarray]:
    """Rows as arrays that share the column's memory."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    _, ends, data = column.buffers()
    at = np.frombuffer(ends, np.int32)[column.offset : column.offset + len(column) + 1].tolist()
    return [np.frombuffer(data, dtype, (hi - lo) // np.dtype(dtype).itemsize, lo) if hi > lo else np.zeros(0, dtype) for lo, hi in zip(at[:-1], at[1:])]


def _signatures(texts: DataFrame, width: int) -> DataFrame:
    """Per text: id, n_shingles, two set keys, sketch, and the registers of its band keys."""

    def run(batches):
        for batch in batches:
            out: dict[str, list] = {"id": batch["id"].to_pylist(), "n_shingles": [], "k1": [], "k2": [], "sketch": [], "bands": []}
            for text in batch["text"].to_pylist():
                s = shingle_set(text, width)
                out["n_shingles"].append(len(s))
                out["k1"].append(int(mix(s).sum(dtype=np.uint64).view(np.int64)))
                out["k2"].append(int(mix(s ^ np.uint64(0xA5A5A5A5)).sum(dtype=np.uint64).view(np.int64)))
                registers = sketch(s)
                out["sketch"].append(registers.tobytes())
                out["bands"].append(without_gaps(registers).tobytes())
            yield pa.RecordBatch.from_pydict(out)

    return map_arrow(texts, run, "id long, n_shingles long, k1 long, k2 long, sketch binary, bands binary")


def _sets(texts: DataFrame, width: int) -> DataFrame:
    def run(batches):
        for batch in batches:
            sets = [shingle_set(t, width).tobytes() for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_pydict({"id": batch["id"], "shingles": pa.array(sets, pa.binary())})

    return map_arrow(texts, run, "id long, shingles binary")


def _confirmed(blocks: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) found in blocks of (block, id, component, sketch, shingles)."""

    def links(table: pa.Table, bounds: np.ndarray) -> dict:
        ids, groups = table["id"].to_numpy(), table["component"].to_numpy()
        a: list[int] = []
        b: list[int] = []
        for lo, hi in zip(bounds[:-1], bounds[1:]):
            keep = lo + np.unique(ids[lo:hi], return_index=True)[1]  # a member can arrive twice
            if len(np.unique(groups[keep])) < 2:
                continue
            part = table.take(pa.array(keep))
            found = joined_by_links(
                _binary_rows(part["shingles"], np.uint64),
                np.stack(_binary_rows(part["sketch"], np.uint16)),
                groups[keep],
                percent,
            )
            a += [int(ids[keep[i]]) for i, _ in found]
            b += [int(ids[keep[j]]) for _, j in found]
        return {"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())}

    return map_blocks(blocks, "block", links, "a long, b long")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """Groups of texts whose word-shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per row of ``docs``: ``id_col``, ``n_shingles`` (size of the
    text's set), ``component_id`` (smallest id reachable over links) and ``kept``
    (true for that smallest one).  A null, empty or blank text has no shingles,
    links with nothing and is kept.  Ids are unique non-null longs; further
    columns are ignored, whatever their names.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    signed = scratch.keep(_signatures(texts, width))

    key = ["n_shingles", "k1", "k2"]
    classes = scratch.keep(
        signed.where("n_shingles > 0")
        .groupBy(key)
        .agg(F.min("id").alias("rep"), F.min("sketch").alias("sketch"), F.min("bands").alias("bands"))
    )
    step = 2 * BAND_ROWS
    bands = classes.select(
        "rep",
        F.greatest(F.lit(1.0 / BLOCK), F.col("n_shingles") * (8.0 / BLOCK_BYTES)).alias("fill"),
        F.explode(
            F.array(*[
                F.struct(
                    F.lit(i).alias("band"),
                    F.substring("bands", i * step + 1, step).alias("registers"),
                )
                for i in range(BANDS)
            ])
        ).alias("b"),
    )
    # ``fill`` is the share of a block that a class takes, ``blocks`` what all of a key need.
    bands = bands.select("rep", "fill", "b.band", F.xxhash64("b.band", "b.registers").alias("key"))
    shared = bands.groupBy("key").agg(F.count("*").alias("members"), F.ceil(F.sum("fill")).alias("blocks")).where("members > 1")
    shared = scratch.keep(bands.join(shared, "key"))

    members = shared.select(F.col("rep").alias("id")).distinct()
    sets = _sets(texts.join(members, "id", "left_semi"), width)
    sets = scratch.keep(sets.join(classes.select(F.col("rep").alias("id"), "sketch"), "id"))

    links = scratch.keep(docs.sparkSession.createDataFrame([], "a long, b long"))
    groups = docs.sparkSession.createDataFrame([], "node long, component long")

    def open_keys(rows: DataFrame) -> DataFrame:
        """Rows of keys whose members are not yet all connected, with their components."""
        rows = rows.join(groups, rows.rep == groups.node, "left").select(
            "key", "fill", "blocks", F.col("rep").alias("id"), F.coalesce("component", "rep").alias("component")
        )
        split = rows.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
        return rows.join(split.select("key"), "key", "left_semi")

    def meet(blocks: DataFrame) -> tuple[DataFrame, DataFrame]:
        found = scratch.keep(links.union(_confirmed(blocks.join(sets, "id"), percent)))
        return found, connected_components(found, scratch)

    for first, last in ROUNDS:
        rows = open_keys(shared.where(F.col("band").between(first, last - 1)))
        part = F.pmod(F.xxhash64("id", "key"), F.col("blocks"))
        links, groups = meet(rows.select("id", "component", F.xxhash64("key", part).alias("block")))

    rows = open_keys(shared.where("blocks > 1"))
    sizes = rows.groupBy("key", "component").agg(F.sum("fill").alias("n"))
    main = sizes.groupBy("key").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.sum("n").alias("all"), F.max("n").alias("most"))
    rows = rows.join(main, "key").withColumns(
        {"wide": F.ceil("all").cast("int"), "high": F.greatest(F.ceil(F.col("all") - F.col("most")), F.lit(1)).cast("int")}
    )
    place = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    everyone = rows.select(
        "id", "component", "key", place("wide").alias("i"), F.explode(F.sequence(F.lit(0), F.col("high") - 1)).alias("j")
    )
    outside = rows.where("component != main").select(
        "id", "component", "key", F.explode(F.sequence(F.lit(0), F.col("wide") - 1)).alias("i"), place("high").alias("j")
    )
    crossing = scratch.keep(everyone.union(outside).select("id", "component", F.xxhash64("key", "i", "j").alias("block")))
    if not crossing.isEmpty():
        links, groups = meet(crossing)

    labels = classes.join(groups, classes.rep == groups.node, "left").select(
        *key, F.coalesce("component", "rep").alias("component_id")
    )
    return (
        signed.select("id", *key)
        .join(labels, key, "left")
        .select(
            F.col("id").alias(id_col),
            "n_shingles",
            F.coalesce("component_id", "id").alias("component_id"),
            (F.coalesce("component_id", "id") == F.col("id")).alias("kept"),
        )
    )
