"""Pack token pieces into fixed-length sequences by fitted length patterns.

Only the histogram of piece lengths decides how to pack, and it has at most as many
bins as a sequence has tokens, whatever the corpus size.  Patterns of one to
three lengths that fill a sequence exactly get repeat counts by non-negative least
squares; rounding leaves a residual that best-fit decreasing packs, also by
counts.  Every piece then finds its place from its rank among pieces of its length.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from progression.llm.blocks import map_arrow
from progression.llm.scratch import Scratch
from progression.llm.tokens import token_ids, vocabulary

#: Second lengths tried per first length when enumerating patterns of three.
TRIPLES = 12


def patterns(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Rows of three lengths (0: none) that fill ``capacity`` exactly, largest first."""
    there = np.zeros(capacity + 1, bool)
    there[lengths] = there[0] = True
    found = {(capacity, 0, 0)} if there[capacity] else set()
    for a in lengths[lengths < capacity].tolist():
        rest = capacity - a
        if rest <= a and there[rest]:
            found.add((a, rest, 0))
        low, high = (rest + 1) // 2, min(a, rest - 1)
        second = np.flatnonzero(there[low : high + 1]) + low if low <= high else []
        second = [b for b in second if there[rest - b]]
        for b in second[:: max(1, len(second) // TRIPLES)]:
            found.add((a, int(b), rest - int(b)))
    return np.array(sorted(found, reverse=True), np.int64).reshape(-1, 3)


def fit_repeats(rows: np.ndarray, counts: np.ndarray, steps: int = 400) -> np.ndarray:
    """Non-negative repeats x of the patterns that minimise |uses(x) - counts|^2.

    Accelerated projected gradient; a pattern touches three bins at most, so a step
    costs as much as there are patterns.
    """
    used = rows > 0
    flat, size = rows.ravel(), len(counts)
    uses = lambda x: np.bincount(flat, np.repeat(x, 3) * used.ravel(), size)
    # Row sums times column sums bound the largest curvature.
    rate = 1 / (3 * max(np.bincount(flat[used.ravel()], minlength=size).max(), 1))
    x = y = np.zeros(len(rows))
    t = 1.0
    for _ in range(steps):
        error = uses(y) - counts
        new = np.maximum(y - rate * (error[rows] * used).sum(1), 0)
        t, before = (1 + np.sqrt(1 + 4 * t * t)) / 2, t
        y, x = new + (before - 1) / t * (new - x), new
    return x


def plan(counts: np.ndarray) -> list[tuple[int, tuple[int, ...]]]:
    """How often to fill a sequence with which lengths; uses every counted piece once.

    ``counts[n]`` is the number of pieces of n tokens; the last index is the capacity.
    """
    capacity = len(counts) - 1
    left = counts.astype(np.int64).copy()
    out = []
    rows = patterns(np.flatnonzero(left[1:]) + 1, capacity)
    if len(rows):
        for row, x in zip(rows.tolist(), np.floor(fit_repeats(rows, left.astype(float)) + 1e-6).astype(np.int64).tolist()):
            parts = tuple(p for p in row if p)
            n = min([x, *(int(left[p]) // parts.count(p) for p in parts)])
            if n > 0:
                out.append((n, parts))
                for p in parts:
                    left[p] -= n
    # Best fit, longest first, over groups of equal open sequences by free space.
    spaces: list[int] = []
    groups: dict[int, list[tuple[int, tuple[int, ...]]]] = {}

    def put(free: int, n: int, parts: tuple[int, ...]) -> None:
        if free not in groups:
            groups[free] = []
            insort(spaces, free)
        groups[free].append((n, parts))

    for length in range(capacity, 0, -1):
        n = int(left[length])
        while n:
            at = bisect_left(spaces, length)
            if at == len(spaces):
                fit = capacity // length
                whole, some = divmod(n, fit)
                if whole:
                    put(capacity - fit * length, whole, (length,) * fit)
                if some:
                    put(capacity - some * length, 1, (length,) * some)
                break
            free = spaces[at]
            many, parts = groups[free].pop()
            if not groups[free]:
                del groups[free], spaces[at]
            fit = min(free // length, n)
            whole = min(n // fit, many)
            if many > whole:
                put(free, many - whole, parts)
            put(free - fit * length, whole, parts + (length,) * fit)
            n -= whole * fit
    return out + [g for free in spaces for g in groups[free]]


def places(groups: list[tuple[int, tuple[int, ...]]]) -> dict[str, np.ndarray]:
    """Runs of ranks per length, sorted by (length, first): first sequence and offset of each."""
    rows, used, sequence = [], {}, 0
    for n, parts in groups:
        offset = 0
        for length in parts:
            first = used.get(length, 0)
            rows.append((length, first, sequence, offset))
            used[length] = first + n
            offset += length
        sequence += n
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return {"length": table[:, 0], "first": table[:, 1], "sequence": table[:, 2], "offset": table[:, 3]}


def pack(pieces: DataFrame, capacity: int = 2048, length_col: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each goes, gapless from 0.

    Lengths are between 1 and ``capacity``.  The order of rows does not matter and
    equal rows are packed one by one.  Other columns, token ids for example, pass
    through; input columns named as the two results are replaced.
    """
    scratch = Scratch(pieces.sparkSession, "packing")
    pieces = pieces.drop("sequence_id", "offset")
    mine = T.StructType([T.StructField(n, T.LongType()) for n in ("_part", "_nth")])

    def number(batches):
        """Rows numbered per length within their partition."""
        from pyspark import TaskContext

        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            length = batch[length_col].to_numpy(zero_copy_only=False).astype(np.int64)
            order = np.argsort(length, kind="stable")
            runs = np.flatnonzero(np.r_[True, np.diff(length[order]) > 0]) if len(order) else order
            sizes = np.diff(np.r_[runs, len(order)])
            nth = np.empty(len(order), np.int64)
            nth[order] = np.arange(len(order)) - np.repeat(runs, sizes) + seen[length[order]]
            np.add.at(seen, length, 1)
            columns = [*batch.columns, pa.array(np.full(len(nth), part)), pa.array(nth)]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "_part", "_nth"])

    # Written once, so that a repeated task cannot number its rows anew.
    numbered = scratch.keep(map_arrow(pieces, number, T.StructType(pieces.schema.fields + mine.fields)))
    per_part = scratch.keep(numbered.groupBy(F.col(length_col).alias("_length"), "_part").agg(F.count("*").alias("n")))
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in per_part.groupBy("_length").agg(F.sum("n")).collect():  # at most ``capacity`` rows
        counts[length] = n
    where = places(plan(counts))

    earlier = Window.partitionBy("_length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = per_part.select("_length", F.col("_part").alias("_of"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"))
    ranked = numbered.join(before, (F.col(length_col) == F.col("_length")) & (F.col("_part") == F.col("_of")))
    ranked = ranked.select(*pieces.columns, (F.col("_before") + F.col("_nth")).alias("_nth"))

    def locate(batches):
        span = np.int64(1) << 44
        keys = where["length"] * span + where["first"]
        for batch in batches:
            length = batch[length_col].to_numpy(zero_copy_only=False).astype(np.int64)
            rank = batch["_nth"].to_numpy()
            at = np.searchsorted(keys, length * span + rank, side="right") - 1
            sequence = where["sequence"][at] + rank - where["first"][at]
            columns = [*batch.columns[:-1], pa.array(sequence), pa.array(where["offset"][at])]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    result = [T.StructField(n, T.LongType()) for n in ("sequence_id", "offset")]
    return map_arrow(ranked, locate, T.StructType(pieces.schema.fields + result))


def token_pieces(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 2048,
    end_id: int = 0,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Token ids of every text, ended by ``end_id`` and cut to ``capacity``.

    One row per piece: ``id_col``, ``piece`` (from 0), ``start`` (ids before it),
    ``length`` and ``ids`` (little-endian unsigned 32-bit).  Only documents longer
    than ``capacity`` are cut; their first piece may be shorter, all others are
    full.  A null or empty text is a piece of one token.
    """
    content = vocabulary(tokenizer_dir)

    def run(batches):
        for batch in batches:
            out: dict[str, list] = {"id": [], "piece": [], "start": [], "length": [], "ids": []}
            for doc, text in zip(batch["id"].to_pylist(), batch["text"].to_pylist()):
                ids = np.array([*token_ids(content, text or ""), end_id], "<u4")
                cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                    for name, value in zip(out, (doc, i, a, b - a, ids[a:b].tobytes())):
                        out[name].append(value)
            out["piece"] = pa.array(out["piece"], pa.int32())
            out["id"] = pa.array(out["id"], batch["id"].type)
            yield pa.RecordBatch.from_pydict(out)

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    return map_arrow(texts, run, f"id {kind}, piece int, start long, length long, ids binary").withColumnRenamed("id", id_col)
