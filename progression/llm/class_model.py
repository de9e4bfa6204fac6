"""Language-model scores from word classes (Brown clustering).

A text's probability is that of each token's class after the one before, times that
of the word within its class.  Classes come from exchange clustering: a word moves to
the class that makes its neighbours likeliest.

Words that make up at least one in :data:`SHARE` tokens are at most that many, so every
task can hold them.  They are clustered together, pass by pass, and only they tell
one history from another.  All other words, which no key of a join can then be flooded
with, are placed once among the finished classes by all their neighbours.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from progression.llm.blocks import map_arrow, sum_matrices
from progression.llm.scratch import Scratch

#: A word is frequent if it makes up at least one in so many tokens.
SHARE = 100_000
CLASSES = 128
#: Exchange passes at most; half the words may move in each.
PASSES = 6
#: Token that ends every text; words are never empty.
END = b""
#: Most distinct words that a task counts, and tokens that it holds, at once.
HELD, TOKENS = 200_000, 1 << 19


def tokens(text: bytes | None) -> list[bytes]:
    """Runs without ASCII white space, A-Z as a-z, and the end."""
    return [*(text or b"").lower().split(), END]


def _streams(batches: Iterator[pa.RecordBatch]) -> Iterator[list[bytes]]:
    """Tokens of many whole texts in a row; the end of one stands before the next."""
    held: list[bytes] = []
    for batch in batches:
        for text in batch["text"]:
            held += tokens(text.as_py())
            if len(held) > TOKENS:
                yield held
                held = []
    if held:
        yield held


def count_tokens(texts: DataFrame) -> DataFrame:
    """``word`` (UTF-8 bytes) and ``n`` for all tokens of the column ``text`` (bytes)."""

    def run(batches):
        counts: Counter[bytes] = Counter()

        def flush():
            out = pa.RecordBatch.from_pydict({"word": pa.array(counts.keys(), pa.binary()), "n": pa.array(counts.values(), pa.int64())})
            counts.clear()
            return out

        for batch in batches:
            for text in batch["text"]:
                counts.update(tokens(text.as_py()))
                if len(counts) > HELD:
                    yield flush()
        yield flush()

    return map_arrow(texts, run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _by_class(column: pa.Array, classes: np.ndarray, width: int) -> np.ndarray:
    """Neighbour counts of each row's word, summed by the neighbours' class."""
    rows = np.repeat(np.arange(len(column)), column.value_lengths().to_numpy(zero_copy_only=False))
    flat = column.flatten()
    at = rows * width + classes[flat.field("other").to_numpy()]
    return np.bincount(at, flat.field("n").to_numpy(), len(column) * width).reshape(-1, width)


def best_classes(left: np.ndarray, right: np.ndarray, follows: np.ndarray, now: np.ndarray) -> np.ndarray:
    """Class from 1 on that makes the words' neighbours likeliest.

    ``follows[a, b]`` counts tokens of class b after class a.  ``now`` is each word's
    class, whose counts hold the word itself; it is taken out.  0: none yet.
    """
    smooth = follows + 0.5
    after, before = np.log(smooth.sum(1)), np.log(smooth.sum(0))
    n_left, n_right = left.sum(1), right.sum(1)
    log = np.log(smooth)
    score = left @ log + right @ log.T - n_left[:, None] * before - n_right[:, None] * after
    own = np.flatnonzero(now > 0)
    at = now[own]
    into = np.maximum(smooth[:, at].T - left[own], 0.5)
    out = np.maximum(smooth[at] - right[own], 0.5)
    score[own, at] = (
        (left[own] * np.log(into)).sum(1) + (right[own] * np.log(out)).sum(1)
        - n_left[own] * np.log(into.sum(1)) - n_right[own] * np.log(out.sum(1))
    )
    return score[:, 1:].argmax(1) + 1


@dataclass(frozen=True)
class ClassModel:
    """``frequent`` words with their counts and classes; ``others`` has (word, n, class) of the rest.

    ``steps[a, b]`` is the log10 probability of class b after class a, ``unseen[a]`` that
    of a new word.  ``members`` counts the tokens of each class.
    """

    total: int
    distinct: int
    frequent: list[bytes]
    counts: np.ndarray
    classes: np.ndarray
    others: DataFrame | None
    steps: np.ndarray
    unseen: np.ndarray
    members: np.ndarray

    def base(self, n):
        """log10 probability of a word seen ``n`` times, whatever stands before it."""
        return np.log10((n + 0.5) / (self.total + 0.5 * (self.distinct + 1)))


def _neighbours(texts: DataFrame, index: dict[bytes, int]) -> DataFrame:
    """Per frequent word ``w``: arrays ``left`` and ``right`` of (other, n); other words are 0."""
    width = len(index) + 1

    def run(batches):
        for held in _streams(batches):
            ids = np.fromiter(map(index.get, held, repeat(0)), np.int64, len(held))
            pair, n = np.unique(np.r_[index[END], ids[:-1]] * width + ids, return_counts=True)
            known = pair > 0
            yield pa.RecordBatch.from_pydict({"a": (pair // width)[known].astype(np.int32), "b": (pair % width)[known].astype(np.int32), "n": n[known]})

    pairs = map_arrow(texts, run, "a int, b int, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))
    side = lambda w, other, name: F.struct(F.col(w).alias("w"), F.lit(name).alias("side"), F.struct(F.col(other).alias("other"), "n").alias("near"))
    sides = pairs.select(F.explode(F.array(side("b", "a", "left"), side("a", "b", "right"))).alias("x")).select("x.*").where("w > 0")
    near = lambda name: F.collect_list(F.when(F.col("side") == name, F.col("near"))).alias(name)
    return sides.groupBy("w").agg(near("left"), near("right"))


def _follows(around: DataFrame, classes: np.ndarray, width: int) -> np.ndarray:
    """How often each class follows another, as far as a frequent word is involved."""

    def part(batch: pa.RecordBatch) -> np.ndarray:
        own = classes[batch["w"].to_numpy()]
        out = np.zeros((width, width))
        np.add.at(out.T, own, _by_class(batch["left"], classes, width))
        np.add.at(out[:, 0], own, _by_class(batch["right"], classes, width)[:, 0])
        return out

    return sum_matrices(around, width, part)


def _cluster(around: DataFrame, size: int, width: int) -> np.ndarray:
    """Classes of the frequent words by exchange; the most frequent ones start one each."""
    classes = np.where(np.arange(size + 1) < width, np.arange(size + 1), 0)
    for turn in range(PASSES):
        follows = _follows(around, classes, width)

        def run(batches):
            for batch in batches:
                w = batch["w"].to_numpy()
                moving = np.flatnonzero((w % 2 == turn % 2) | (classes[w] == 0))
                batch, w = batch.take(pa.array(moving)), w[moving]
                if len(w):
                    to = best_classes(_by_class(batch["left"], classes, width), _by_class(batch["right"], classes, width), follows, classes[w])
                    yield pa.RecordBatch.from_pydict({"w": w, "to": to.astype(np.int32)})

        moves = map_arrow(around, run, "w int, to int").toPandas()
        new = classes.copy()
        new[moves["w"]] = moves["to"]
        moved = (new != classes).mean()
        classes = new
        if turn and moved < 0.002:
            break
    return classes


def _place_others(texts: DataFrame, index: dict[bytes, int], classes: np.ndarray, follows: np.ndarray) -> DataFrame:
    """Classes of all words that are not frequent: (word, n, class).

    Rows without a word count, for a history ``before``, the tokens of a class that
    follow it, and as class 0 those of words seen only once.
    """
    width = len(follows)
    get = {w: int(classes[i]) for w, i in index.items()}.get

    def contexts(batches):
        for held in _streams(batches):
            own = np.fromiter(map(get, held, repeat(0)), np.int32, len(held))
            at = np.flatnonzero(own == 0)
            code = np.r_[get(END), own][at] * width + np.r_[own, 0][at + 1]
            found = Counter(zip([held[i] for i in at.tolist()], code.tolist()))
            yield pa.RecordBatch.from_pydict({"word": pa.array([w for w, _ in found], pa.binary()), "code": pa.array([c for _, c in found], pa.int32()), "n": pa.array(found.values(), pa.int64())})

    def place(batches):
        after, once = np.zeros((width, width)), np.zeros(width)
        held, left, right = [], np.zeros((0, width)), np.zeros((0, width))

        def placed(upto: int) -> pa.RecordBatch:
            n = left[:upto].sum(1)
            to = best_classes(left[:upto], right[:upto], follows, np.zeros(upto, np.int64))
            np.add.at(after.T, to, left[:upto])
            once[:] += left[:upto][n == 1].sum(0)
            return pa.RecordBatch.from_pydict({"word": pa.array(held[:upto], pa.binary()), "n": n.astype(np.int64), "class": to.astype(np.int32), "before": pa.nulls(upto, pa.int32())})

        for whole in batches:
            for lo in range(0, whole.num_rows, 8192):
                batch = whole.slice(lo, 8192)
                # The last word of a batch may go on in the next: its sums are carried over.
                runs = pc.run_end_encode(batch["word"])
                words, ends = runs.values.to_pylist(), runs.run_ends.to_numpy()
                same = bool(held) and held[-1] == words[0]
                row = np.repeat(np.arange(len(words)), np.diff(ends, prepend=0)) + len(held) - same
                held += words[same:]
                code, n = batch["code"].to_numpy(), batch["n"].to_numpy()
                new = [np.bincount(row * width + side, n, len(held) * width).reshape(-1, width) for side in (code // width, code % width)]
                new[0][: len(left)] += left
                new[1][: len(right)] += right
                left, right = new
                if len(held) > 1:
                    yield placed(len(held) - 1)
                    held, left, right = held[-1:], left[-1:], right[-1:]
        if held:
            yield placed(1)
        after[:, 0] = once
        a, b = np.nonzero(after)
        yield pa.RecordBatch.from_pydict({"word": pa.nulls(len(a), pa.binary()), "n": after[a, b].astype(np.int64), "class": b.astype(np.int32), "before": a.astype(np.int32)})

    near = map_arrow(texts, contexts, "word binary, code int, n long").repartition("word").sortWithinPartitions("word")
    return map_arrow(near, place, "word binary, n long, class int, before int")


def train(docs: DataFrame, text_col: str = "text", classes: int = CLASSES) -> ClassModel:
    """Count all tokens of ``docs`` and learn the word classes; a null text is empty.

    Without any row, the model knows nothing and scores every token alike.
    """
    scratch = Scratch(docs.sparkSession, "word-classes")
    texts = docs.select(F.col(text_col).cast("binary").alias("text"))
    words = scratch.keep(count_tokens(texts))
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    if not total:
        return ClassModel(0, 0, [], np.zeros(1), np.zeros(1, int), None, np.zeros((1, 1)), np.zeros(1), np.ones(1))
    often = words.where((F.col("n") * SHARE >= total) | (F.col("word") == F.lit(END))).collect()
    often.sort(key=lambda r: (-r["n"], bytes(r["word"])))
    frequent = [bytes(r["word"]) for r in often]
    counts = np.array([0] + [r["n"] for r in often], float)
    index = {w: i for i, w in enumerate(frequent, 1)}
    width = min(classes, len(frequent)) + 1

    around = scratch.keep(_neighbours(texts, index))
    group = _cluster(around, len(frequent), width)
    follows = _follows(around, group, width)
    others = scratch.keep(_place_others(texts, index, group, follows))

    after, once = follows.copy(), np.zeros(width)
    after[:, 0] = 0
    for r in others.where("word is null").groupBy("before", "class").agg(F.sum("n").alias("n")).collect():
        if r["class"]:
            after[r["before"], r["class"]] += r["n"]
        else:
            once[r["before"]] += r["n"]
    members, seen = after.sum(0), after.sum(1)
    # A word is as likely to be new as those seen once are frequent, by history and overall.
    new = (once + 10 * (once.sum() + 0.5) / (total + 1)) / (seen + 10)
    steps = (after + 10 * members / total) / (seen[:, None] + 10) * (1 - new)[:, None]
    with np.errstate(divide="ignore"):
        steps = np.log10(steps)
    return ClassModel(total, distinct, frequent, counts, group, others.where("word is not null").drop("before"), steps, np.log10(new), members)


def score(docs: DataFrame, model: ClassModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """log10 probabilities of whole texts, one row per row of ``docs``.

    Returns ``id_col``, ``n_tokens`` (words and the end), ``n_known`` (those seen in
    training), ``base_score`` (words alone, half a count added to each) and ``score``
    (by classes).  A null text is empty and has just its end.  Ids may repeat or be null;
    other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "text-scores")
    index = {w: i for i, w in enumerate(model.frequent, 1)}
    base = model.base(model.counts)
    within = np.log10(np.maximum(model.counts, 1) / np.maximum(model.members[model.classes], 1))  # of a word in its class
    classes, steps = model.classes, model.steps  # the model itself has a table, which stays here
    end = classes[index.get(END, 0)]

    def run(batches):
        for batch in (whole.slice(lo, 512) for whole in batches for lo in range(0, whole.num_rows, 512)):
            out: dict[str, list] = {"n_tokens": [], "n_known": [], "base_score": [], "score": [], "others": []}
            for text in batch["text"]:
                words = tokens(text.as_py())
                ids = np.fromiter(map(index.get, words, repeat(0)), np.int64, len(words))
                own = classes[ids]
                before = np.r_[end, own[:-1]]
                known, rest = np.flatnonzero(ids), np.flatnonzero(ids == 0)
                out["n_tokens"].append(len(words))
                out["n_known"].append(len(known))
                out["base_score"].append(base[ids[known]].sum())
                out["score"].append((steps[before[known], own[known]] + within[ids[known]]).sum())
                out["others"].append(Counter(zip([words[i] for i in rest.tolist()], before[rest].tolist())))
            keys = list(chain.from_iterable(out["others"]))
            items = pa.StructArray.from_arrays(
                [pa.array([w for w, _ in keys], pa.binary()), pa.array([b for _, b in keys], pa.int32()), pa.array(chain.from_iterable(x.values() for x in out["others"]), pa.int32())],
                ["word", "before", "times"],
            )
            out["others"] = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum([len(x) for x in out["others"]])], pa.int32()), items)
            yield pa.RecordBatch.from_pydict({"row": batch["row"], "id": batch["id"], **out})

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    columns = "n_tokens long, n_known long, base_score double, score double, others array<struct<word: binary, before: int, times: int>>"
    marked = scratch.keep(map_arrow(rows, run, f"row long, id {kind}, {columns}"))

    if model.others is None:
        return marked.select(F.col("id").alias(id_col), "n_tokens", "n_known", *[(F.col("n_tokens") * float(model.base(0))).alias(c) for c in ("base_score", "score")])
    width = len(model.steps)
    table = [(a, b, float(model.unseen[a] if not b else model.steps[a, b] - np.log10(model.members[b]))) for a in range(width) for b in range(width) if not b or model.members[b]]
    step = F.broadcast(docs.sparkSession.createDataFrame(table, "before int, class int, step double"))
    rest = marked.select("row", F.inline("others")).join(model.others, "word", "left").withColumn("class", F.coalesce("class", F.lit(0)))
    rest = rest.join(step, ["before", "class"])
    seen = F.coalesce("n", F.lit(0))
    rest = rest.groupBy("row").agg(
        F.sum(F.when(seen > 0, F.col("times")).otherwise(0)).alias("known"),
        F.sum(F.col("times") * F.log10((seen + 0.5) / (model.total + 0.5 * (model.distinct + 1)))).alias("base"),
        F.sum(F.col("times") * (F.col("step") + F.when(seen > 0, F.log10("n")).otherwise(0.0))).alias("by_class"),
    )
    plus = lambda a, b: (F.col(a) + F.coalesce(b, F.lit(0))).alias(a)
    return marked.drop("others").join(rest, "row", "left").select(
        F.col("id").alias(id_col), "n_tokens", plus("n_known", "known"), plus("base_score", "base"), plus("score", "by_class")
    )
