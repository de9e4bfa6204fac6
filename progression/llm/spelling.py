"""Spelling variants: words of a corpus that differ by one letter, grouped under the usual form.

Words with an edit between them share all letters before and after it.  They are
dealt into groups that agree on one side of the middle, and a large group is halved
again, so every pair meets in exactly one group of bounded size.  A group's words
become a minimal finite-state acceptor.  Composed with a one-edit transducer and
with itself, it accepts just the pairs of near words, which are then enumerated.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from progression.llm.blocks import map_arrow, map_blocks
from progression.llm.scratch import Scratch

#: Letters of Latin-1, one byte each.
_RUN = re.compile(rb"[A-Za-z\xC0-\xFF]+")
#: Most distinct words that a task counts before it passes them on.
HELD = 200_000
#: Most words of a group, and most places in them where the edit can be.
GROUP, SPAN = 4096, 64


def count_words(texts: DataFrame, text_col: str = "text", min_length: int = 5) -> DataFrame:
    """``word`` and ``n``: runs of Latin-1 letters with A-Z as a-z, and their number in all texts.

    Shorter words than ``min_length`` are left out; null texts have none.
    """

    def run(batches):
        counts: Counter[bytes] = Counter()

        def flush():
            found = [(w.decode("latin-1"), n) for w, n in counts.items() if len(w) >= min_length]
            counts.clear()
            return pa.RecordBatch.from_pydict({"word": pa.array([w for w, _ in found], pa.string()), "n": pa.array([n for _, n in found], pa.int64())})

        for batch in batches:
            for text in batch["text"].to_pylist():
                # Characters outside Latin-1 become question marks, which end a run just as they do.
                counts.update(_RUN.findall((text or "").encode("latin-1", "replace").lower()))
                if len(counts) > HELD:
                    yield flush()
        yield flush()

    counted = map_arrow(texts.select(F.col(text_col).cast("string").alias("text")), run, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


class Acceptor:
    """Minimal acyclic automaton of a sorted list of distinct words."""

    def __init__(self, words: list[str]):
        self.states: list[tuple[bool, dict[str, int]]] = []
        ids: dict[tuple, int] = {}

        def state(lo: int, hi: int, depth: int) -> int:
            final = len(words[lo]) == depth
            lo += final
            arcs = []
            while lo < hi:
                end, letter = lo + 1, words[lo][depth]
                while end < hi and words[end][depth] == letter:
                    end += 1
                arcs.append((letter, state(lo, end, depth + 1)))
                lo = end
            key = (final, tuple(arcs))
            if key not in ids:
                ids[key] = len(self.states)
                self.states.append((final, dict(arcs)))
            return ids[key]

        self.start = state(0, len(words), 0)


def near_words(words: list[str], span: int) -> list[tuple[str, str]]:
    """Pairs of ``words`` (sorted, distinct) with one edit among their first ``span`` places.

    States of the composition are pairs of the acceptor's states.  Before the edit
    both are equal, so one stands for both.  Each pair comes once: the edit is where
    the words first differ, and the longer or smaller word stands first.
    """
    acceptor = Acceptor(words)
    states = acceptor.states

    @cache
    def common(p: int, q: int) -> list[str]:
        """Endings accepted from both states: after the edit, words only match."""
        (end, one), (final, two) = states[p], states[q]
        out = [""] if end and final else []
        for letter in one.keys() & two.keys():
            out += [letter + rest for rest in common(one[letter], two[letter])]
        return out

    @cache
    def edited(q: int, left: int) -> list[tuple[str, str]]:
        if not left:
            return []
        final, arcs = states[q]
        out = []
        for a, p in arcs.items():
            out += [(a + x, a + y) for x, y in edited(p, left - 1)]
            if states[p][0] and final:
                out.append((a, ""))
            for b, r in arcs.items():
                if a < b:
                    out += [(a + rest, b + rest) for rest in common(p, r)]
                if a != b and b in states[p][1]:
                    out += [(a + b + rest, b + rest) for rest in common(states[p][1][b], r)]
        return out

    return edited(acceptor.start, span)


def _groups(words: DataFrame, min_length: int, scratch: Scratch) -> DataFrame:
    """Groups (block, word, n, short, low, high) in which near words meet.

    ``short`` is the length of a pair's shorter word, ``low`` to ``high`` where the
    edit can be.  Members agree before ``low`` and from ``high`` on.
    """
    size = F.length("word")
    rows = words.select("word", "n", F.explode(F.filter(F.array(size, size - 1), lambda x: x >= min_length)).alias("short"))
    rows = rows.withColumns({"low": F.lit(0), "high": F.col("short") + 1})
    done = None
    while True:
        middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
        halves = F.array(F.struct(middle.alias("low"), "high"), F.struct("low", middle.alias("high")))
        rows = rows.select("word", "n", "short", F.inline(F.filter(halves, lambda x: x["low"] < x["high"])))
        ends = F.col("word").substr(F.lit(1), F.col("low")), F.right("word", F.greatest(F.col("short") - F.col("high"), F.lit(0)))
        rows = rows.withColumn("block", F.xxhash64("short", "low", "high", *ends))
        sizes = rows.groupBy("block").agg(F.count("*").alias("members")).where("members > 1")
        rows = scratch.keep(rows.join(sizes, "block"))
        wide = (F.col("high") - F.col("low") > 1) & ((F.col("members") > GROUP) | (F.col("high") - F.col("low") > SPAN))
        done = rows.where(~wide) if done is None else done.union(rows.where(~wide))
        rows = rows.where(wide).drop("block", "members")
        if rows.isEmpty():
            return done.drop("members")


def near_pairs(words: DataFrame, min_length: int, scratch: Scratch) -> DataFrame:
    """For every word of (word, n) each near one: ``word``, ``near`` and its count ``near_n``."""

    def pairs(table: pa.Table, bounds) -> dict:
        text, n = table["word"].to_pylist(), table["n"].to_pylist()
        short, low, high = (table[c].to_pylist() for c in ("short", "low", "high"))
        out: dict[str, list] = defaultdict(list)
        for first, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            least, at, last = short[first], low[first], max(short[first] - high[first], 0)
            inner = {w[at : len(w) - last]: i for i, w in enumerate(text[first:end], first)}
            for x, y in near_words(sorted(inner), high[first] - at):
                i, j = inner[x], inner[y]
                if len(text[j]) == least:
                    out["word"] += [text[i], text[j]]
                    out["near"] += [text[j], text[i]]
                    out["near_n"] += [n[j], n[i]]
        return out

    return map_blocks(_groups(words, min_length, scratch), "block", pairs, "word string, near string, near_n long")


def spelling_variants(
    texts: DataFrame, text_col: str = "text", min_length: int = 5, min_count: int = 3, times: int = 2
) -> DataFrame:
    """Every frequent enough word of the texts with its usual form.

    Returns ``word``, ``form`` (the near word of largest count, the first in
    code-point order of equal ones, if it occurs at least ``times`` as often; else
    null), ``root`` (the last word on the way from form to form; the word itself
    without one), ``n``, ``n_near`` (number of near words) and ``form_n``.  Words have
    at least ``min_length`` letters and ``min_count`` occurrences; near ones differ by one
    inserted, deleted or replaced letter.  Other columns of ``texts`` are ignored; null and
    empty texts add nothing, and repeated rows count each time.
    """
    scratch = Scratch(texts.sparkSession, "spelling")
    words = scratch.keep(count_words(texts, text_col, min_length).where(F.col("n") >= min_count))
    near = near_pairs(words, min_length, scratch).groupBy(F.col("word").alias("of")).agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    usual = -F.col("best.less") >= times * F.col("n")
    found = scratch.keep(
        words.join(near, F.col("word") == F.col("of"), "left").select(
            "word",
            F.when(usual, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(usual, -F.col("best.less")).alias("form_n"),
        )
    )
    # Counts rise from form to form, so ways end; each turn doubles the steps that a root is away.
    roots = found.where("form is not null").select(F.col("word").alias("of"), F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("of").alias("root"), F.col("root").alias("next"))
        roots = scratch.keep(roots.join(further, "root", "left").select("of", F.coalesce("next", "root").alias("root"), "next"))
        if roots.where("next is not null").isEmpty():
            break
        roots = roots.drop("next")
    return found.join(roots, F.col("word") == F.col("of"), "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
