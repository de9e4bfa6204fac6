"""Token counts that follow edits without encoding a text again.

A text is cut at places that no token reaches over, and a segment tree holds the
characters and tokens of the parts.  An edit encodes only the parts that it touches,
with a neighbour where it spoils the cut between them, and updates the sums above.
Trees are returned as a column.  Stored with the edited texts, they let the next batch
of edits start where the last one ended, without encoding anything else again.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from progression.llm.blocks import map_arrow
from progression.llm.tokens import token_ids, vocabulary

#: Characters per part, at least.
PART = 512
_EDITS = "array<struct<start: int, end: int, text: string>>"
_TREE = "struct<chars: array<int>, tokens: array<int>>"
_TREE_ARROW = pa.struct([("chars", pa.list_(pa.int32())), ("tokens", pa.list_(pa.int32()))])


def is_cut(left: str, right: str) -> bool:
    """Whether tokens never cross from ``left`` to ``right``: one space between two other characters."""
    return len(right) > 1 and right[0] == " " and not right[1].isspace() and left != "" and not left[-1].isspace()


def parts(text: str) -> list[str]:
    """The text in parts that can be encoded one by one."""
    out, begin, at = [], 0, text.find(" ", PART)
    while at > 0:
        if is_cut(text[at - 1], text[at : at + 2]):
            out.append(text[begin:at])
            begin, at = at, at + PART
        at = text.find(" ", at + 1)
    return [*out, text[begin:]]


class CountTree:
    """Token count of an editable text; ``count`` gives the tokens of a part.

    ``chars`` and ``tokens`` are the sums of a binary tree: node 1 is the root, the children
    of node i are 2i and 2i + 1, and the second half of each list holds the parts.
    ``built`` and ``encoded`` tell how many characters were encoded to build the tree and for edits.
    """

    def __init__(self, text: str, count: Callable[[str], int]):
        self.count, self.parts, self.encoded, self.built = count, parts(text), 0, len(text)
        self.leaves = 1 << (len(self.parts) - 1).bit_length()
        self.chars, self.tokens = [0] * (2 * self.leaves), [0] * (2 * self.leaves)
        for i, part in enumerate(self.parts, self.leaves):
            self.chars[i], self.tokens[i] = len(part), count(part)
        for i in range(self.leaves - 1, 0, -1):
            self._sum(i)

    @classmethod
    def stored(cls, text: str, count: Callable[[str], int], saved: dict | None) -> CountTree:
        """The tree that ``saved`` holds; a new one if that is missing or of another length than ``text``."""
        if not saved or not saved["chars"] or saved["chars"][1] != len(text):
            return cls(text, count)
        tree = cls.__new__(cls)
        tree.count, tree.encoded, tree.built = count, 0, 0
        tree.chars, tree.tokens = list(saved["chars"]), list(saved["tokens"])
        tree.leaves = len(tree.chars) // 2
        ends = [0, *itertools.accumulate(tree.chars[tree.leaves :])]
        tree.parts = [text[i:j] for i, j in itertools.pairwise(ends)]
        return tree

    def _sum(self, i: int) -> None:
        self.chars[i] = self.chars[2 * i] + self.chars[2 * i + 1]
        self.tokens[i] = self.tokens[2 * i] + self.tokens[2 * i + 1]

    @property
    def total(self) -> int:
        return self.tokens[1]

    @property
    def text(self) -> str:
        return "".join(self.parts)

    def _find(self, at: int) -> tuple[int, int]:
        """The part that holds character ``at`` (or ends there, at the end), and the place in it."""
        i = 1
        while i < self.leaves:
            i *= 2
            if at >= self.chars[i] and self.chars[i + 1]:
                at -= self.chars[i]
                i += 1
        return i - self.leaves, at

    def _set(self, part: int, text: str) -> None:
        self.parts[part] = text
        i = part + self.leaves
        self.chars[i], self.tokens[i] = len(text), self.count(text) if text else 0
        while i > 1:
            i //= 2
            self._sum(i)

    def replace(self, start: int, end: int, text: str) -> None:
        """Put ``text`` in the place of characters ``start`` to ``end``; both are cut to the text."""
        start = min(max(start, 0), self.chars[1])
        end = min(max(end, start), self.chars[1])
        first, at = self._find(start)
        last, _ = self._find(max(end - 1, start))
        new = "".join(self.parts[first : last + 1])
        new = new[:at] + text + new[at + end - start :]
        for low, step in ((True, -1), (False, 1)):
            i = (first if low else last) + step
            while 0 <= i < len(self.parts):
                near = self.parts[i]
                if near and (is_cut(near, new) if low else is_cut(new, near)):
                    break
                new = near + new if low else new + near
                first, last = min(first, i), max(last, i)
                i += step
        for i in range(first + 1, last + 1):
            if self.parts[i]:
                self._set(i, "")
        self._set(first, new)
        self.encoded += len(new)


def with_replacements(docs: DataFrame, patterns: dict[str, str], text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``edits``: every match of a pattern and the text that replaces it.

    Patterns are tried in their order and matches do not overlap.  A null text has
    no edits; an input column named ``edits`` is replaced.
    """
    names, either = list(patterns.values()), re.compile("|".join(f"({p})" for p in patterns))

    def run(batches):
        for batch in batches:
            found = [
                [{"start": m.start(), "end": m.end(), "text": names[m.lastindex - 1]} for m in either.finditer(t or "")]
                for t in batch[text_col].to_pylist()
            ]
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("text", pa.string())]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind)], names=[*batch.schema.names, "edits"])

    docs = docs.drop("edits")
    return map_arrow(docs, run, docs.withColumn("edits", F.lit(None).cast(_EDITS)).schema)


def count_edited(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    edits_col: str = "edits",
    tree_col: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Token counts before and after each text's edits, with the edited texts and their trees.

    ``edits_col`` is an array of (start, end, text) in characters of the given
    text.  They are applied from the last to the first, so that places hold; one
    that reaches into a later one is cut off there.  ``tree_col`` names the trees that
    an earlier call returned for these texts; a text without one is encoded whole.
    Returns ``id_col``, ``n_tokens``, ``n_edits``, ``n_tokens_edited``, ``n_chars_encoded``
    (characters that the edits made it encode again), ``n_chars_built`` (characters encoded
    for want of a tree), ``text`` (edited) and ``tree``.  A null text counts as empty, null
    edits as none.
    """
    content = vocabulary(tokenizer_dir)
    counts = ("n_tokens", "n_edits", "n_tokens_edited", "n_chars_encoded", "n_chars_built")

    def edited(text: str, edits: list[dict], saved: dict | None, count: Callable[[str], int]) -> tuple:
        tree = CountTree.stored(text, count, saved)
        before, limit = tree.total, len(text)
        for e in sorted(edits, key=lambda e: (e["start"], e["end"]), reverse=True):
            tree.replace(e["start"], min(e["end"], limit), e["text"] or "")
            limit = max(e["start"], 0)
        sums = {"chars": tree.chars, "tokens": tree.tokens}
        return before, len(edits), tree.total, tree.encoded, tree.built, tree.text, sums

    def run(batches):
        count = lambda part: len(token_ids(content, part))
        for batch in batches:
            if not batch.num_rows:
                continue
            given = zip(*(batch[c].to_pylist() for c in ("text", "edits", "tree")))
            *numbers, texts, trees = zip(*(edited(text or "", edits or [], saved, count) for text, edits, saved in given))
            columns = {name: pa.array(v, pa.int64()) for name, v in zip(counts, numbers)}
            yield pa.RecordBatch.from_pydict({"_id": batch["_id"], **columns, "text": pa.array(texts, pa.string()), "tree": pa.array(trees, _TREE_ARROW)})

    kind = docs.schema[id_col].dataType.simpleString()
    tree = F.col(tree_col) if tree_col else F.lit(None)
    rows = docs.select(
        F.col(id_col).alias("_id"), F.col(text_col).alias("text"), F.col(edits_col).cast(_EDITS).alias("edits"), tree.cast(_TREE).alias("tree")
    )
    schema = f"_id {kind}, {', '.join(f'{c} long' for c in counts)}, text string, tree {_TREE}"
    return map_arrow(rows, run, schema).withColumnRenamed("_id", id_col)
