"""Language identification with a string kernel, learned from labelled texts.

Two texts are as similar as the sets of character runs (one to three characters)
that they contain, divided by the root of both set sizes.  A few landmark texts
span the kernel's space (Nyström), where ridge regression learns one language
against the rest.  All of that folds into one weight per run and language, so a
batch of texts is scored by a single matrix product.

Those scores only compare the known languages.  Whether a text is in any of them is
judged by how frequent its runs of three characters are in the predicted language.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from progression.llm.blocks import map_arrow

#: No language: the text is null or has no letter.
UNKNOWN = "und"
_SIGN = re.compile(r"[^\W\d_]")  # letters, and signs such as one half
_BITS = 7  # characters fold into 128 classes, so that runs index an array
_RUNS = (1 << 3 * _BITS) + (1 << 2 * _BITS) + (1 << _BITS)


def has_letter(text: str) -> bool:
    return any(m[0].isalpha() for m in _SIGN.finditer(text))


def runs(text: str) -> np.ndarray:
    """Codes of all runs of one to three lower-case characters, with repeats."""
    c = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    c = ((c * np.uint32(2654435761)) >> np.uint32(32 - _BITS)).astype(np.int32)
    two = (c[:-1] << _BITS) | c[1:]
    three = (two[:-1] << _BITS) | c[2:]
    return np.concatenate([three, two + (1 << 3 * _BITS), c + (1 << 3 * _BITS) + (1 << 2 * _BITS)])


@dataclass(frozen=True)
class LanguageModel:
    """Weights per known run and language; ``index`` maps run codes to rows (0: unknown).

    ``usual`` has the log frequency of each row's run in each language, and
    ``least_usual`` the mean below which a text is in none of them.
    """

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    usual: np.ndarray | None = None
    least_usual: np.ndarray | None = None

    def index(self) -> np.ndarray:
        out = np.zeros(_RUNS, np.int32)
        out[self.codes] = np.arange(1, len(self.codes) + 1)
        return out


def _presence(texts: list[str], index: np.ndarray, width: int) -> np.ndarray:
    """One unit row per text over the known runs that it contains."""
    out = np.zeros((len(texts), width + 1), np.float32)
    for row, text in zip(out, texts):
        row[index[runs(text)]] = 1
    out = out[:, 1:]
    return out / np.sqrt(np.maximum(out.sum(1, keepdims=True), 1))


def _usual(text: str, index: np.ndarray) -> np.ndarray:
    """Rows of the text's runs of three characters, with repeats."""
    codes = runs(text)
    return index[codes[: len(codes) // 3 - 1]]


def with_familiarity(model: LanguageModel, texts: list[str], languages: list[str]) -> LanguageModel:
    """``model`` with run frequencies from every second text of a language and cutoffs from the others.

    A cutoff lies halfway between the held-out texts of the language and those of the
    other languages, which stand for unlearned ones, but at least 99 % of its own stay.
    """
    if not model.languages:
        return model
    index, width = model.index(), len(model.codes) + 1
    label = np.array(languages)
    own = [np.flatnonzero(label == name) for name in model.languages]
    counts = np.stack([sum((np.bincount(_usual(texts[i], index), minlength=width) for i in at[::2]), np.zeros(width)) for at in own], 1)
    counts[0] = 0  # stands for very many runs, each of them rare
    usual = np.log((counts + 0.5) / (counts.sum(0) + 0.5 * width))
    held = [np.array([usual[_usual(texts[i], index)].mean(0) for i in at[1::2]]).reshape(-1, len(own)) for at in own]
    least = np.full(len(own), -np.inf)
    for k, mine in enumerate(held):
        if len(mine):
            others = np.concatenate([h[:, k] for j, h in enumerate(held) if j != k] or [[]])
            foreign = np.median(others) if len(others) else usual[0, k]
            least[k] = min((np.median(mine[:, k]) + foreign) / 2, np.quantile(mine[:, k], 0.01, method="lower"))
    return replace(model, usual=usual.astype(np.float32), least_usual=least)


def fit(texts: list[str], languages: list[str], landmarks: int = 256, ridge: float = 1e-2, seed: int = 5) -> LanguageModel:
    """Kernel ridge regression, one language against the rest, on labelled texts."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.zeros(0, np.int64), np.zeros((0, 0), np.float32), np.zeros(0, np.float32))
    chosen = np.random.default_rng(seed).permutation(len(texts))[:landmarks]
    codes = np.unique(np.concatenate([np.unique(runs(texts[i])) for i in chosen]))
    model = LanguageModel(names, codes, np.zeros((0, 0)), np.zeros(0))
    x = _presence(texts, model.index(), len(codes)).astype(float)
    marks = x[chosen]
    value, vector = np.linalg.eigh(marks @ marks.T)
    good = value > 1e-8 * value.max()
    root = vector[:, good] / np.sqrt(value[good])  # kernel values to coordinates
    z = (x @ marks.T) @ root
    y = (np.array(languages)[:, None] == np.array(names)).astype(float)
    # Every language weighs the same, however many texts it has.
    w = (y / y.sum(0)).sum(1)[:, None] * len(y) / len(names)
    centre, level = (w * z).sum(0) / w.sum(), (w * y).sum(0) / w.sum()
    z = z - centre
    coefficients = np.linalg.solve(z.T @ (w * z) + ridge * len(y) * np.eye(z.shape[1]), z.T @ (w * (y - level)))
    weights = marks.T @ (root @ coefficients)
    return LanguageModel(names, codes, weights.astype(np.float32), (level - centre @ coefficients).astype(np.float32))


def train(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", order: Column | None = None, per_language: int = 400,
    familiarity: bool = False,
) -> LanguageModel:
    """Fit a model to at most ``per_language`` labelled texts of each language.

    Rows without text or label teach nothing.  ``order`` picks the texts (smallest
    first; a hash of an id makes them random but repeatable).  With ``familiarity``,
    :func:`identify` can tell texts in none of the languages.
    """
    rows = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"), (F.xxhash64(text_col) if order is None else order).alias("o"))
    rows = rows.where("text is not null and lang is not null").where(F.col("text").rlike(r"\p{L}"))
    # Only hashes are ranked; the few texts chosen by them are then read.  The choice,
    # at most per_language rows a language, is broadcast, so no other text is shuffled.
    first = Window.partitionBy("lang").orderBy("o")
    chosen = rows.select("lang", "o").distinct().withColumn("n", F.row_number().over(first)).where(F.col("n") <= per_language)
    rows = rows.join(F.broadcast(chosen), ["lang", "o"]).dropDuplicates(["lang", "o"]).orderBy("lang", "n").collect()
    texts, languages = [r["text"] for r in rows], [r["lang"] for r in rows]
    model = fit(texts, languages)
    return with_familiarity(model, texts, languages) if familiarity else model


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``lang_pred`` and ``score`` (0 to 1) for every row, from its whole text.

    A null text, or one without a letter, is ``und`` with score 0; so is every text
    when the model knows no language.  If the model has learned familiarity, so is a
    text in none of its languages.
    """

    def run(batches):
        index = model.index()
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            known = np.array([bool(model.languages and has_letter(t)) for t in texts])
            lang, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            for lo in range(0, len(texts), 256):
                some = lo + np.flatnonzero(known[lo : lo + 256])
                if len(some):
                    x = _presence([texts[i] for i in some], index, len(model.codes))
                    value = x @ model.weights + model.bias
                    lang[some] = np.array(model.languages, object)[value.argmax(1)]
                    score[some] = np.clip(value.max(1), 0, 1)
                    if model.usual is not None:
                        best = value.argmax(1)
                        mean = np.array([model.usual[_usual(texts[i], index), k].mean() for i, k in zip(some, best)])
                        strange = some[mean < model.least_usual[best]]
                        lang[strange], score[strange] = UNKNOWN, 0
            yield pa.RecordBatch.from_pydict({"id": batch["id"], "lang_pred": pa.array(lang, pa.string()), "score": score})

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return map_arrow(rows, run, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)
