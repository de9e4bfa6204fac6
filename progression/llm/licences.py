"""Licence notices in texts: a trained paragraph classifier, confirmed by templates.

Lines, and whole paragraphs for notices wrapped over lines, are cut into windows of words;
those without any word that a notice or licence name needs are left out.  Logistic regression on hashed word n-grams gives each window a
probability for every licence family, whatever the others get, so a dual licence has two.
Families above a probability that held-out ordinary sentences stay below are compared
with the family's notices: the window has to hold most words of one, or a name of the
family next to a word that grants a licence.  Several families share those words and
names (GPL, LGPL and AGPL; the Creative Commons ones): the classifier tells them apart.
Everything runs as DataFrame operations inside the JVM.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Customary notices of common licences, by family.
NOTICES = {
    "AGPL": ["under the terms of the GNU Affero General Public License", "Licensed under the AGPL v3"],
    "Apache": [
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License",
        "This project is released under the Apache 2.0 license",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Licensed under the BSD 3-Clause License",
        "Released under the BSD license",
    ],
    "CC-BY": ["This work is licensed under a Creative Commons Attribution 4.0 International License", "Licensed under CC BY 4.0"],
    "CC-BY-NC": ["This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", "Licensed under CC BY-NC 4.0"],
    "CC-BY-SA": ["This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", "Licensed under CC BY-SA 4.0"],
    "CC0": ["To the extent possible under law, the author has waived all copyright and related rights to this work", "Released under CC0 1.0 Universal"],
    "EPL": ["made available under the terms of the Eclipse Public License 2.0", "Licensed under the EPL 2.0"],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3",
        "under the terms of the GNU General Public License as published by the Free Software Foundation",
        "Licensed under the GPL v3",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        "Licensed under the ISC License",
    ],
    "LGPL": ["under the terms of the GNU Lesser General Public License", "Licensed under the LGPL v3"],
    "MIT": [
        "Released under the MIT License",
        "MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "This project is licensed under the terms of the MIT license",
    ],
    "MPL": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "Licensed under the MPL 2.0"],
}
#: Sentences that use licence words without granting a licence.
ORDINARY = [
    "The driver had to show a licence at the border",
    "She asked for permission to leave the room early",
    "A fishing license costs ten dollars under the new rules",
    "The copyright office opened a new building in the city",
    "All rights reserved",
    "Copyright 2020 by the author",
    "Redistribution of wealth was the subject of the public debate",
    "The general public was free to use the source of the river",
    "You may not use this door except in an emergency",
    "The pilot lost his license after version two of the test",
    "Students at MIT asked for a license to fly the drone",
    "A team from MIT was under pressure to sell the license",
    "Wir fahren mit dem Zug und mit den Kindern in die Stadt",
    "Er kommt mit einer Lizenz zum Angeln und mit seinem Hund",
    "The Apache helicopter flew under the bridge without permission",
    "The eclipse was open to the public and no license was needed",
    "The creative work of the commons committee needs attribution",
    "The international school was available under new terms",
]
#: Names under which licences are granted in short forms, by family.
NAMES = {
    "AGPL": ["AGPL", "AGPLv3", "AGPL-3.0-or-later", "GNU AGPL", "GNU Affero General Public License"],
    "Apache": ["Apache", "Apache-2.0", "Apache License 2.0", "Apache 2"],
    "BSD": ["BSD", "BSD-3-Clause", "BSD 2-Clause", "New BSD"],
    "CC-BY": ["CC BY", "CC BY 4.0", "CC-BY-3.0", "Creative Commons Attribution", "Attribution 4.0 International"],
    "CC-BY-NC": ["CC BY-NC", "CC BY-NC 4.0", "CC-BY-NC-3.0", "Creative Commons Attribution-NonCommercial", "Attribution-NonCommercial 4.0 International"],
    "CC-BY-SA": ["CC BY-SA", "CC BY-SA 4.0", "CC-BY-SA-3.0", "Creative Commons Attribution-ShareAlike", "Attribution-ShareAlike 4.0 International"],
    "CC0": ["CC0", "CC0-1.0", "CC0 1.0 Universal"],
    "EPL": ["EPL", "EPL-2.0", "Eclipse Public License"],
    "GPL": ["GPL", "GPLv2", "GPLv3", "GPL-3.0-or-later", "GNU GPL", "GNU General Public License", "General Public License"],
    "ISC": ["ISC"],
    "LGPL": ["LGPL", "LGPLv3", "LGPL-2.1-or-later", "GNU LGPL", "GNU Lesser General Public License", "GNU Library General Public License"],
    "MIT": ["MIT", "MIT/X11", "Expat MIT"],
    "MPL": ["MPL", "MPL-2.0", "Mozilla Public License"],
}
#: Sentences in which the short forms stand.
FRAMES = ("{0}", "{0} License", "License: {0}", "SPDX-License-Identifier: {0}", "Licensed under {0}", "released under the {0} license", "available under {0}")
#: A name at most four words ("under the terms of the") from one of these grants a licence.
GRANTS = r"licen[cs]e|licen[cs]ed|identifier|under"
#: Marks that open a comment line.
COMMENT = r"(?m)^[ \t]*(?:#+|//+!?|/\*+|\*+/?|--+|;+|%+|<!--+|(?i:rem|dnl)\b)[ \t]*"
#: Text that speaks of licences; elsewhere only the name right after "under (the terms of the)" counts.
SPEAKS = r"licen[cs]e|permission|redistribution|\bcc ?(by|0)\b|waived all copyright"
#: Frequent words, the last to be looked for.
FREQUENT = set("available by file general later project public software source under version without".split())
WINDOW, STRIDE = 64, 40
#: Least share of a notice's words that confirms its family.
SHARE = 0.75


def _split(text: str) -> list[str]:
    """The words of a notice or name, as ``_words`` cuts them."""
    return "".join(c if c.isalnum() else " " for c in text.lower()).split()


def _cue() -> str:
    """A pattern without which no window can be confirmed, so that text without it needs no score.

    A confirmed window holds a whole name, and so the name's most telling word, or so many words of a
    notice that at least one of its most telling ones is among them.
    """
    telling = lambda words: sorted(set(words), key=lambda w: (w in FREQUENT, -len(w), w))
    cues = {telling(_split(n))[0] for names in NAMES.values() for n in names}
    for notice in (n for notices in NOTICES.values() for n in notices):
        own = telling(_split(notice))
        cues |= set(own[: len(own) - math.ceil(SHARE * len(own)) + 1])
    return rf"(?iu)(?<![\p{{L}}\p{{N}}])({'|'.join(sorted(cues))})(?![\p{{L}}\p{{N}}])"


CUE = _cue()


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _grams(words: Column) -> Column:
    pairs = F.transform(F.sequence(F.lit(1), F.size(words) - 1), lambda i: F.concat_ws(" ", F.get(words, i - 1), F.get(words, i)))
    return F.concat(words, F.when(F.size(words) > 1, pairs).otherwise(F.array().cast("array<string>")))


def _per_family(grams: Column, family: Column) -> Column:
    """The n-grams as features of one family, with one more for how frequent it is."""
    return F.transform(F.concat(F.array(F.lit("")), grams), lambda g: F.concat(family, F.lit("|"), g))


@dataclass(frozen=True)
class LicenceModel:
    hashing: HashingTF
    regression: LogisticRegressionModel
    cutoff: float

    def chances(self, windows: DataFrame) -> DataFrame:
        """``windows`` (with a column ``words``) once per family, with the ``chance`` that they hold its notice."""
        rows = windows.withColumn("family", F.explode(F.array(*map(F.lit, NOTICES))))
        rows = self.hashing.transform(rows.withColumn("grams", _per_family(_grams(F.col("words")), F.col("family"))))
        out = self.regression.transform(rows).withColumn("chance", vector_to_array("probability")[1])
        return out.select(*windows.columns, "family", "chance")


def train(spark: SparkSession, variants: int = 15) -> LicenceModel:
    """Fit the classifier to notices, short forms and ordinary sentences.

    Each stands alone and in variants: with words left out that name no licence, between ordinary sentences, next to
    another notice or among words without meaning.  A fifth of the variants is held out; the
    cutoff is the highest probability that a held-out ordinary text gets for any
    licence, one half at least.
    """
    texts = [(t, f) for f in NOTICES for t in [*NOTICES[f], *(frame.format(n) for n in NAMES[f] for frame in FRAMES)]]
    notices = spark.createDataFrame([*texts, *((t, None) for t in ORDINARY * 8)], "text string, family string")
    pick = lambda values, salt: F.element_at(F.array(*map(F.lit, values)), F.pmod(F.xxhash64("text", "v", F.lit(salt)), F.lit(len(values))).cast("int") + 1)
    other = F.when((F.col("v") % 4 == 3) & F.col("family").isNotNull(), pick(range(len(texts)), 1))
    at = lambda i: F.when(other.isNotNull(), F.element_at(F.array(*[F.lit(t[i]) for t in texts]), other + 1))
    around = lambda salt: F.when(F.col("v") % 4 == 2, pick(ORDINARY, salt))
    noise = F.transform(F.sequence(F.lit(0), F.pmod(F.hash("text", "v"), F.lit(9))), lambda i: F.concat(F.lit("w"), F.pmod(F.hash("text", "v", i), F.lit(5000)).cast("string")))
    whole = F.concat_ws(" ", around(2), "text", at(0), around(3), F.when(F.col("v") % 4 == 1, F.concat_ws(" ", noise)))
    data = notices.crossJoin(spark.range(variants).withColumnRenamed("id", "v")).select("v", "family", at(1).alias("second"), whole.alias("text"))
    telling = sorted({w for names in NAMES.values() for n in names for w in _split(n)})
    dropped = F.filter(_words(F.col("text")), lambda w: (F.col("v") < 4) | w.isin(telling) | (F.pmod(F.hash(w, "v"), F.lit(12)) > 0))
    data = data.select("v", "family", "second", dropped.alias("words")).withColumn("of", F.explode(F.array(*map(F.lit, NOTICES))))
    label = F.coalesce(F.col("of") == F.col("family"), F.lit(False)) | F.coalesce(F.col("of") == F.col("second"), F.lit(False))
    data = data.select("v", "family", label.cast("double").alias("label"), _per_family(_grams(F.col("words")), F.col("of")).alias("grams"))
    hashing = HashingTF(inputCol="grams", outputCol="features", numFeatures=1 << 18, binary=True)
    data = hashing.transform(data)
    regression = LogisticRegression(regParam=1e-5, maxIter=60, standardization=False).fit(data.where("v % 5 != 4").select("label", "features"))
    held = regression.transform(data.where("v % 5 = 4 and family is null"))
    return LicenceModel(hashing, regression, max(0.5, held.agg(F.max(vector_to_array("probability")[1])).first()[0]))


def _window(words: Column) -> Column:
    """What the templates read of a window: its words, their text, and those that stand in any notice."""
    listed = sorted({w for notices in NOTICES.values() for n in notices for w in _split(n)})
    return F.struct(
        words.alias("words"), F.concat_ws(" ", words).alias("text"), F.array_intersect(words, F.array(*map(F.lit, listed))).alias("listed")
    )


def _names(families: Iterable[str]) -> str:
    return "|".join(sorted({" ".join(_split(n)) for f in families for n in NAMES[f]}))


def _confirmed(family: str) -> Column:
    """Whether a window holds most words of one of the family's notices, or its name where a licence is granted."""
    names = _names([family])
    granted = rf"\b({GRANTS})( \w+){{0,4}}? ({names})\b|\b({names})( \w+){{0,4}}? ({GRANTS})\b"
    governed = rf"\bunder( (the|terms|conditions|of))* ({names})\b"
    text = F.col("text")
    out = text.rlike(rf"\b({names})\b")
    # Names of Creative Commons licences stand for nothing else.
    if not family.startswith("CC"):
        out = out & text.rlike(granted) & (text.rlike(SPEAKS) | text.rlike(governed))
    return out | _mostly(family)


def _mostly(family: str) -> Column:
    """Whether a window holds most words of one of the family's notices."""
    out = F.lit(False)
    for notice in NOTICES[family]:
        own = sorted(set(_split(notice)))
        enough = F.size("listed") >= SHARE * len(own)
        out = out | (enough & (F.size(F.array_intersect("listed", F.array(*map(F.lit, own)))) >= SHARE * len(own)))
    return out


def scan(docs: DataFrame, model: LicenceModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence families named in each text: ``id_col``, ``licences`` (sorted) and ``n_notices``.

    One row per row of ``docs`` (ids are unique); texts without a notice, null and
    empty ones have an empty array and 0.  Every line of the whole text is read alone, and
    every paragraph (up to a blank line, without comment marks) as one; long ones in
    overlapping windows.  A notice is a line that names a family, or a paragraph that
    does so only across lines.
    """
    base = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    parts = base.where(F.col("text").rlike(CUE)).select(
        "id", F.posexplode(F.split(F.regexp_replace("text", COMMENT, ""), r"\n\s*\n")).alias("part", "text")
    )
    parts = parts.where(F.col("text").rlike(CUE))
    # Line -1 is the paragraph as a whole.
    lines = parts.select("id", "part", F.posexplode(F.split("text", "\n")).alias("line", "text"))
    lines = lines.union(parts.where(F.col("text").contains("\n")).select("id", "part", F.lit(-1), "text"))
    lines = lines.where(F.col("text").rlike(CUE)).select("id", "part", "line", _words(F.col("text")).alias("all"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - (WINDOW - STRIDE), F.lit(1)), F.lit(STRIDE))
    cut = F.transform(F.transform(starts, lambda i: F.slice("all", i, WINDOW)), _window)
    windows = lines.select("id", "part", "line", F.inline(cut))
    # The templates cost less than the classifier, so they choose what it reads.
    named = F.col("text").rlike(rf"\b({_names(NAMES)})\b") & reduce(or_, map(_confirmed, NOTICES))
    likely = named | reduce(or_, map(_mostly, NOTICES))
    scored = model.chances(windows.where(F.col("text").rlike(CUE)).where(likely)).where(F.col("chance") >= model.cutoff)
    confirmed = reduce(lambda rest, f: F.when(F.col("family") == f, _confirmed(f)).otherwise(rest), NOTICES, F.lit(False))
    found = scored.where(confirmed).groupBy("id", "part", "family").agg(F.collect_set(F.when(F.col("line") >= 0, F.col("line"))).alias("lines"))
    found = found.groupBy(F.col("id").alias("of")).agg(
        F.sort_array(F.collect_set("family")).alias("licences"), F.sum(F.greatest(F.size("lines"), F.lit(1))).alias("n_notices")
    )
    return base.select("id").join(found, F.col("id") == F.col("of"), "left").select(
        F.col("id").alias(id_col),
        F.coalesce("licences", F.array().cast("array<string>")).alias("licences"),
        F.coalesce("n_notices", F.lit(0)).alias("n_notices"),
    )
