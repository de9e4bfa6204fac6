"""Heuristic text-quality rules: one table of thresholds, compiled into one projection.

All measures and rules are built-in column expressions, so a scan, its filter on
``kept`` and everything between stay in one stage without Python or a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Frequent function words of languages in Latin script, a line or more for each.
STOP_WORDS = (
    "the of and to in a is that for it as was on be with by at or are from this not "
    "de la que el en y los se del las un por con no una su para es al lo como más "
    "le et les des du est dans qui par pour au sur pas plus ne ce il "
    "der die und den von zu das mit sich auf für ist im dem nicht ein eine als auch "
    "di che è per non il sono della con gli "  # Italian
    "o do da em um uma não os com mais "  # Portuguese
    "het een van en niet zijn op te voor met "  # Dutch and Afrikaans
    "och att det som på är av för den inte ikke og jeg til har "  # Swedish, Danish, Norwegian
    "ja on ei että se oli hän mutta kun ning oma aga "  # Finnish, Estonian
    "w z i na się nie jest że był była po przy "  # Polish
    "je v se že si by ale jako jsem sa som pri "  # Czech, Slovak
    "u da su za nije ili kao bio in ki ne pa "  # Croatian, Bosnian, Slovenian
    "az és hogy nem egy volt meg csak "  # Hungarian
    "și în cu nu este care din pe mai "  # Romanian
    "ve bir bu için ile çok daha ama gibi və "  # Turkish, Azerbaijani
    "yang dan di itu dengan untuk tidak ini dari ang ng sa mga "  # Indonesian, Malay, Tagalog
    "và của là có không được một trong cho những "  # Vietnamese
    "ir kad su iš tai un ar no kas bija "  # Lithuanian, Latvian
    "i amb els és eta da ez bat dhe të në një "  # Catalan, Basque, Albanian
    "ya wa na kwa ni katika agus an na ar yn y yr "  # Swahili, Irish, Welsh
    "og að er sem li ta u"  # Icelandic, Maltese
).split()

#: Letters of scripts that :data:`STOP_WORDS` does not cover, and of those written without gaps.
#: Both start with a range, since looking up the script of every letter is slow.
_OTHER_SCRIPT = r"[\x{370}-\x{10FFFF}&&[\p{L}&&[^\p{IsLatin}]]]+"
_NO_GAPS = r"[\x{E00}-\x{10FFFF}&&[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]]+"

_GAP = r"[\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Rule:
    """A measure must lie within [low, high]; None leaves that side open."""

    measure: str
    low: float | None = None
    high: float | None = None


#: Thresholds on the ratios that :func:`ratios` computes.
RULES = (
    Rule("mean_word_chars", 2.0, 18.0),
    Rule("symbols_per_word", high=0.10),
    Rule("exclamations_per_word", high=0.30),
    Rule("capital_share", high=0.50),
    Rule("stop_word_share", low=0.02),
    Rule("dup_line_share", high=0.60),
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column, width: int = 3) -> Column:
    """Number of words inside word windows that occur twice or more, the first included.

    Windows are sorted by hash, so equal ones are neighbours; the places of those
    are then walked in text order, each adding the words not yet counted.  This
    takes n log n steps for a text of n words.
    """
    last = F.size(words) - width
    windows = F.transform(
        F.sequence(F.lit(0), last),
        lambda i: F.struct(F.xxhash64(*[F.get(words, i + k) for k in range(width)]).alias("h"), i.alias("i")),
    )

    def places(s: Column) -> Column:
        same = lambda x, k: F.coalesce(F.get(s, k)["h"] == x["h"], F.lit(False))
        return F.sort_array(F.transform(F.filter(s, lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["i"]))

    start = F.struct(F.lit(-width).alias("at"), F.lit(0).alias("n"))
    covered = F.aggregate(
        let(F.sort_array(windows), places),
        start,
        lambda a, i: F.struct(i.alias("at"), (a["n"] + F.least(F.lit(width), i - a["at"])).alias("n")),
        lambda a: a["n"],
    )
    return F.when(last >= 1, covered).otherwise(0)


def measures(text: Column) -> Column:
    """Counts of a text as one struct; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    without = lambda pattern: F.length(text) - F.length(F.regexp_replace(text, pattern, ""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))

    def counted(words: Column) -> Column:
        joined = F.array_join(words, "")
        stops = F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(joined).cast("long").alias("word_chars"),
            without(r"[#*$%&|<>]+").cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
            let(lines, F.size).cast("long").alias("n_lines"),
            F.size(stops).cast("long").alias("n_stop_words"),
            without("!+").cast("long").alias("n_exclamations"),
            without(r"\p{Lu}+").cast("long").alias("n_capitals"),
            without(_OTHER_SCRIPT).cast("long").alias("n_other_script"),
            without(_NO_GAPS).cast("long").alias("n_no_gaps"),
        )

    return let(F.array_remove(F.split(text, _GAP, -1), ""), counted)


def running_words(m: Column) -> Column:
    """Words of a text, with two letters as one word in scripts written without gaps."""
    return m["n_words"] + F.floor(m["n_no_gaps"] / 2)


def ratios(m: Column) -> dict[str, Column]:
    """The ratios that rules refer to; 0 where the text has no words.

    The share of stop words is null, and so breaks no rule, where most letters
    belong to a script that the list does not cover.
    """
    per = lambda a, b: F.coalesce(F.try_divide(m[a], m[b]), F.lit(0.0))
    return {
        "mean_word_chars": F.coalesce(F.try_divide(m["word_chars"], running_words(m)), F.lit(0.0)),
        "symbols_per_word": per("n_symbols", "n_words"),
        "exclamations_per_word": per("n_exclamations", "n_words"),
        "capital_share": per("n_capitals", "word_chars"),
        "stop_word_share": F.when(2 * m["n_other_script"] <= m["word_chars"], per("n_stop_words", "n_words")),
        "dup_line_share": per("n_dup_lines", "n_lines"),
    }


def broken_rules(m: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Names of the measures outside their thresholds, in the table's order."""
    value = ratios(m)
    checks = []
    for r in rules:
        out = F.lit(False)
        if r.low is not None:
            out = out | (value[r.measure] < r.low)
        if r.high is not None:
            out = out | (value[r.measure] > r.high)
        checks.append(F.when(out, F.lit(r.measure)))
    return F.array_compact(F.array(*checks))


def assess(
    docs: DataFrame,
    text_col: str = "text",
    rules: tuple[Rule, ...] = RULES,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    result: str = "quality",
) -> DataFrame:
    """``docs`` with a struct ``result``: the counts, ``base_failed``, ``broken`` and ``kept``.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` % of them inside repeated three-word windows.
    ``broken`` lists violated rules; ``kept`` means neither applies.  A null or
    blank text has no words and so fails.  ``result`` replaces a column of that name.
    """

    def verdict(m: Column) -> Column:
        failed = (m["n_words"] < min_words) | (100 * m["n_repeat_words"] > max_repeat_percent * m["n_words"])
        broken = broken_rules(m, rules)
        names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
        return F.struct(
            *[m[n].alias(n) for n in names],
            failed.alias("base_failed"),
            broken.alias("broken"),
            (~failed & (F.size(broken) == 0)).alias("kept"),
        )

    return docs.withColumn(result, let(measures(F.col(text_col)), verdict))
