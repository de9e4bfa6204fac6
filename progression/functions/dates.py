"""Lenient year-month-day parsing of date text.

The exports spell dates as ``yyyy-MM-dd`` but also unpadded (``2022-1-7``), with
a time suffix (``2021-08-03 04:00:00``), and occasionally as junk
(``2022-02-30``, ``NA``, ``07/09/2022``).  The rule kept here is: a 4-digit
year, a 1 or 2 digit month and a 1 or 2 digit day separated by dashes at the
start of the text; anything after is ignored; impossible dates and any other
text give null.  Spark's ``to_date`` with a pattern rejects both lenient forms
(and throws under ANSI mode), so the prefix is extracted and cast instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

YMD_PREFIX = r"^\d{4}-\d{1,2}-\d{1,2}"


def parse_ymd(col: str | Column) -> Column:
    """Parse date text leniently; null for anything that is not a real date.

    One regular-expression extract isolates the ``yyyy-m-d`` prefix (empty
    when the text does not start with one); Spark's string-to-date cast
    accepts 1 or 2 digit months and days, and ``try_cast`` turns impossible
    dates and the empty string into null.  Padded text, nearly all of it, is cast
    as it is: the expression costs several times as much as the cast.
    """
    c = F.col(col) if isinstance(col, str) else col
    padded = (F.length(c) == 10) & (F.substring(c, 5, 1) == "-") & (F.substring(c, 8, 1) == "-")
    return F.coalesce(F.when(padded, c.try_cast("date")), F.regexp_extract(c, YMD_PREFIX, 0).try_cast("date"))


def is_canonical_ymd(raw: str | Column, parsed: str | Column) -> Column:
    """True when the raw text is exactly the padded spelling of its parsed date."""
    r = F.col(raw) if isinstance(raw, str) else raw
    p = F.col(parsed) if isinstance(parsed, str) else parsed
    return F.coalesce(r == F.date_format(p, "yyyy-MM-dd"), F.lit(False))


def ymd_sql(col: str) -> str:
    """The same parsing rule as a DuckDB SQL expression over text column ``col``.

    Used by the SQL statements that state the expected result of a query.
    """
    return (
        f"TRY_CAST(CASE WHEN regexp_matches({col}, '^\\d{{4}}-\\d{{1,2}}-\\d{{1,2}}') THEN "
        f"regexp_extract({col}, '^(\\d{{4}})-(\\d{{1,2}})-(\\d{{1,2}})', 1) || '-' || "
        f"lpad(regexp_extract({col}, '^(\\d{{4}})-(\\d{{1,2}})-(\\d{{1,2}})', 2), 2, '0') || '-' || "
        f"lpad(regexp_extract({col}, '^(\\d{{4}})-(\\d{{1,2}})-(\\d{{1,2}})', 3), 2, '0') END AS DATE)"
    )
