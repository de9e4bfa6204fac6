"""Prediction quality bands used by the diagnostic tables.

The label has no default branch: an error strictly between 0 and 1 gets null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Quality labels in display order (error 0, error 1, error above 1).
QUALITY_LABELS = ["Good", "Diff = 1", "Diff > 1"]


def quality_label(actual, predicted) -> Column:
    a = F.col(actual) if isinstance(actual, str) else actual
    p = F.col(predicted) if isinstance(predicted, str) else predicted
    err = F.abs(a - p)
    return (
        F.when(err == 0, F.lit(QUALITY_LABELS[0]))
        .when(err == 1, F.lit(QUALITY_LABELS[1]))
        .when(err > 1, F.lit(QUALITY_LABELS[2]))
    )


def quality_order(label) -> Column:
    """1, 2, 3 for the labels in display order; null for a null label."""
    c = F.col(label) if isinstance(label, str) else label
    pos = F.array_position(F.array(*[F.lit(x) for x in QUALITY_LABELS]), c)
    return F.when(pos > 0, pos.cast("int"))


def with_quality(df: DataFrame, actual: str = "level", predicted: str = "calculated_level") -> DataFrame:
    """Add ``quality`` and ``quality_order`` columns."""
    return df.withColumn("quality", quality_label(actual, predicted)).withColumn(
        "quality_order", quality_order("quality")
    )
