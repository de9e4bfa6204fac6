"""Column expressions used throughout the library (all JVM-side built-ins)."""

from progression.functions.dates import parse_ymd, is_canonical_ymd
from progression.functions.labels import (
    QUALITY_LABELS,
    quality_label,
    quality_order,
    with_quality,
)

__all__ = [
    "parse_ymd",
    "is_canonical_ymd",
    "QUALITY_LABELS",
    "quality_label",
    "quality_order",
    "with_quality",
]
