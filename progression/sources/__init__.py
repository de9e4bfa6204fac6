"""Readers for the study's raw tables and the downloaded export archives."""

from progression.sources.tables import (
    LEVELS,
    USAGE,
    ARCHIVES,
    table_path,
    read_table,
    read_levels,
    read_usage,
    read_archives,
    typed_levels,
    typed_usage,
)

__all__ = [
    "LEVELS",
    "USAGE",
    "ARCHIVES",
    "table_path",
    "read_table",
    "read_levels",
    "read_usage",
    "read_archives",
    "typed_levels",
    "typed_usage",
]
