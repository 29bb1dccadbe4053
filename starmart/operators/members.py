"""Distinct rows and distinct dimension members."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def deduplicate(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Rows equal on ``cols`` (all columns by default) counted once; NULL equals NULL.

    A hash aggregate with a map-side partial step, so heavily repeated rows
    are collapsed before the shuffle.
    """
    if cols is None:
        return df.dropDuplicates()
    return df.select(*cols).dropDuplicates()


def distinct_members(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct values of ``cols``; a NULL value is a member of its own."""
    return df.select(*cols).distinct()
