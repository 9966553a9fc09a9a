"""Sort expressions. Nulls sort as the largest value, and strings sort by code point."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascending_order(*columns: str) -> list[Column]:
    """Return ascending sort keys for ``columns``, with nulls last."""
    return [F.asc_nulls_last(column) for column in columns]


def descending_order(column: str, *tie_breakers: str) -> list[Column]:
    """Return sort keys for ``column`` descending, then ``tie_breakers`` ascending."""
    return [F.desc_nulls_first(column), *ascending_order(*tie_breakers)]


def latest_first_order(columns: Iterable[str], time_col: str = "time") -> list[Column]:
    """Return sort keys for ``time_col`` descending, breaking ties on the other ``columns`` for a deterministic order."""
    return descending_order(
        time_col, *(column for column in columns if column != time_col)
    )
