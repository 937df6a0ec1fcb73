"""Casts that give NULL instead of failing under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def try_cast(col: Column | str, type_name: str) -> Column:
    """``TRY_CAST(col AS type_name)``."""
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast(type_name)
