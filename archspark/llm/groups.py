"""Joins rows with what is known of their groups, when one group may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = 1000  # a group with more than this part of all rows counts as large, so fewer than PARTS groups are


def join_groups(rows: DataFrame, groups: DataFrame, on: list[str], size: str) -> DataFrame:
    """``rows`` with the columns of their group.  ``groups`` has each key once; ``size`` is its number of rows.

    Large groups, of which there are fewer than PARTS, are broadcast, so that their rows stay where they are.  The
    others meet in a shuffle, where none weighs much.  Rows without a group go.  Both tables are read twice.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    large = F.col(size) * PARTS > total
    big = F.broadcast(groups.filter(large))
    rest = rows.join(F.broadcast(groups.filter(large).select(on)), on, "left_anti").join(groups.filter(~large), on)
    return rows.join(big, on).unionByName(rest)
