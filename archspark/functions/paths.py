"""Column expressions for object paths and URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_leading(col: Column, prefix: str) -> Column:
    """Remove a literal prefix only when the text starts with it."""
    if not prefix:
        return col
    return F.when(col.startswith(prefix), F.substring(col, len(prefix) + 1, 1 << 30)).otherwise(col)


def basename(col: Column) -> Column:
    """Text after the last '/'."""
    return F.substring_index(col, "/", -1)


def dirname(col: Column) -> Column:
    """Text before the last '/', or '' when there is none."""
    return F.regexp_extract(col, r"^(.*)/[^/]*$", 1)


def first_segment(col: Column) -> Column:
    """Text before the first '/'."""
    return F.substring_index(col, "/", 1)


def split_uri(col: Column) -> tuple[Column, Column]:
    """Bucket (between '://' and the next '/') and key (after that '/').

    A regex is used because URL parsers reject keys with spaces or '#'.
    """
    has = col.contains("://")
    bucket = F.when(has, F.regexp_extract(col, r"^[^:/]*://([^/]*)", 1))
    key = F.when(has, F.regexp_extract(col, r"^[^:/]*://[^/]*/?(.*)$", 1))
    return bucket, key
