"""Upstream file listings: whitespace listings, mirror CSVs and ``tree -sf`` output.

Listings arrive as text lines (a ``line_id``/``line`` table, or text files).
Parsing is pure column expressions; a gzip file is one task, so text
sources are repartitioned before any regex work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from archspark.functions.cast import try_cast

from archspark.functions.paths import basename, strip_leading
from archspark.functions.times import listing_time
from archspark.operators.common import spread


def lines_of(listing_lines: DataFrame, listing_file: str) -> DataFrame:
    """Lines of one listing file from a table of listing lines."""
    return listing_lines.filter(F.col("listing_file") == listing_file)


def read_listing_text(spark: SparkSession, path: str, partitions: int | None = None) -> DataFrame:
    """Text listing files as ``(line_id, listing_file, line)``.

    Gzip text is not splittable, so the lines are spread over ``partitions``
    tasks (default: the shuffle partition count) before parsing.
    """
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    df = spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_name").alias("listing_file"),
        F.col("value").alias("line"))
    return df.repartition(n)


def parse_listing(lines: DataFrame, csv: bool = False, strip_prefix: str = "") -> DataFrame:
    """Parse listing lines into ``line_id, mtime, filesize, fullname, filename, line``.

    Fields split on runs of white space, or on commas for CSV listings.  The
    last field is the path and the one before it the size; the first is the
    mtime only when there are more than three fields.

    ``explode`` hands each line's fields on as one value: later filters on the
    path stay above it, instead of splitting the line again for each condition.
    """
    line = F.col("line")
    if csv:
        fields = F.split(line, ",")
    else:
        fields = F.split(F.trim(line, F.lit(" \t\r\n")), r"\s+")
    lines = lines.select("line_id", "line", F.explode(F.array(fields)).alias("_fields"))
    fields = F.col("_fields")
    n = F.size(fields)
    last = F.element_at(fields, -1)
    fullname = F.when(last != "", strip_leading(last, strip_prefix))
    filesize = F.when(n >= 2, try_cast(F.element_at(fields, -2), "bigint"))
    mtime = F.when(n > 3, listing_time(F.element_at(fields, 1)))
    return lines.select(
        "line_id",
        mtime.alias("mtime"),
        filesize.alias("filesize"),
        fullname.alias("fullname"),
        basename(fullname).alias("filename"),
        line.alias("line"),
    )


def read_listing(listing_lines: DataFrame, listing_file: str, strip_prefix: str = "") -> DataFrame:
    """Parsed rows of one listing file; CSV splitting for names ending '.csv'."""
    return parse_listing(spread(lines_of(listing_lines, listing_file)),
                         csv=listing_file.endswith(".csv"), strip_prefix=strip_prefix)


def read_tree_listing(lines: DataFrame) -> DataFrame:
    """Files of ``tree -sf`` output: size in the last brackets, path as the last token."""
    line = F.col("line")
    is_file = line.rlike(r"\[.*\]")
    size = try_cast(F.regexp_replace(F.regexp_extract(line, r"\[([^\[\]]*)\][^\]]*$", 1), r"\s", ""),
                      "bigint")
    fullname = F.element_at(F.split(F.trim(line), " "), -1)
    return lines.filter(is_file).select(
        "line_id",
        size.alias("filesize"),
        fullname.alias("fullname"),
        basename(fullname).alias("filename"),
    )


def read_key_list(lines: DataFrame) -> DataFrame:
    """Key lists: key is the text before the first comma; the line is kept as metadata."""
    line = F.col("line")
    return lines.filter(F.trim(line, F.lit(" \t\r\n")) != "").select(
        F.substring_index(line, ",", 1).alias("key"),
        line.alias("metadata"),
    )
