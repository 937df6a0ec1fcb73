"""Coverage of every dataset and year, kept up to date from the log of ledger versions.

A ledger row counts for a span of versions: from the one that wrote it up to the next one that wrote it again.
Each span is cut into blocks of 1, 2, 4, ... versions that begin at a multiple of their length, and rows are
added up by block.  The coverage at a version is then the sum over the few blocks that hold it, least and
greatest start included, which plain running totals can't give once files leave.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from archspark.session import materialize

COVERAGE = ["files", "bytes", "start", "stop"]


def _held_spans(log: DataFrame, newest: int) -> DataFrame:
    """``(pair, filesize, start, since, until)``: ledger rows while they are held, ``until`` being the first version without them."""
    written_again = F.lead("version").over(Window.partitionBy("row_id").orderBy("version", "change_id"))
    rows = log.withColumn("until", F.coalesce(written_again, F.lit(newest + 1)))
    return rows.filter("NOT removed AND status = 0 AND start IS NOT NULL AND year > 0 AND version < until").select(
        F.struct("dataid", F.col("year").cast("int").alias("year")).alias("pair"), "filesize", "start",
        F.col("version").alias("since"), "until")


def _blocks(levels: int) -> str:
    """SQL: the fewest blocks ``(level, place)`` that make up the versions from ``since`` to before ``until``."""
    ends = f"""transform(sequence(0, {levels}), level -> named_struct('level', level,
        'low', shiftright(since + shiftleft(1, level) - 1, level), 'high', shiftright(until, level)))"""
    return f"""filter(flatten(transform(filter({ends}, e -> e.low < e.high), e -> array(
        IF(e.low % 2 = 1, named_struct('level', e.level, 'place', e.low), NULL),
        IF(e.high % 2 = 1, named_struct('level', e.level, 'place', e.high - 1), NULL)))), b -> b IS NOT NULL)"""


def coverage_changes(log: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """``(version, dataid, year, files, bytes, start, stop)``: coverage wherever a version changed it.

    Held files with a start count.  Without any, files and bytes are 0, start and stop NULL.  ``known`` has
    earlier rows of this result, at least the last one of each dataset and year: only later versions are then
    looked at, and only datasets and years that they touch are added up.
    """
    newest = log.agg(F.max("version")).first()[0] or 0
    seen = 0 if known is None else known.agg(F.max("version")).first()[0] or 0
    spans = materialize(_held_spans(log, newest).filter(F.col("until") > seen))
    touched = spans.select("pair", F.explode(F.array("since", "until")).alias("version")) \
        .filter(F.col("version").between(seen + 1, newest)).distinct()
    pairs = touched.select("pair").distinct()
    levels = newest.bit_length()
    later = spans.join(pairs, "pair", "left_semi").withColumn("since", F.greatest("since", F.lit(seen + 1)))
    sums = later.select("pair", "filesize", "start", F.explode(F.expr(_blocks(levels))).alias("block")).groupBy("pair", "block").agg(
        F.count(F.lit(1)).alias("files"), F.sum("filesize").alias("bytes"), F.min("start").alias("start"), F.max("start").alias("stop"))
    holding = f"transform(sequence(0, {levels}), level -> named_struct('level', level, 'place', shiftright(version, level)))"
    found = touched.withColumn("block", F.explode(F.expr(holding))).join(sums, ["pair", "block"], "left").groupBy("pair", "version").agg(
        F.coalesce(F.sum("files"), F.lit(0)).alias("files"), F.sum("bytes").alias("bytes"),
        F.min("start").alias("start"), F.max("stop").alias("stop"))
    found = found.withColumn("bytes", F.when(F.col("files") == 0, 0).otherwise(F.col("bytes")))
    if known is not None:
        found = found.unionByName(known.select(F.struct("dataid", "year").alias("pair"), "version", *COVERAGE).join(pairs, "pair", "left_semi"))
    before = F.lag(F.struct(*COVERAGE)).over(Window.partitionBy("pair").orderBy("version"))
    none = F.expr("named_struct('files', 0L, 'bytes', 0L, 'start', cast(NULL AS timestamp_ntz), 'stop', cast(NULL AS timestamp_ntz))")
    return found.withColumn("before", F.coalesce(before, none)) \
        .filter((F.col("version") > seen) & ~F.struct(*COVERAGE).eqNullSafe(F.col("before"))) \
        .select("version", "pair.dataid", "pair.year", *COVERAGE)
