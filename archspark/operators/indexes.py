"""Time indexes: which file covers which span, per dataset and year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from archspark.functions.cast import try_cast

from archspark.functions.paths import basename, split_uri, strip_leading
from archspark.functions.times import iso_utc, make_utc
from archspark.operators.common import latest_by
from archspark.session import materialize
from archspark.sources.index import split_index_lines

OPEN_BUCKET = "s3://arx-open/"
DATA_ROOT = "pub/data/"
ARCHIVE_DATA_URL = "https://archive.example.org/pub/data/"
INDEX_COLUMNS = ["dataid", "year", "start", "stop", "datakey", "filesize"]
ISO_FIELD = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z?$"


def with_next_start(df: DataFrame, order: list[str]) -> DataFrame:
    """``stop`` = next row's start within (dataid, year) in ``order``; the last keeps its own.

    Rows are range-partitioned in that order, so one large dataset-year spans
    several slices.  The window runs inside each slice; a slice's last row
    takes the first start of the dataset-year's next slice, from a table with
    one row per dataset-year and slice.  The slices are stored once, because
    their sampled bounds could differ on recomputation.
    """
    group = ["dataid", "year"]
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = materialize(df.repartitionByRange(parts, *group, *order).withColumn("_slice", F.spark_partition_id()))
    firsts = rows.groupBy(*group, "_slice").agg(F.min_by("start", F.struct(*order, "start")).alias("_first"))
    following = firsts.select(*[F.col(c).alias("_" + c) for c in group], F.col("_slice").alias("_at"),
                              F.lead("_first").over(Window.partitionBy(*group).orderBy("_slice")).alias("_next"))
    inside = Window.partitionBy(*group, "_slice").orderBy(*order, "start")
    led = rows.withColumn("_lead", F.lead(F.struct("start")).over(inside))
    same = (F.col("_slice") == F.col("_at")) & F.col("dataid").eqNullSafe(F.col("_dataid")) \
        & F.col("year").eqNullSafe(F.col("_year"))
    return led.join(following, same, "left").withColumn(
        "stop", F.coalesce(F.when(F.col("_lead").isNull(), F.col("_next")).otherwise(F.col("_lead.start")), "start")) \
        .drop("_slice", "_lead", "_next", "_at", "_dataid", "_year")


def build_index(ledger: DataFrame, dest_prefix: str = OPEN_BUCKET) -> DataFrame:
    """Index rows of held files; keeps ``base, filename, fullname`` for writing."""
    held = ledger.filter((F.col("status") == 0) & F.col("start").isNotNull() & (F.col("year") > 0))
    held = held.select("dataid", "year", "start", "filesize", "base", "filename", "fullname",
                       F.concat(F.lit(dest_prefix), strip_leading(F.col("fullname"), DATA_ROOT))
                       .alias("datakey"))
    return with_next_start(held, ["filename", "fullname"]).select(
        *INDEX_COLUMNS, "base", "filename", "fullname")


def index_gaps(index_rows: DataFrame, factor: float = 3.0) -> DataFrame:
    """Index rows whose step to the next file is more than ``factor`` times the
    dataset's usual step: likely missing files.

    ``index_rows`` are :func:`build_index` rows (``dataid, year, start, stop``,
    stop being the next file's start).  Steps of zero (a year's last file,
    files sharing a start) are not steps.  The usual step, ``cadence_seconds``,
    is the approximate median step of the dataset: a bounded-memory quantile
    sketch with map-side partial aggregation, so a dataset holding a large
    share of the files never gathers its steps in one task.  The steps and
    the one-row-per-dataset cadences are stored once, so that Spark knows their
    size when it picks the join.
    """
    gap = F.unix_seconds(F.col("stop").cast("timestamp")) - F.unix_seconds(F.col("start").cast("timestamp"))
    steps = materialize(index_rows.select("dataid", "year", "start", "stop", gap.alias("gap_seconds"))
                        .filter(F.col("gap_seconds") > 0))
    cadence = materialize(steps.groupBy("dataid").agg(F.percentile_approx("gap_seconds", 0.5).alias("cadence_seconds")))
    joined = steps.join(cadence, "dataid")
    return joined.filter(F.col("gap_seconds") > F.lit(factor) * F.col("cadence_seconds")).select(
        "dataid", "year", "start", "stop", "gap_seconds", "cadence_seconds")


def _is_iso(c: Column) -> Column:
    parsed = F.try_to_timestamp(F.regexp_replace(c, "Z$", ""), F.lit("yyyy-MM-dd'T'HH:mm:ss"))
    return c.rlike(ISO_FIELD) & parsed.isNotNull()


def _row_checks(df: DataFrame) -> DataFrame:
    f = F.col("fields")
    good_row = _is_iso(F.get(f, 0)) & _is_iso(F.get(f, 1)) & F.get(f, 2).startswith("s3://")
    return df.withColumn("_full", F.col("n") >= 3).withColumn("_ok", good_row)


def validate_index(index_lines: DataFrame) -> DataFrame:
    """Per index file: data rows, short rows, and ``good`` when every full row is well formed.

    A full row has at least three comma fields: two ISO times, then an
    ``s3://`` key.  Shorter rows are counted but do not fail the file.
    """
    df = _row_checks(split_index_lines(index_lines))
    per_file = df.groupBy("index_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~F.col("_full")).alias("short_rows"),
        F.bool_and(F.when(F.col("_full"), F.col("_ok"))).alias("good"))
    files = index_lines.select("index_file").distinct()
    return files.join(per_file, "index_file", "left").select(
        "index_file", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("short_rows", F.lit(0)).cast("bigint").alias("short_rows"),
        F.coalesce("good", F.lit(True)).alias("good"))


def repair_index(index_lines: DataFrame) -> DataFrame:
    """Rows of every index file in the standard (start, stop, key, size) field order.

    Files failing validation are read as (start, key, size, stop) and rows
    under four fields are dropped; passing files are emitted unchanged.
    Adds ``good`` (the file verdict) for callers that report totals.
    """
    verdict = validate_index(index_lines).select("index_file", "good")
    df = split_index_lines(index_lines).join(verdict, "index_file")
    f = F.col("fields")
    bad = ~F.col("good")
    out = df.filter(F.col("good") | (F.col("n") >= 4)).select(
        "index_file", "line_no", "good",
        F.get(f, 0).alias("start"),
        F.when(bad, F.get(f, 3)).otherwise(F.get(f, 1)).alias("stop"),
        F.when(bad, F.get(f, 1)).otherwise(F.get(f, 2)).alias("datakey"),
        F.when(bad, F.get(f, 2)).otherwise(F.get(f, 3)).alias("filesize"))
    return out


def repair_report(index_lines: DataFrame) -> DataFrame:
    """Per file: verdict, whether it was rewritten, rows kept and rows dropped."""
    verdict = validate_index(index_lines)
    kept = repair_index(index_lines).groupBy("index_file").agg(F.count(F.lit(1)).alias("kept"))
    j = verdict.join(kept, "index_file", "left")
    kept_n = F.coalesce(F.col("kept"), F.lit(0)).cast("bigint")
    return j.select(
        "index_file", "good", (~F.col("good")).alias("repaired"),
        kept_n.alias("rows"),
        F.when(F.col("good"), F.lit(0)).otherwise(F.col("rows") - kept_n).cast("bigint").alias("dropped"))


def index_from_inventory(objects: DataFrame) -> DataFrame:
    """Index rows of ``.cdf`` objects; dataset from the folders before ``l2``.

    Start is the first 14-digit run of the name, else ``_YYYYMMDD_`` at
    midnight; the year is the last four-digit folder, else the start's.
    Rows without a time or dataset are dropped; :func:`inventory_rejects`
    gives them with a reason.
    """
    return _inventory_index(objects).filter(F.col("reason").isNull()).select(*INDEX_COLUMNS, "key")


def _inventory_index(objects: DataFrame) -> DataFrame:
    key = F.col("key")
    name = basename(key)
    d14 = F.regexp_extract(name, r"(\d{14})", 1)

    def part(s, a, n):
        return F.substring(s, a, n).cast("int")

    t14 = F.when(d14 != "", make_utc(part(d14, 1, 4), part(d14, 5, 2), part(d14, 7, 2),
                                     part(d14, 9, 2), part(d14, 11, 2), part(d14, 13, 2)))
    d8 = F.regexp_extract(name, r"_(\d{8})_", 1)
    zero = F.lit(0)
    t8 = F.when(d8 != "", make_utc(part(d8, 1, 4), part(d8, 5, 2), part(d8, 7, 2), zero, zero, zero))
    start = F.coalesce(t14, t8)
    segs = F.split(key, "/")
    dirs = F.slice(segs, 1, F.size(segs) - 1)
    l2 = F.array_position(dirs, "l2").cast("int")
    ds = F.when(l2 > 2, F.upper(F.array_join(F.slice(dirs, 2, l2 - 2), "_")))
    years = F.filter(dirs, lambda s: s.rlike(r"^\d{4}$"))
    year = F.coalesce(try_cast(F.try_element_at(years, F.lit(-1)), "int"), F.year(start))
    reason = F.when(start.isNull(), F.lit("no time")).when(ds.isNull(), F.lit("no dataset"))
    return objects.filter(key.endswith(".cdf")).select(
        ds.alias("dataid"), year.cast("int").alias("year"), start.alias("start"), start.alias("stop"),
        F.concat(F.lit("s3://"), F.col("bucket"), F.lit("/"), key).alias("datakey"),
        F.col("size").alias("filesize"), key.alias("key"), reason.alias("reason"))


def inventory_rejects(objects: DataFrame) -> DataFrame:
    """Keys left out of :func:`index_from_inventory`, with a reason."""
    return _inventory_index(objects).filter(F.col("reason").isNotNull()).select("key", "reason")


def index_from_tree(tree: DataFrame, dataid: str | Column,
                    prefix: str = "s3://arx-open/stations/") -> DataFrame:
    """Index rows from tree-listing names that begin ``YYYYMMDD`` and an optional hour."""
    name = F.col("filename")
    m = F.regexp_extract(name, r"^(\d{8})(\d{2})?", 1)
    hh = F.regexp_extract(name, r"^(\d{8})(\d{2})?", 2)
    zero = F.lit(0)
    start = F.when(m != "", make_utc(F.substring(m, 1, 4).cast("int"), F.substring(m, 5, 2).cast("int"),
                                     F.substring(m, 7, 2).cast("int"),
                                     F.when(hh != "", hh.cast("int")).otherwise(zero), zero, zero))
    ds = F.lit(dataid) if isinstance(dataid, str) else dataid
    df = tree.select(ds.alias("dataid"), start.alias("start"), "fullname", "filesize")
    return df.filter(F.col("start").isNotNull()).select(
        "dataid", F.year("start").alias("year"), "start", F.col("start").alias("stop"),
        F.concat(F.lit(prefix), F.col("fullname")).alias("datakey"), "filesize")


def index_from_descriptions(files: DataFrame, copied: DataFrame,
                            strip_uri: str = ARCHIVE_DATA_URL, dest: str = OPEN_BUCKET) -> DataFrame:
    """Index rows with the provider's own start and stop for successfully copied files.

    ``copied`` holds the ``source`` of every file whose latest copy attempt
    succeeded.  Repeated records of a name collapse to the one with the
    greatest length.
    """
    recs = latest_by(files, ["Name"], [F.col("Length"), F.col("EndTime"), F.col("Checksum")],
                     ["dataid", "StartTime", "EndTime", "Length", "Checksum", "ChecksumAlgorithm"])
    ok = recs.join(copied.select(F.col("source").alias("Name")).distinct(), "Name", "left_semi")
    start = iso_utc(F.col("StartTime"))
    return ok.select(
        "dataid", F.year(start).alias("year"), start.alias("start"),
        iso_utc(F.col("EndTime")).alias("stop"),
        F.concat(F.lit(dest), strip_leading(F.col("Name"), strip_uri)).alias("datakey"),
        F.col("Length").alias("filesize"), F.col("Checksum").alias("checksum"),
        F.col("ChecksumAlgorithm").alias("checksum_algorithm"))


def relocate_keys(rows: DataFrame, old: str, new: str, col: str = "datakey") -> DataFrame:
    """Swap a literal leading location prefix and add ``bucket`` and ``key``."""
    c = F.col(col)
    moved = F.when(c.startswith(old), F.concat(F.lit(new), F.substring(c, len(old) + 1, 1 << 30))) \
        .otherwise(c)
    df = rows.withColumn(col, moved)
    bucket, key = split_uri(F.col(col))
    return df.withColumn("bucket", bucket).withColumn("key", key)


def apply_drop_list(rows: DataFrame, drops: DataFrame, root: str = OPEN_BUCKET) -> DataFrame:
    """Rows whose key matches no drop; relative drops are qualified with ``root`` first."""
    d = F.col("drop")
    qualified = drops.select(F.when(d.contains("://"), d).otherwise(F.concat(F.lit(root), d))
                             .alias("datakey")).distinct()
    return rows.join(qualified, "datakey", "left_anti")


def verify_index_objects(rows: DataFrame, objects: DataFrame, bucket_uri: str = OPEN_BUCKET) -> DataFrame:
    """Index rows whose object is missing or has only empty copies."""
    sizes = objects.groupBy(F.concat(F.lit(bucket_uri), F.col("key")).alias("datakey")).agg(
        F.max("size").alias("_max"))
    j = rows.join(sizes, "datakey", "left")
    problem = F.when(F.col("_max").isNull(), F.lit("missing")).when(F.col("_max") == 0, F.lit("empty"))
    return j.withColumn("problem", problem).filter(F.col("problem").isNotNull()).drop("_max")


def stale_indexes(published: DataFrame, expected: DataFrame) -> DataFrame:
    """Published rows not expected ('extra') and expected rows not published ('missing').

    Compared as bags over dataset-years that the published index covers.
    """
    cols = ["dataid", "year", "datakey", "filesize", "start", "stop"]
    pub = published.select(*cols)
    years = pub.select("dataid", "year").distinct()
    exp = expected.select(*cols).join(years, ["dataid", "year"], "left_semi")
    extra = pub.exceptAll(exp).withColumn("change", F.lit("extra"))
    missing = exp.exceptAll(pub).withColumn("change", F.lit("missing"))
    return extra.unionByName(missing).select("dataid", "year", "datakey", "change")


def find_files(ledger: DataFrame, catalog: DataFrame, collection: str | None, begin, end,
               dest_prefix: str = OPEN_BUCKET) -> DataFrame:
    """Held files of a collection's datasets whose span meets ``[begin, end)``, with the keys to read them from.

    A file lasts until its dataset-year's next file starts.  ``collection`` None means every catalog entry.
    """
    if collection is not None:
        catalog = catalog.filter(F.array_contains("collections", F.lit(collection)))
    held = ledger.filter((F.col("status") == 0) & F.col("start").isNotNull() & (F.col("year") > 0)) \
        .select("entry_id", "dataid", "year", "start", "filename", "fullname", "filesize") \
        .join(catalog.select(F.col("id").alias("dataid"), "title"), "dataid")
    begin, end = F.lit(begin).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")
    rows = with_next_start(held, ["filename", "fullname", "filesize", "entry_id"])
    return rows.filter((F.col("start") < end) & ((F.col("start") >= begin) | (F.col("stop") > begin))).select(
        "entry_id", "dataid", "title", "start", "stop",
        F.concat(F.lit(dest_prefix), strip_leading(F.col("fullname"), DATA_ROOT)).alias("datakey"), "filesize")
