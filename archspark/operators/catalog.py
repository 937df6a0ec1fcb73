"""Dataset catalog: coverage from holdings, merges, staging bookkeeping.

Catalog tables have one row per dataset, so they are small next to the file
tables they summarise.  Coverage is a partial (map-side) aggregate over the
ledger; merges are full outer joins on the dataset id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from archspark.functions.paths import strip_leading
from archspark.functions.times import format_iso, iso_utc
from archspark.operators.common import latest_by, with_global_order

OPEN_BUCKET = "s3://arx-open/"
DATA_ROOT = "pub/data/"
ARCHIVE_URL = "https://archive.example.org/"
CATALOG_TIME_COLUMNS = ["start", "stop", "modification", "creation"]


def index_location(base: Column, bucket: str = OPEN_BUCKET, data_root: str = DATA_ROOT) -> Column:
    """``<bucket><first segment of base below the data root>/indices/``."""
    top = F.substring_index(strip_leading(base, data_root), "/", 1)
    return F.concat(F.lit(bucket), top, F.lit("/indices/"))


def dataset_coverage(ledger: DataFrame, as_of, dirty: DataFrame | list[str] | None = None,
                     bucket: str = OPEN_BUCKET) -> DataFrame:
    """Start, stop, index location and modification time per dataset of held files.

    Start is the least start and stop the greatest start over every held year;
    the least base locates the index folder.  ``dirty`` restricts the
    datasets (a list of ids or a one-column ``dataid`` table).
    """
    held = ledger.filter((F.col("status") == 0) & F.col("start").isNotNull() & (F.col("year") > 0))
    if dirty is not None:
        ids = dirty if isinstance(dirty, DataFrame) else \
            ledger.sparkSession.createDataFrame([(d,) for d in dirty], "dataid string")
        held = held.join(ids.select("dataid").distinct(), "dataid", "left_semi")
    agg = held.groupBy("dataid").agg(F.min("start").alias("start"), F.max("start").alias("stop"),
                                     F.min("base").alias("_base"))
    return agg.select("dataid", "start", "stop", index_location(F.col("_base"), bucket).alias("index"),
                      F.lit(as_of).cast("timestamp_ntz").alias("modification"))


def merge_catalog(catalog: DataFrame, updates: DataFrame, other_cols: list[str] | None = None) -> DataFrame:
    """Per id: entries of one side as they are; in both, the least start and
    greatest stop (non-NULL) and the catalog's other fields."""
    other_cols = other_cols if other_cols is not None else [
        c for c in catalog.columns if c not in ("id", "start", "stop") and c in updates.columns]
    c = catalog.select("id", "start", "stop", *other_cols).alias("c")
    u = updates.select("id", "start", "stop", *[
        F.col(x) if x in updates.columns else F.lit(None).cast(catalog.schema[x].dataType).alias(x)
        for x in other_cols]).alias("u")
    j = c.join(u, F.col("c.id") == F.col("u.id"), "full_outer")
    in_c = F.col("c.id").isNotNull()
    return j.select(
        F.coalesce("c.id", "u.id").alias("id"),
        F.least("c.start", "u.start").alias("start"),
        F.greatest("c.stop", "u.stop").alias("stop"),
        *[F.when(in_c, F.col("c." + x)).otherwise(F.col("u." + x)).alias(x) for x in other_cols])


def dataset_roots(files: DataFrame, strip: str = ARCHIVE_URL, data_root: str = DATA_ROOT) -> DataFrame:
    """Each dataset's common directory (whole segments, trailing year dropped) and its top.

    Directories are compared as arrays of segments; under that lexicographic
    order the common leading segments of all directories equal those of the
    least and greatest one, so two partial aggregates (min, max) suffice.
    """
    path = strip_leading(F.col("Name"), strip)
    dirs = files.select("dataid", F.split(F.regexp_extract(path, r"^(.*)/[^/]*$", 1), "/").alias("_d"))
    mm = dirs.groupBy("dataid").agg(F.min("_d").alias("_lo"), F.max("_d").alias("_hi"))
    lo, hi = F.col("_lo"), F.col("_hi")
    same = F.zip_with(lo, hi, lambda a, b: F.coalesce(a == b, F.lit(False)))
    # Number of leading equal segments: position of the first mismatch, minus one.
    first_diff = F.array_position(F.concat(same, F.array(F.lit(False))), F.lit(False))
    common = F.slice(lo, 1, (first_diff - 1).cast("int"))
    trimmed = F.when(F.element_at(common, -1).rlike(r"^\d{4}$"),
                     F.slice(common, 1, (F.size(common) - 1).cast("int"))).otherwise(common)
    root = F.array_join(trimmed, "/")
    df = mm.select("dataid", F.when(F.size(common) > 0, root).otherwise(F.lit("")).alias("root"))
    top = F.substring_index(strip_leading(F.col("root"), data_root), "/", 1)
    return df.select("dataid", "root", F.when(F.col("root").startswith(data_root), top).alias("top"))


def compact_movelog(log: DataFrame) -> DataFrame:
    """One record per dataset: greatest seq, then greatest destination, then staging."""
    cols = ["destination", "staging", "subdir", "registryloc", "catalog_stub", "seq"]
    out = latest_by(log, ["dataid"], [F.col("seq"), F.col("destination"), F.col("staging")], cols)
    return out.select("dataid", *cols)


def pending_datasets(ids: DataFrame, movelog: DataFrame) -> DataFrame:
    """Dataset ids (column ``dataid``) with no move-log record."""
    done = movelog.select("dataid").filter(F.col("dataid").isNotNull()).distinct()
    return ids.select("dataid").filter(F.col("dataid").isNotNull()).distinct() \
        .join(done, "dataid", "left_anti")


def select_datasets(ids: DataFrame, include: list[str] | None = None, exclude: list[str] | None = None,
                    limit: int | None = None) -> DataFrame:
    """Ids with an include prefix and no exclude prefix, numbered in byte order, first ``limit``."""
    df = ids.select("dataid")
    if include:
        cond = F.lit(False)
        for p in include:
            cond = cond | F.col("dataid").startswith(p)
        df = df.filter(cond)
    for p in exclude or []:
        df = df.filter(~F.col("dataid").startswith(p))
    # Byte order of UTF-8 text is Spark's binary string order.
    out = with_global_order(df, [F.col("dataid")])
    if limit is not None:
        out = out.filter(F.col("ordinal") < limit)
    return out.select("ordinal", "dataid")


def datasets_in_collection(catalog: DataFrame, name: str) -> DataFrame:
    """(id, index) of entries whose collections hold ``name``."""
    return catalog.filter(F.coalesce(F.array_contains("collections", F.lit(name)), F.lit(False))) \
        .select("id", "index")


def catalog_drift(catalog_ids: DataFrame, upstream_ids: DataFrame) -> DataFrame:
    """Ids upstream but not catalogued ('added') and catalogued but gone ('dropped')."""
    c = catalog_ids.select("id").filter(F.col("id").isNotNull()).distinct()
    u = upstream_ids.select("id").filter(F.col("id").isNotNull()).distinct()
    added = u.join(c, "id", "left_anti").withColumn("change", F.lit("added"))
    dropped = c.join(u, "id", "left_anti").withColumn("change", F.lit("dropped"))
    return added.unionByName(dropped)


def normalize_times(entries: DataFrame, cols: list[str] = CATALOG_TIME_COLUMNS,
                    style: str = "extended") -> DataFrame:
    """Mixed ISO time text rewritten as extended or compact ISO in UTC (NULL if unparsable)."""
    return entries.select(*[format_iso(iso_utc(F.col(c)), style).alias(c) if c in cols else F.col(c)
                            for c in entries.columns])


def attach_metadata(ids: DataFrame, catalog: DataFrame, described: DataFrame) -> DataFrame:
    """Catalog metadata per id: the whole catalog entry, else the provider's, else the id alone.

    ``catalog`` is :func:`read_catalog` output and ``described`` is
    :func:`read_dataset_descriptions` output; both have one row per id.
    """
    fields = ["title", "start", "stop", "contact"]
    want = ids.select(F.col("dataid").alias("id")).filter(F.col("id").isNotNull()).distinct()
    cat = catalog.select("id", F.struct(*fields).alias("_c"))
    prov = described.select("id", F.struct(*fields).alias("_p"))
    j = want.join(cat, "id", "left").join(prov, "id", "left")
    source = (F.when(F.col("_c").isNotNull(), F.lit("catalog"))
              .when(F.col("_p").isNotNull(), F.lit("provider")).otherwise(F.lit("none")))
    rec = F.when(F.col("_c").isNotNull(), F.col("_c")).otherwise(F.col("_p"))
    out = j.select("id", source.alias("source"), rec.alias("_r"))
    return out.select("id", "source", *[F.col("_r." + f).alias(f) for f in fields[:3]],
                      F.col("_r.contact").alias("contact"), F.lit("csv").alias("indextype")) \
        .select("id", "source", "title", "start", "stop", "contact", "indextype")
