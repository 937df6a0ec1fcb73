"""Registers image files by what their headers say."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from archspark.functions.times import iso_utc
from archspark.operators.catalog import OPEN_BUCKET, merge_catalog
from archspark.operators.content import harvest_fits_headers
from archspark.session import materialize
from archspark.sinks import writers


def image_times(headers: DataFrame) -> DataFrame:
    """``(path, filesize, dataid, start, reason)`` from harvested headers.

    The telescope names the dataset, with ``_`` for ``/``.  ``reason`` says why an image can't be registered.
    """
    telescope, taken = F.col("keywords")["TELESCOP"], F.col("keywords")["T_OBS"]
    start = iso_utc(taken)
    reason = F.coalesce("error", F.when(F.coalesce(telescope, F.lit("")) == "", "no telescope").when(start.isNull(), "no time"))
    return headers.select("path", "filesize", F.translate(telescope, "/", "_").alias("dataid"), start.alias("start"), reason.alias("reason"))


def register_images(images: DataFrame, catalog: DataFrame, out_root: str, bucket: str = OPEN_BUCKET) -> DataFrame:
    """Index rows of all images whose headers give telescope and time.

    Writes an index per dataset and year, the catalog entries of these datasets, new or widened, and the
    rejected images with the reason.
    """
    found = materialize(image_times(harvest_fits_headers(images, verify=False)))
    writers.write_snapshot(found.filter("reason IS NOT NULL").select("path", "reason"), f"{out_root}/rejects")
    rows = found.filter("reason IS NULL").select("dataid", F.year("start").alias("year"), "start", F.concat(F.lit(bucket), "path").alias("datakey"), "filesize")
    lines = writers.index_line(rows.withColumn("stop", F.col("start"))).withColumn(
        "path", F.concat(F.lit(f"{out_root}/indices/"), "dataid", F.lit("_"), "year", F.lit(".csv")))
    writers.write_grouped_text(lines, ["start", "datakey"])
    spans = rows.groupBy(F.col("dataid").alias("id")).agg(F.min("start").alias("start"), F.max("start").alias("stop")) \
        .withColumn("index", F.lit(f"{out_root}/indices/"))
    entries = merge_catalog(catalog.join(spans.select("id"), "id", "left_semi"), spans,
                            [c for c in catalog.columns if c not in ("id", "start", "stop")])
    writers.write_catalog(entries, csv_path=f"{out_root}/catalog_csv", json_path=f"{out_root}/catalog_json")
    return rows
