"""Removal of what the archive no longer needs: datasets that upstream dropped, and staged files that have arrived.

The library deletes nothing by itself.  Each function takes ``remove(path, version_id)``, which deletes one stored object or
version in the caller's store, raises if it can't, and does nothing where the object is gone already.  It runs inside tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from archspark.functions.paths import strip_leading
from archspark.operators.catalog import compact_movelog
from archspark.plans.pipelines import DATA_ROOT
from archspark.session import materialize
from archspark.sinks import writers
from archspark.sinks.files import list_names
from archspark.sources.catalog import read_catalog

Remove = Callable[[str, "str | None"], None]


def _saved(df: DataFrame, root: str, name: str) -> DataFrame:
    """Adds ``df`` to what earlier runs saved under ``name`` and returns all of it."""
    writers.write_snapshot(df, f"{root.rstrip('/')}/{name}")
    return df.sparkSession.read.schema(df.schema).option("recursiveFileLookup", "true").parquet(f"{root.rstrip('/')}/{name}")


def _earlier(df: DataFrame, root: str, name: str) -> DataFrame:
    """What earlier runs saved under ``name``, with the columns of ``df``; no rows before the first run."""
    path = f"{root.rstrip('/')}/{name}"
    if not list_names(df.sparkSession, path):
        return df.limit(0)
    return df.sparkSession.read.schema(df.schema).option("recursiveFileLookup", "true").parquet(path)


def dropped_files(dropped: DataFrame, ledger: DataFrame, data_root: str = DATA_ROOT) -> DataFrame:
    """``(dataid, fullname, key)`` of every file of the dropped datasets, but for those that another dataset holds or awaits."""
    rows = ledger.select("dataid", "fullname", "status")
    live = rows.filter(F.col("status").isin(0, 1)).join(dropped, "dataid", "left_anti").select("fullname").distinct()
    files = rows.join(dropped, "dataid", "left_semi").select("dataid", "fullname").distinct().join(live, "fullname", "left_anti")
    return files.select("dataid", "fullname", strip_leading(F.col("fullname"), data_root).alias("key"))


def retire_datasets(catalog: DataFrame, descriptions: DataFrame, ledger: DataFrame, inventory: DataFrame, out_root: str,
                    remove: Remove, store: str = "s3://") -> DataFrame:
    """Deletes and deregisters every catalogued dataset that upstream no longer describes: ``(dataid, files, versions, bytes)``.

    All stored versions of a dataset's files go, in every bucket of the ``inventory``, with one result each in
    ``delete_results``; an error doesn't stop the others.  A file without a version left becomes -2 in the next ``ledger``.
    The yearly index files and the catalog entries of the datasets go as well.  All of this is written under ``out_root``.

    Versions that couldn't be deleted are tried again by the next run with the same ``out_root``, and deleted
    ones aren't touched twice.  A dataset that upstream describes again is left alone from then on.
    """
    described = descriptions.select(F.col("Id").alias("dataid")).distinct()
    gone_now = materialize(catalog.select(F.col("id").alias("dataid"), "index").join(described, "dataid", "left_anti"))
    dropped = materialize(gone_now.select("dataid").union(_earlier(gone_now.select("dataid"), out_root, "retired")).distinct()
                          .join(described, "dataid", "left_anti"))
    files = materialize(dropped_files(dropped, ledger))
    stored = (inventory.filter(~F.col("key").endswith("/")).join(files.select("key"), "key", "left_semi")
              .groupBy("bucket", "key", "version_id").agg(F.max("size").alias("size")))
    stored = materialize(stored.withColumn("path", F.concat(F.lit(store), "bucket", F.lit("/"), "key")))
    writers.write_snapshot(gone_now.select("dataid"), f"{out_root.rstrip('/')}/retired")

    results = materialize(stored.limit(0).select("path", "version_id", F.lit(True).alias("deleted"), F.lit("").alias("error")))
    same = F.col("path").eqNullSafe(F.col("_p")) & F.col("version_id").eqNullSafe(F.col("_v"))
    done = lambda rows: rows.filter("deleted").select(F.col("path").alias("_p"), F.col("version_id").alias("_v")).distinct()
    waiting = stored.join(done(_earlier(results, out_root, "delete_results")), same, "left_anti")
    results = writers.delete_objects(waiting, dry_run=False, remove=remove).select("path", "version_id", "deleted", "error")
    results = _saved(results, out_root, "delete_results")

    left = stored.join(done(results), same, "left_anti").select("key").distinct()
    emptied = files.join(left, "key", "left_anti").select("fullname").distinct().withColumn("_gone", F.lit(True))
    after = ledger.join(emptied, "fullname", "left").withColumn("status", F.when(F.col("_gone"), -2).otherwise(F.col("status")).cast("int"))
    writers.write_snapshot(after.select(ledger.columns).dropDuplicates(["fullname", "filesize", "status"]), f"{out_root.rstrip('/')}/ledger")

    years = ledger.select("dataid", "year").distinct().join(gone_now, "dataid")
    indexes = years.select(F.concat("index", F.upper("dataid"), F.lit("_"), F.col("year").cast("string"), F.lit(".csv")).alias("path"))
    writers.write_snapshot(writers.delete_objects(indexes, dry_run=False, remove=remove), f"{out_root.rstrip('/')}/index_results")
    entries = read_catalog(catalog).join(gone_now.select(F.col("dataid").alias("id")), "id", "left_anti")
    writers.write_catalog(entries, csv_path=f"{out_root.rstrip('/')}/catalog_csv", json_path=f"{out_root.rstrip('/')}/catalog_json")

    sizes = stored.groupBy("key").agg(F.count("*").alias("versions"), F.sum("size").alias("bytes"))
    totals = files.join(sizes, "key", "left").groupBy("dataid").agg(F.count("*").alias("files"), F.sum("versions").alias("versions"),
                                                                    F.sum("bytes").alias("bytes"))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return gone_now.select("dataid").distinct().join(totals, "dataid", "left").select("dataid", zero("files"), zero("versions"), zero("bytes"))


def clear_staging(movelog: DataFrame, files: DataFrame, inventory: DataFrame, out_root: str, remove: Remove, report: str,
                  source: str) -> DataFrame:
    """Clears the staging area of datasets that have arrived whole: ``(dataid, staging, files, arrived, cleared)``.

    A file has arrived when the inventory ``report`` of the open bucket lists it, with the size that the provider states if any.
    ``source`` is where the provider's file names begin.  Staged files of complete datasets are deleted, with one result
    each in ``clear_results``; ``not_arrived`` lists what the others still miss.  Both are written under ``out_root``.
    """
    current = compact_movelog(movelog).select("dataid", "staging", "destination")
    stored = (inventory.filter((F.col("report") == report) & F.col("is_latest")).select("key", "size").distinct())
    stated = files.select("dataid", "Name", "Length", strip_leading(F.col("Name"), source).alias("key")).distinct()
    stated = stated.join(current.select("dataid"), "dataid", "left_semi")
    arrived = F.coalesce(F.bool_or(F.col("size").isNotNull() & (F.col("Length").isNull() | (F.col("Length") == F.col("size")))), F.lit(False))
    found = materialize(stated.join(stored, "key", "left").groupBy("dataid", "Name", "key").agg(arrived.alias("arrived")))
    counts = found.groupBy("dataid").agg(F.count("*").alias("files"), F.count_if("arrived").alias("arrived"))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    rows = materialize(current.join(counts, "dataid", "left").select("dataid", "staging", "destination", zero("files"), zero("arrived"))
                       .withColumn("cleared", (F.col("files") > 0) & (F.col("files") == F.col("arrived"))))
    writers.write_snapshot(found.filter("NOT arrived").select("dataid", "Name"), f"{out_root.rstrip('/')}/not_arrived")
    # The staging folder repeats the destination's folders below that of its run.
    inside = F.regexp_replace("destination", "^[^:/]+://[^/]+/", "")
    run = F.when(F.endswith("staging", inside), F.left("staging", F.length("staging") - F.length(inside))).otherwise(F.col("staging"))
    staged = found.join(rows.filter("cleared").select("dataid", run.alias("run")), "dataid").select(F.concat("run", "key").alias("path")).distinct()
    writers.write_snapshot(writers.delete_objects(staged, dry_run=False, remove=remove), f"{out_root.rstrip('/')}/clear_results")
    return rows.select("dataid", "staging", "files", "arrived", "cleared")
