"""Sinks: index files, catalogs, versioned snapshots, object copies and deletes.

Every writer is a Spark job whose tasks do the I/O and return one result row
per file or object.  Results are checkpointed once, so the side effects run
once per call even when the returned DataFrame is used several times.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from archspark.functions.paths import strip_leading
from archspark.functions.times import format_iso
from archspark.operators.common import with_global_order
from archspark.session import materialize
from archspark.sinks.files import StreamingFile, filesystem, list_names, write_whole

OPEN_BUCKET = "s3://arx-open/"
DATA_ROOT = "pub/data/"
INDEX_HEADER = "#start, stop, datakey, filesize"

WRITTEN_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("dataid", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("rows", T.LongType()),
])


def index_path(dataid, year, base, root: str = OPEN_BUCKET, short: bool = True,
               data_root: str = DATA_ROOT):
    """Column: ``<root><first segment | whole base>/indices/<ID>_<year>.csv``."""
    rel = strip_leading(base, data_root)
    folder = F.substring_index(rel, "/", 1) if short else rel
    return F.concat(F.lit(root), folder, F.lit("/indices/"), F.upper(dataid), F.lit("_"),
                    year.cast("string"), F.lit(".csv"))


def _write_grouped(header: str | None):
    """Task body: stream sorted (path, line) rows into one file per path."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        handle = None
        meta = None
        count = 0
        done = {"path": [], "dataid": [], "year": [], "rows": []}

        def finish():
            handle.close()
            done["path"].append(current)
            done["dataid"].append(meta[0])
            done["year"].append(meta[1])
            done["rows"].append(count)

        for batch in batches:
            cols = batch.to_pydict()
            for path, dataid, year, line in zip(cols["path"], cols["dataid"], cols["year"], cols["line"]):
                if path != current:
                    if handle is not None:
                        finish()
                    current, meta, count = path, (dataid, year), 0
                    handle = StreamingFile(path)
                    if header is not None:
                        handle.write(header + "\n")
                if line is not None:
                    handle.write(line + "\n")
                    count += 1
        if handle is not None:
            finish()
        yield pa.RecordBatch.from_pydict(done, schema=pa.schema([
            ("path", pa.string()), ("dataid", pa.string()), ("year", pa.int32()), ("rows", pa.int64())]))

    return run


def write_grouped_text(lines: DataFrame, order: list[str], header: str | None = INDEX_HEADER) -> DataFrame:
    """Write ``lines`` (path, dataid, year, line, order columns) as one file per path.

    Rows are hash-partitioned by path and sorted within partitions, so each
    file is streamed by one task in order and never held in memory.  A row
    with a NULL line makes a file with the header only; one with a NULL path
    belongs to no file.  Returns (path,
    dataid, year, rows), computed once.
    """
    spark = lines.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    prepared = (lines.filter(F.col("path").isNotNull()).repartition(n, "path")
                .sortWithinPartitions("path", F.col("line").isNull().desc(), *order)
                .select("path", "dataid", F.col("year").cast("int"), "line"))
    written = prepared.mapInArrow(_write_grouped(header), WRITTEN_SCHEMA)
    return materialize(written)


def index_line(df: DataFrame) -> DataFrame:
    """Adds ``line``: ``start,stop,datakey,filesize`` with times as ``YYYY-MM-DDTHH:MM:SSZ``."""
    return df.withColumn("line", F.concat_ws(",", format_iso(F.col("start")), format_iso(F.col("stop")),
                                             F.col("datakey"), F.col("filesize").cast("string")))


def write_index(index: DataFrame, root: str = OPEN_BUCKET, short: bool = True,
                empty: DataFrame | None = None, data_root: str = DATA_ROOT) -> DataFrame:
    """One CSV per (dataid, year) with the standard header, rows in filename order.

    ``index`` is :func:`build_index` output (with ``base, filename,
    fullname``).  ``empty`` lists (dataid, year, base) whose file must be
    written even without rows (a header-only index).  Files are replaced whole.
    """
    rows = index_line(index).select(
        index_path(F.col("dataid"), F.col("year"), F.col("base"), root, short, data_root).alias("path"),
        "dataid", "year", "line", "filename", "fullname")
    if empty is not None:
        blanks = empty.select(
            index_path(F.col("dataid"), F.col("year"), F.col("base"), root, short, data_root).alias("path"),
            "dataid", "year", F.lit(None).cast("string").alias("line"),
            F.lit(None).cast("string").alias("filename"), F.lit(None).cast("string").alias("fullname"))
        rows = rows.unionByName(blanks)
    return write_grouped_text(rows, ["filename", "fullname"])


def catalog_csv_lines(catalog: DataFrame) -> DataFrame:
    """``ordinal, id, line`` of the headerless catalog CSV, in id byte order."""
    def txt(c):
        return F.coalesce(c, F.lit(""))
    line = F.concat_ws(",", txt(F.col("id")), txt(format_iso(F.col("start"))), txt(format_iso(F.col("stop"))),
                       txt(F.col("index")), txt(format_iso(F.col("modification"))))
    df = catalog.select("id", line.alias("line"))
    return with_global_order(df, [F.col("id").asc_nulls_first(), F.col("line")]).select("ordinal", "id", "line")


CATALOG_KEYS = ["id", "index", "title", "start", "stop", "modification", "indextype", "filetype",
                "description", "resource", "creation", "citation", "contact", "about"]


def write_catalog(catalog: DataFrame, csv_path: str | None = None, json_path: str | None = None,
                  endpoint: str | None = None, name: str | None = None) -> DataFrame:
    """Write the catalog as a headerless CSV sorted by id and/or one JSON document.

    A catalog has one entry per dataset, so each form is one small file
    written by one task.  Returns the CSV lines with their ordinals.
    """
    lines = catalog_csv_lines(catalog)
    if csv_path is not None:
        lines = materialize(lines)
        (lines.orderBy("ordinal").select("line").coalesce(1)
         .write.mode("overwrite").text(csv_path))
    if json_path is not None:
        fields = []
        for k in CATALOG_KEYS:
            if k not in catalog.columns:
                continue
            c = F.col(k)
            if k in ("start", "stop", "modification", "creation"):
                c = format_iso(c)
            fields.append(c.alias(k))
        if "collections" in catalog.columns:
            fields.append(F.col("collections"))
        entries = F.array_sort(F.collect_list(F.struct(*fields)))
        doc = catalog.agg(entries.alias("catalog"))
        extra = [F.lit(endpoint).alias("endpoint")] if endpoint else []
        extra += [F.lit(name).alias("name")] if name else []
        doc = doc.select(F.to_json(F.struct(*extra, "catalog")).alias("value"))
        doc.coalesce(1).write.mode("overwrite").text(json_path)
    return lines


def _next_version(spark: SparkSession, root: str) -> int:
    versions = [int(n[2:]) for n in list_names(spark, root) if n.startswith("v=") and n[2:].isdigit()]
    return max(versions, default=0) + 1


def write_snapshot(df: DataFrame, root: str, fmt: str = "parquet") -> DataFrame:
    """Save ``df`` as version ``1 + latest`` under ``root`` (``root/v=N``), never overwriting.

    Returns one row (version, rows) counted from what was written.
    """
    spark = df.sparkSession
    version = _next_version(spark, root)
    target = f"{root.rstrip('/')}/v={version}"
    writer = df.write.mode("errorifexists")
    if fmt == "csv":
        writer.option("header", "true").csv(target)
        written = spark.read.option("header", "true").csv(target)
    else:
        writer.parquet(target)
        written = spark.read.parquet(target)
    rows = written.count()
    return spark.createDataFrame([(version, rows)], "version int, rows bigint")


def read_snapshot(spark: SparkSession, root: str, version: int | None = None) -> DataFrame | None:
    """The latest (or given) complete snapshot under ``root``; None when there is none."""
    if version is None:
        # A version without its success marker was cut off while it was written.
        versions = [int(n[2:]) for n in list_names(spark, root) if n.startswith("v=") and n[2:].isdigit()]
        version = next((v for v in sorted(versions, reverse=True)
                        if "_SUCCESS" in list_names(spark, f"{root.rstrip('/')}/v={v}")), 0)
    if version < 1:
        return None
    return spark.read.parquet(f"{root.rstrip('/')}/v={version}")


RESULT_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("destination", T.StringType()),
    T.StructField("ok", T.BooleanType()),
    T.StructField("nbytes", T.LongType()),
    T.StructField("seconds", T.DoubleType()),
    T.StructField("error", T.StringType()),
    T.StructField("finished_at", T.TimestampNTZType()),
])


def _source_chunks(uri: str, size: int = 8 << 20) -> Iterator[bytes]:
    """The bytes of a source, piece by piece, so that a large object never lies in memory whole."""
    if uri.startswith("http://") or uri.startswith("https://"):
        from urllib.request import urlopen
        with urlopen(uri, timeout=60) as resp:
            while chunk := resp.read(size):
                yield chunk
        return
    fs, path = filesystem(uri)
    with fs.open_input_stream(path) as src:
        while chunk := src.read(size):
            yield chunk


def _copy_task(retries: int, dry_run: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {k: [] for k in RESULT_SCHEMA.names}
            cols = batch.to_pydict()
            for src, dst in zip(cols["source"], cols["destination"]):
                began = time.monotonic()
                ok, nbytes, err = False, None, None
                for _ in range(max(1, retries)):
                    try:
                        if dry_run:
                            ok, nbytes, err = False, None, "not copied: dry run"
                        else:
                            nbytes = write_whole(dst, _source_chunks(src))
                            ok, err = True, None
                        break
                    except Exception as exc:  # each failure becomes a result row
                        ok, nbytes, err = False, None, f"{type(exc).__name__}: {exc}"
                out["source"].append(src)
                out["destination"].append(dst)
                out["ok"].append(ok)
                out["nbytes"].append(nbytes)
                out["seconds"].append(time.monotonic() - began)
                out["error"].append(err)
                out["finished_at"].append(datetime.now(timezone.utc).replace(tzinfo=None))
            yield pa.RecordBatch.from_pydict(out, schema=pa.schema([
                ("source", pa.string()), ("destination", pa.string()), ("ok", pa.bool_()),
                ("nbytes", pa.int64()), ("seconds", pa.float64()), ("error", pa.string()),
                ("finished_at", pa.timestamp("us"))]))
    return run


def copy_objects(plan: DataFrame, retries: int = 5, dry_run: bool = False,
                 concurrency: int | None = None) -> DataFrame:
    """Copy each ``source`` to ``destination``; one result row per file, computed once.

    ``concurrency`` bounds the number of copy tasks.  A failure is retried
    and then reported as a row; it never stops the other copies.  ``ok`` is
    true only for a file that was copied, so never in a dry run.
    """
    n = concurrency or int(plan.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    work = plan.select("source", "destination").repartition(n)
    return materialize(work.mapInArrow(_copy_task(retries, dry_run), RESULT_SCHEMA))


DELETE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("version_id", T.StringType()),
    T.StructField("deleted", T.BooleanType()),
    T.StructField("skipped", T.BooleanType()),
    T.StructField("error", T.StringType()),
])


def _delete_task(remove: Callable[[str, str | None], None] | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {k: [] for k in DELETE_SCHEMA.names}
            for uri, version in zip(batch.column("path").to_pylist(), batch.column("version_id").to_pylist()):
                skipped = uri is None or uri.endswith("/")
                deleted, err = False, None
                if not skipped and remove is not None:
                    try:
                        remove(uri, version)
                        deleted = True
                    except Exception as exc:  # reported per object; the rest continue
                        err = f"{type(exc).__name__}: {exc}"
                out["path"].append(uri)
                out["version_id"].append(version)
                out["deleted"].append(deleted)
                out["skipped"].append(skipped)
                out["error"].append(err)
            yield pa.RecordBatch.from_pydict(out, schema=pa.schema([
                ("path", pa.string()), ("version_id", pa.string()), ("deleted", pa.bool_()), ("skipped", pa.bool_()),
                ("error", pa.string())]))
    return run


def delete_objects(plan: DataFrame, dry_run: bool = True, concurrency: int | None = None,
                   remove: Callable[[str, str | None], None] | None = None) -> DataFrame:
    """Delete each ``path`` (directory markers ending '/' are skipped); one result row each.

    A plan with ``version_id`` deletes exactly those stored versions.
    ``remove(path, version_id)`` deletes one object, or one stored version of it, in
    the caller's store, and raises if it can't; it runs inside tasks.
    """
    if remove is None and not dry_run:
        raise ValueError("deleting needs a function that removes one object")
    n = concurrency or int(plan.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    version = F.col("version_id") if "version_id" in plan.columns else F.lit(None).cast("string").alias("version_id")
    work = plan.select("path", version).repartition(n)
    return materialize(work.mapInArrow(_delete_task(None if dry_run else remove), DELETE_SCHEMA))
