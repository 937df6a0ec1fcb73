"""End-to-end jobs composed from the operators: each returns its main result and
performs its writes (snapshots, index files, catalogs, plans) under a given
output root.

Written outputs are read back before later steps use them, which cuts the
lineage and makes a rerun after a lost executor start from stored data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from archspark.functions.paths import basename, strip_leading
from archspark.functions.times import iso_utc
from archspark.operators import catalog as cat
from archspark.operators import indexes as idx
from archspark.operators import inventory as inv
from archspark.operators import ledger as led
from archspark.operators import naming
from archspark.operators import transfer as tr
from archspark.operators.common import with_global_order
from archspark.operators.listing import filter_data_files
from archspark.session import materialize
from archspark.sinks import writers
from archspark.sources.catalog import read_catalog
from archspark.sources.index import read_index
from archspark.sources.listing import read_listing, read_tree_listing

ARCHIVE_URL = "https://archive.example.org/"
OPEN_BUCKET = "s3://arx-open/"
STAGING_BUCKET = "s3://arx-staging/"
DATA_ROOT = "pub/data/"
LEDGER_COLUMNS = ["fullname", "filesize", "filename", "dataid", "base", "year", "start", "status"]


def _out(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


# ---------------------------------------------------------------- listing sync

def stamped_listing(listing: DataFrame, rules: DataFrame) -> DataFrame:
    """Data files of a parsed listing with dataset, template, start and year."""
    return naming.stamp_times(naming.resolve_datasets(filter_data_files(listing), rules))


def incoming_listing(listing: DataFrame, rules: DataFrame, lastdate) -> tuple[DataFrame, DataFrame]:
    """``(incoming, rejects)``: valid data files flagged 2 or 3, and rejected files.

    The times are read from the names once and stored: a filter on them would otherwise be pushed below
    their patterns, which then run again for every use of a field, and again for the rejects.
    """
    valid, rejects = naming.split_rejects(materialize(stamped_listing(listing, rules).drop("c")))
    flagged = led.flag_modified(valid, lastdate)
    return flagged.select("fullname", "filesize", "filename", "start", "dataid", "base", "year", "status"), \
        rejects


def next_ledger(ledger: DataFrame, listing: DataFrame, rules: DataFrame, lastdate) -> DataFrame:
    """The ledger after one complete listing (no writes)."""
    incoming, _ = incoming_listing(listing, rules, lastdate)
    return led.reconcile(ledger.select(*LEDGER_COLUMNS), incoming).select(*LEDGER_COLUMNS)


def sync_listing(ledger: DataFrame, listing_lines: DataFrame, rules: DataFrame, listing_file: str,
                 lastdate, listed_at, out_root: str) -> DataFrame:
    """Advance the ledger from one listing and record the run.

    Writes, each as a new numbered version under ``out_root``: the quarantined
    rejects, the next ledger, the dirty dataset-years (merged with the prior
    set) and the settings row with ``lastdate`` set to the listing's time.
    Returns the stored next ledger.
    """
    listing = read_listing(listing_lines, listing_file)
    incoming, rejects = incoming_listing(listing, rules, lastdate)
    writers.write_snapshot(rejects.select("line_id", "line", "fullname", "dataid", "reason", "year"),
                           _out(out_root, "rejects"))
    nxt = led.reconcile(ledger.select(*LEDGER_COLUMNS), incoming).select(*LEDGER_COLUMNS)
    saved = writers.write_snapshot(nxt, _out(out_root, "ledger")).first()["version"]
    stored = ledger.sparkSession.read.parquet(f"{_out(out_root, 'ledger')}/v={saved}")
    prior = writers.read_snapshot(ledger.sparkSession, _out(out_root, "dirty"))
    writers.write_snapshot(led.dirty_partitions(stored, prior=prior), _out(out_root, "dirty"))
    settings = ledger.sparkSession.createDataFrame(
        [(listing_file, listed_at)], "listing_file string, lastdate timestamp_ntz")
    writers.write_snapshot(settings, _out(out_root, "settings"))
    return stored


def quarantine_rejects(stamped: DataFrame, out_root: str) -> DataFrame:
    """Save the valid files of a stamped listing as ``valid`` and the others as ``rejects``; returns the rejects."""
    valid, rejects = naming.split_rejects(materialize(stamped))
    writers.write_snapshot(valid, _out(out_root, "valid"))
    writers.write_snapshot(rejects.select("line_id", "line", "fullname", "dataid", "reason", "year"),
                           _out(out_root, "rejects"))
    return writers.read_snapshot(stamped.sparkSession, _out(out_root, "rejects"))


# ---------------------------------------------------------------- bootstrap

def bootstrap_ledger(inventory: DataFrame, rules: DataFrame, report: str = "src-2026-04-02") -> DataFrame:
    """A first ledger from one inventory report: every resolvable, timed data file held."""
    objs = inventory.filter((F.col("report") == report) & F.col("is_latest"))
    objs = objs.filter(F.col("key").endswith(".cdf") | F.col("key").endswith(".nc"))
    files = objs.select(F.col("key").alias("fullname"), F.col("size").alias("filesize")).distinct()
    files = files.select(F.monotonically_increasing_id().alias("line_id"), "fullname", "filesize",
                         basename(F.col("fullname")).alias("filename"))
    stamped = naming.stamp_times(naming.resolve_datasets(files, rules))
    # A year is set exactly when the file has a start or is dateless (year 0).
    kept = stamped.filter(F.col("dataid").isNotNull() & F.col("year").isNotNull())
    return kept.select("fullname", "filesize", "filename", "dataid", "base", F.col("year").cast("int"),
                       "start", F.lit(0).alias("status"))


def publish_all(ledger: DataFrame, out_root: str, as_of, catalog: DataFrame | None = None) -> DataFrame:
    """Write every dataset-year index and the catalog of a ledger; returns the files written."""
    written = writers.write_index(idx.build_index(ledger), root=_out(out_root, "indexes/"))
    coverage = cat.dataset_coverage(ledger, as_of).withColumnRenamed("dataid", "id")
    writers.write_catalog(coverage, csv_path=_out(out_root, "catalog_csv"),
                          json_path=_out(out_root, "catalog_json"))
    return written


# ---------------------------------------------------------------- index publishing

def publish_indexes(ledger: DataFrame, out_root: str, full: bool = False,
                    dest_prefix: str = OPEN_BUCKET) -> DataFrame:
    """Rebuild the index of every dirty dataset-year; header-only files for emptied ones.

    Returns the rebuilt index rows.  The dirty set is cleared by writing an
    empty version of it.
    """
    dirty = led.dirty_partitions(ledger, statuses=(0, -1, 1) if full else (-1, 1))
    rows = idx.build_index(ledger, dest_prefix).join(dirty, ["dataid", "year"], "left_semi")
    bases = ledger.filter(F.col("dataid").isNotNull()).groupBy("dataid", "year") \
        .agg(F.min("base").alias("base"))
    emptied = dirty.join(rows.select("dataid", "year").distinct(), ["dataid", "year"], "left_anti") \
        .join(bases, ["dataid", "year"])
    writers.write_index(rows, root=_out(out_root, "indexes/"), empty=emptied)
    writers.write_snapshot(dirty.limit(0), _out(out_root, "dirty"))
    return rows.select(*idx.INDEX_COLUMNS)


def publish_catalog(ledger: DataFrame, catalog: DataFrame, as_of, out_root: str) -> DataFrame:
    """Recompute coverage of datasets with pending changes and write the catalog sorted by id."""
    dirty_ids = ledger.filter(F.col("status").isin(-1, 1)).select("dataid").distinct()
    coverage = cat.dataset_coverage(ledger, as_of, dirty=dirty_ids).withColumnRenamed("dataid", "id")
    renewed = ["start", "stop", "index", "modification"]
    current = read_catalog(catalog)
    fresh = coverage.select("id", F.struct(*renewed).alias("_new"))
    joined = current.join(fresh, "id", "full_outer")
    # A recomputed dataset takes all four values, the others keep theirs; the rest of every entry stays.
    merged = joined.select(*[
        F.when(F.col("_new").isNotNull(), F.col("_new")[c]).otherwise(F.col(c)).alias(c) if c in renewed
        else F.coalesce(c, F.lit("csv")).alias(c) if c == "indextype" else F.col(c) for c in current.columns])
    merged = materialize(merged)
    writers.write_catalog(merged, csv_path=_out(out_root, "catalog_csv"),
                          json_path=_out(out_root, "catalog_json"))
    return merged.select("id", "start", "stop", "index", "modification")


# ---------------------------------------------------------------- transfers

def transfer_pending(ledger: DataFrame, copy_results: DataFrame, out_root: str, cap_gb: float = 2000,
                     src: str = ARCHIVE_URL, copy: bool = False, dst: str = OPEN_BUCKET) -> tuple[DataFrame, DataFrame]:
    """Plan pending copies from ``src`` to ``dst`` under the cap, copy them, and mark confirmed copies as held.

    ``copy_results`` holds the outcomes of the copies (with ``copy`` true the
    copies are run now and their results used instead).  Returns the next
    ledger and the transfer summary.
    """
    plan = tr.plan_transfer(ledger, cap_gb)
    planned = tr.plan_copy(ledger.join(plan.select("fullname", "filesize"), ["fullname", "filesize"],
                                       "left_semi"), src=src, dst=dst)
    writers.write_snapshot(planned, _out(out_root, "plan"))
    if copy:
        copy_results = writers.copy_objects(
            planned.select("source", F.col("dest").alias("destination"))) \
            .withColumn("attempt_id", F.xxhash64("source", "finished_at"))
    writers.write_snapshot(copy_results, _out(out_root, "results"))
    # A path may be pending with several sizes, of which only some are planned: the others stay pending.
    planned_rows = plan.select("fullname", "filesize").distinct().withColumn("_planned", F.lit(True))
    copied = tr.copied_paths(copy_results, src).join(planned_rows, "fullname", "left_semi")
    marked = ledger.withColumn("_before", F.col("status")).join(planned_rows, ["fullname", "filesize"], "left")
    nxt = led.apply_results(marked, copied=copied).withColumn(
        "status", F.when((F.col("_before") == 1) & F.col("_planned").isNull(), 1).otherwise(F.col("status")))
    nxt = nxt.select("fullname", "filesize", "filename", "dataid", "base", "year", "start",
                     F.col("status").cast("int")).dropDuplicates(["fullname", "filesize", "status"])
    saved = writers.write_snapshot(nxt, _out(out_root, "ledger")).first()["version"]
    stored = ledger.sparkSession.read.parquet(f"{_out(out_root, 'ledger')}/v={saved}")
    return stored, tr.transfer_summary(copy_results, ledger, src)


# ---------------------------------------------------------------- deletes

def delete_candidates(ledger: DataFrame, data_root: str = DATA_ROOT) -> DataFrame:
    """Keys of files marked for deletion whose path is not also held or pending."""
    gone = ledger.filter(F.col("status") == -1).select("fullname").distinct()
    live = ledger.filter(F.col("status").isin(0, 1)).select("fullname").distinct()
    return gone.join(live, "fullname", "left_anti") \
        .select("fullname", strip_leading(F.col("fullname"), data_root).alias("key"))


def purge_plan(ledger: DataFrame, inventory: DataFrame, report: str = "dst-2026-04-02",
               size: int = 20000, per_wave: int = 8) -> DataFrame:
    """Every stored version of each deletable key, children first, in numbered batches."""
    keys = delete_candidates(ledger)
    versions = inventory.filter((F.col("report") == report) & ~F.col("key").endswith("/"))
    hits = versions.join(keys.select("key"), "key", "left_semi").select("key", "version_id").distinct()
    ordered = tr.deletion_order(hits)
    return tr.assign_batches(ordered, size, per_wave).select("key", "version_id", "ordinal", "batch", "wave")


def purge_deleted(ledger: DataFrame, inventory: DataFrame, out_root: str, bucket_uri: str,
                  dry_run: bool = True, remove=None) -> tuple[DataFrame, DataFrame]:
    """Write the delete plan, delete (dry run by default) and mark confirmed deletes -2.

    Every stored version has a result of its own, saved as ``delete_results``.
    A file is deleted only when all of its versions are.  ``remove(path, version_id)`` deletes one of them.
    """
    plan = purge_plan(ledger, inventory)
    saved = writers.write_snapshot(plan, _out(out_root, "delete_plan")).first()["version"]
    stored = ledger.sparkSession.read.parquet(f"{_out(out_root, 'delete_plan')}/v={saved}")
    results = writers.delete_objects(
        stored.select(F.concat(F.lit(bucket_uri), F.col("key")).alias("path"), "version_id"),
        dry_run=dry_run, remove=remove)
    writers.write_snapshot(results, _out(out_root, "delete_results"))
    gone = results.groupBy("path").agg(F.min("deleted").alias("all_gone")).filter("all_gone").select(
        F.substring(F.col("path"), len(bucket_uri) + 1, 1 << 30).alias("key"))
    done = delete_candidates(ledger).join(gone, "key", "left_semi").select("fullname")
    nxt = led.apply_results(ledger, deleted=done)
    writers.write_snapshot(nxt, _out(out_root, "ledger"))
    return stored, nxt


# ---------------------------------------------------------------- staging

def staged_index(files: DataFrame, copy_results: DataFrame, movelog: DataFrame) -> DataFrame:
    """Index rows of pending datasets' files whose latest copy succeeded.

    Repeated records of a name collapse; when they differ the greatest
    Length wins.  The datakey is the successful attempt's destination.
    """
    pending = cat.pending_datasets(files.select("dataid"), movelog)
    recs = files.join(pending, "dataid", "left_semi")
    recs = recs.groupBy("Name").agg(F.max_by(
        F.struct("dataid", "StartTime", "EndTime", "Length", "Checksum", "ChecksumAlgorithm"),
        F.struct("Length", "EndTime", "StartTime", "Checksum", "ChecksumAlgorithm", "dataid")).alias("r"))
    last = tr.latest_attempts(copy_results).filter(F.col("ok")) \
        .select(F.col("source").alias("Name"), "destination")
    j = recs.join(last, "Name")
    start = iso_utc(F.col("r.StartTime"))
    return j.select(F.col("r.dataid").alias("dataid"), F.year(start).cast("int").alias("year"),
                    start.alias("start"), iso_utc(F.col("r.EndTime")).alias("stop"),
                    F.col("destination").alias("datakey"), F.col("r.Length").alias("filesize"),
                    F.col("r.Checksum").alias("checksum"),
                    F.col("r.ChecksumAlgorithm").alias("checksum_algorithm"),
                    F.col("Name"))


STAGED_HEADER = "#start,key,filesize,stop,checksum,checksum_algorithm"


def stage_datasets(files: DataFrame, copy_results: DataFrame, movelog: DataFrame,
                   descriptions: DataFrame, out_root: str, run: str = "run", copy: bool = False,
                   src: str = ARCHIVE_URL) -> DataFrame:
    """Stage every pending dataset: its files, yearly indexes, a catalog stub and a move-log record each.

    ``copy_results`` holds the outcomes of earlier copies of the pending
    files.  With ``copy``, the files are copied from ``src`` to the staging
    area now, and these outcomes are saved and used instead.  The stub of a
    dataset is the JSON file that its move-log record names.  The log is
    saved whole, earlier records first.  Returns the staged index rows.
    """
    staging = _out(out_root, f"staging/{run}/")
    if copy:
        pending = cat.pending_datasets(files.select("dataid"), movelog)
        names = files.join(pending, "dataid", "left_semi").filter(F.col("Name").startswith(src)).select("Name").distinct()
        inside = strip_leading(F.substring(F.col("Name"), len(src) + 1, 1 << 30), DATA_ROOT)
        copy_results = writers.copy_objects(names.select(F.col("Name").alias("source"),
                                                         F.concat(F.lit(staging), inside).alias("destination"))) \
            .withColumn("attempt_id", F.xxhash64("source", "finished_at"))
        writers.write_snapshot(copy_results, _out(out_root, "results"))
    rows = materialize(staged_index(files, copy_results, movelog))
    roots = cat.dataset_roots(files.join(rows.select("dataid").distinct(), "dataid", "left_semi"), strip=src)

    def t(c):
        return F.coalesce(F.date_format(F.col(c), "yyyy-MM-dd'T'HH:mm:ss'Z'"), F.lit(""))

    lines = rows.join(roots, "dataid").select(
        F.concat(F.lit(staging), F.coalesce(F.col("top"), F.lit("unknown")), F.lit("/indices/"),
                 F.upper(F.col("dataid")), F.lit("_"), F.col("year").cast("string"), F.lit(".csv")).alias("path"),
        "dataid", "year",
        F.concat_ws(",", t("start"), F.col("datakey"), F.col("filesize").cast("string"), t("stop"),
                    F.coalesce(F.col("checksum"), F.lit("")),
                    F.coalesce(F.col("checksum_algorithm"), F.lit(""))).alias("line"),
        F.col("start").alias("_s"), F.col("datakey").alias("_k"))
    writers.write_grouped_text(lines, ["_s", "_k"], header=STAGED_HEADER)
    described = descriptions.select(F.col("Id").alias("id"), "Label")
    stubs = rows.groupBy("dataid").agg(F.min("start").alias("start"), F.max("stop").alias("stop")) \
        .join(roots, "dataid").join(described, F.col("dataid") == F.col("id"), "left")
    stub_json = F.to_json(F.struct(F.array(F.struct(
        F.col("dataid").alias("id"), F.col("Label").alias("title"),
        F.date_format("start", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("start"),
        F.date_format("stop", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("stop"),
        F.concat(F.lit(OPEN_BUCKET), F.col("top"), F.lit("/indices/")).alias("index"),
        F.lit("csv").alias("indextype"))).alias("catalog")))
    stubs = materialize(stubs.select("dataid", "root", "top", stub_json.alias("stub")))
    stub_path = F.concat(F.lit(staging), F.col("dataid"), F.lit("_stub.json"))
    writers.write_grouped_text(stubs.select(stub_path.alias("path"), "dataid", F.lit(None).cast("int").alias("year"),
                                            F.col("stub").alias("line")), [], header=None)
    # New records continue the log's sequence after its greatest seq.
    last_seq = movelog.agg(F.max("seq")).first()[0] or 0
    records = with_global_order(stubs, [F.col("dataid")], ordinal="_n")
    log = records.select(
        "dataid",
        F.concat(F.lit(OPEN_BUCKET), strip_leading(F.col("root"), DATA_ROOT), F.lit("/")).alias("destination"),
        F.concat(F.lit(staging), strip_leading(F.col("root"), DATA_ROOT), F.lit("/")).alias("staging"),
        F.substring(strip_leading(F.col("root"), DATA_ROOT), F.length("top") + 2, F.lit(1 << 30)).alias("subdir"),
        F.concat(F.lit(staging), F.col("top"), F.lit("/indices/")).alias("registryloc"),
        stub_path.alias("catalog_stub"), (F.col("_n") + F.lit(last_seq + 1)).alias("seq"))
    writers.write_snapshot(movelog.select(log.columns).unionByName(log), _out(out_root, "move_log"))
    return rows.drop("Name")


# ---------------------------------------------------------------- promotion

def promote_staged(index_lines: DataFrame, movelog: DataFrame, catalog: DataFrame,
                   staging_prefix: str = STAGING_BUCKET, open_prefix: str = OPEN_BUCKET
                   ) -> tuple[DataFrame, DataFrame]:
    """Relocate staged index rows, let them replace canonical dataset-years, extend the catalog.

    Returns ``(merged index rows, updated catalog)``.
    """
    rows = read_index(index_lines)
    staged = rows.filter(F.col("index_file").startswith(staging_prefix))
    canonical = rows.filter(~F.col("index_file").startswith(staging_prefix))
    moves = cat.compact_movelog(movelog).select("dataid", "staging", "destination")
    s = staged.join(moves, "dataid", "left")
    key = F.col("datakey")
    moved = F.when(key.startswith(open_prefix), key) \
        .when(F.col("staging").isNotNull() & key.startswith(F.col("staging")),
              F.concat(F.col("destination"), F.expr("substring(datakey, length(staging) + 1)"))) \
        .otherwise(key)
    s = s.withColumn("datakey", moved)
    cols = ["dataid", "year", "start", "stop", "datakey", "filesize"]
    replaced = canonical.join(s.select("dataid", "year").distinct(), ["dataid", "year"], "left_anti")
    merged = replaced.select(*cols).unionByName(s.select(*cols))
    top = F.regexp_extract(F.min("datakey"), r"^[^:/]+://[^/]+/([^/]+)/", 1)
    spans = s.groupBy("dataid").agg(F.min("start").alias("start"), F.max("start").alias("stop"),
                                    F.concat(F.lit(open_prefix), top, F.lit("/indices/")).alias("index")) \
        .withColumnRenamed("dataid", "id").withColumn("indextype", F.lit("csv"))
    current = read_catalog(catalog)
    updated = cat.merge_catalog(current, spans, [c for c in current.columns if c not in ("id", "start", "stop")])
    return merged, updated


def write_merged_indexes(merged: DataFrame, out_root: str, root_of_dataid: DataFrame) -> DataFrame:
    """Write merged index rows as one standard CSV per (dataid, year) under each dataset's folder."""
    lines = writers.index_line(merged).join(root_of_dataid, "dataid", "left").select(
        F.concat(F.lit(_out(out_root, "indexes/")), F.coalesce(F.col("top"), F.lit("unknown")),
                 F.lit("/indices/"), F.upper("dataid"), F.lit("_"), F.col("year").cast("string"),
                 F.lit(".csv")).alias("path"), "dataid", "year", "line",
        F.col("start").alias("_s"), F.col("datakey").alias("_k"))
    return writers.write_grouped_text(lines, ["_s", "_k"])


# ---------------------------------------------------------------- inventories and stations

def inventory_to_index(inventory: DataFrame, report: str = "src-2026-04-02") -> tuple[DataFrame, DataFrame]:
    """Yearly index rows of a report's latest data objects, and the rejected keys with a reason."""
    objs = inventory.filter((F.col("report") == report) & F.col("is_latest")) \
        .select("bucket", "key", "size").dropDuplicates(["key", "size"])
    rows = idx.index_from_inventory(objs)
    rows = idx.with_next_start(rows.drop("stop"), ["key", "filesize"])
    return rows.select(*idx.INDEX_COLUMNS, "key"), idx.inventory_rejects(objs)


STATION_GROUPS = (("global/", "STATIONS_GLOBAL"), ("station/", "STATIONS_SINGLE"))


def station_index(tree: DataFrame, prefix: str = "s3://arx-open/stations/") -> DataFrame:
    """Index rows of the station tree listing, dataset by top folder, each file once."""
    ds = F.lit(None).cast("string")
    for folder, dataid in reversed(STATION_GROUPS):
        ds = F.when(F.col("fullname").startswith(folder), F.lit(dataid)).otherwise(ds)
    files = tree.select("fullname", "filename", "filesize", ds.alias("_ds")).filter(F.col("_ds").isNotNull()) \
        .dropDuplicates(["fullname", "filesize"])
    return idx.index_from_tree(files, F.col("_ds"), prefix).dropDuplicates(["datakey"])


def ingest_station_files(listing_lines: DataFrame, out_root: str, tree_file: str = "stations_tree.txt",
                         prefix: str = "s3://arx-open/stations/", source: str | None = None) -> DataFrame:
    """Register station files: upload log, headerless yearly indexes and a catalog entry per dataset.

    With ``source``, the folder or URL that the tree was listed in, files are copied from there to
    ``prefix``.  The log says ``copied`` only for files whose copy succeeded.
    """
    from archspark.sources.listing import lines_of
    tree = read_tree_listing(lines_of(listing_lines, tree_file))
    rows = station_index(tree, prefix)
    log = rows.select(basename(F.col("datakey")).alias("filename"), "datakey",
                      F.col("filesize").cast("string").alias("metadata"), F.lit(False).alias("copied"))
    log = log.dropDuplicates(["datakey"])
    writers.write_snapshot(log, _out(out_root, "upload_log"))
    if source is not None:
        inside = F.substring(F.col("datakey"), len(prefix) + 1, 1 << 30)
        results = writers.copy_objects(rows.select(F.concat(F.lit(source), inside).alias("source"),
                                                   F.col("datakey").alias("destination")))
        done = results.filter("ok").select(F.col("destination").alias("datakey"))
        log = log.join(done.withColumn("_ok", F.lit(True)), "datakey", "left") \
            .withColumn("copied", F.coalesce("_ok", F.lit(False))).drop("_ok")
        writers.write_snapshot(log, _out(out_root, "upload_log"))
    lines = writers.index_line(rows).select(
        F.concat(F.lit(_out(out_root, "stations/indices/")), F.col("dataid"), F.lit("_"),
                 F.col("year").cast("string"), F.lit(".csv")).alias("path"),
        "dataid", "year", "line", F.col("start").alias("_s"), F.col("datakey").alias("_k"))
    writers.write_grouped_text(lines, ["_s", "_k"], header=None)
    entries = rows.groupBy("dataid").agg(F.min("start").alias("start"), F.max("stop").alias("stop")) \
        .select(F.col("dataid").alias("id"), "start", "stop",
                F.lit(prefix + "indices/").alias("index"), F.lit(None).cast("timestamp_ntz").alias("modification"))
    writers.write_catalog(entries, json_path=_out(out_root, "stations_catalog"))
    return rows
