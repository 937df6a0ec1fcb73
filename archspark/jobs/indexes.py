"""Jobs over time indexes: reading, validating, repairing, building and publishing."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from archspark.jobs.base import out_dir, table
from archspark.operators import indexes as idx
from archspark.operators import transfer as tr
from archspark.plans import pipelines as pipe
from archspark.sinks import writers
from archspark.sources.index import read_index as read_rows
from archspark.sources.listing import lines_of, read_tree_listing

SOURCE_REPORT = "src-2026-04-02"
OPEN_BUCKET = "s3://arx-open/"


def read_index(spark: SparkSession, root: str) -> DataFrame:
    """Rows of every index file, whatever its layout."""
    return read_rows(table(spark, root, "index_lines")).select(
        "index_file", "line_no", "dataid", "year", "start", "stop", "datakey", "filesize")


def validate_index(spark: SparkSession, root: str) -> DataFrame:
    """Per index file: data rows, short rows and whether every full row is well formed."""
    return idx.validate_index(table(spark, root, "index_lines"))


VALIDATE_INDEX_SQL = r"""
WITH d AS (SELECT index_file, string_split(line, ',') AS f FROM index_lines WHERE NOT starts_with(line, '#')),
r AS (SELECT index_file, len(f) >= 3 AS full_row,
        coalesce(regexp_matches(f[1], '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z?$')
                 AND try_strptime(replace(f[1], 'Z', ''), '%Y-%m-%dT%H:%M:%S') IS NOT NULL
                 AND regexp_matches(f[2], '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z?$')
                 AND try_strptime(replace(f[2], 'Z', ''), '%Y-%m-%dT%H:%M:%S') IS NOT NULL
                 AND starts_with(f[3], 's3://'), false) AS ok
      FROM d)
SELECT f.index_file, coalesce(rows, 0) AS rows, coalesce(short_rows, 0) AS short_rows, coalesce(good, true) AS good
FROM (SELECT DISTINCT index_file FROM index_lines) f LEFT JOIN (
  SELECT index_file, count(*) AS rows, count(*) FILTER (WHERE NOT full_row) AS short_rows,
         bool_and(ok) FILTER (WHERE full_row) AS good
  FROM r GROUP BY index_file) g USING (index_file)
"""


def repair_index(spark: SparkSession, root: str) -> DataFrame:
    """Index rows in the standard field order, reordered where the file failed validation."""
    return idx.repair_index(table(spark, root, "index_lines")).select(
        "index_file", "line_no", "start", "stop", "datakey", "filesize")


def repair_indexes(spark: SparkSession, root: str) -> DataFrame:
    """Validate every index file, rewrite failing ones in the standard layout, report per file."""
    lines = table(spark, root, "index_lines")
    report = idx.repair_report(lines)
    bad = report.filter(~F.col("good")).select("index_file")
    rows = idx.repair_index(lines).join(bad, "index_file", "left_semi")
    target = out_dir(spark, "repair_indexes")
    text = rows.select(
        F.concat(F.lit(target + "/"), F.regexp_replace("index_file", "^[a-z0-9]+://", "")).alias("path"),
        F.lit(None).cast("string").alias("dataid"), F.lit(None).cast("int").alias("year"),
        F.concat_ws(",", "start", "stop", "datakey", "filesize").alias("line"), "line_no")
    writers.write_grouped_text(text, ["line_no"])
    totals = report.agg(F.count_if("good").alias("good_files"), F.count_if(~F.col("good")).alias("bad_files"))
    writers.write_snapshot(totals, target + "/totals")
    return report.select("index_file", "good", "repaired", "rows", "dropped")


def relocate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Index keys moved from the open bucket to a mirror bucket, split into bucket and key."""
    rows = read_rows(table(spark, root, "index_lines"))
    return idx.relocate_keys(rows, "s3://arx-open/", "s3://arx-mirror/").select(
        "index_file", "line_no", "datakey", "bucket", "key")


RELOCATE_KEYS_SQL = r"""
WITH r AS (
  SELECT index_file, line_no,
         CASE WHEN starts_with(k, 's3://arx-open/') THEN 's3://arx-mirror/' || substr(k, 15) ELSE k END AS datakey
  FROM (SELECT index_file, line_no, string_split(line, ',') AS f,
               trim(CASE WHEN starts_with(lower(replace(h, ' ', '')), '#start,key,filesize')
                           OR lower(replace(h, ' ', '')) = '#time,s3key,filesize' THEN f[2] ELSE f[3] END) AS k
        FROM (SELECT l.*, string_split(line, ',') AS f,
                     (SELECT min_by(line, line_no) FROM index_lines h WHERE h.index_file = l.index_file
                        AND starts_with(h.line, '#')) AS h
              FROM index_lines l WHERE NOT starts_with(line, '#')) WHERE len(f) >= 3))
SELECT index_file, line_no, datakey,
       CASE WHEN contains(datakey, '://') THEN regexp_extract(datakey, '^[^:/]*://([^/]*)', 1) END AS bucket,
       CASE WHEN contains(datakey, '://') THEN regexp_extract(datakey, '^[^:/]*://[^/]*/?(.*)$', 1) END AS key
FROM r
"""


def apply_drop_list(spark: SparkSession, root: str) -> DataFrame:
    """Published index rows without the files the ledger marks for deletion.

    The drop list is the relative key of every ledger file with status -1,
    qualified with the open bucket.
    """
    rows = read_rows(table(spark, root, "index_lines"))
    drops = table(spark, root, "ledger").filter(F.col("status") == -1).select(
        F.regexp_replace("fullname", "^pub/data/", "").alias("drop"))
    return idx.apply_drop_list(rows, drops, OPEN_BUCKET).select("index_file", "line_no", "datakey")


def verify_index_objects(spark: SparkSession, root: str) -> DataFrame:
    """Index rows whose object is missing from the open bucket or empty there."""
    rows = read_rows(table(spark, root, "index_lines"))
    objects = table(spark, root, "inventory").filter(F.col("report") == SOURCE_REPORT)
    return idx.verify_index_objects(rows, objects).select("index_file", "line_no", "datakey", "problem")


def stale_indexes(spark: SparkSession, root: str) -> DataFrame:
    """Published index rows that disagree with the ledger's held files, per covered dataset-year."""
    published = read_rows(table(spark, root, "index_lines"))
    expected = idx.build_index(table(spark, root, "ledger"))
    return idx.stale_indexes(published, expected)


def build_index(spark: SparkSession, root: str) -> DataFrame:
    """Time index rows of every held file."""
    return idx.build_index(table(spark, root, "ledger")).select(*idx.INDEX_COLUMNS)


def index_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Held files followed by a step over three times their dataset's usual step."""
    return idx.index_gaps(idx.build_index(table(spark, root, "ledger"))).select(
        "dataid", "year", "start", "stop", "gap_seconds", "cadence_seconds")


BUILD_INDEX_SQL = """
SELECT dataid, year, start, coalesce(lead(start) OVER (PARTITION BY dataid, year ORDER BY filename, fullname),
                                     start) AS stop,
       's3://arx-open/' || CASE WHEN starts_with(fullname, 'pub/data/') THEN substr(fullname, 10)
                                ELSE fullname END AS datakey,
       filesize
FROM ledger WHERE status = 0 AND start IS NOT NULL AND year > 0
"""


def index_from_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Index rows of the open bucket's data objects, dataset from folders and time from names."""
    objs = table(spark, root, "inventory").filter(F.col("report") == SOURCE_REPORT)
    return idx.index_from_inventory(objs).select(*idx.INDEX_COLUMNS)


def inventory_to_index(spark: SparkSession, root: str) -> DataFrame:
    """Yearly indexes of the open bucket built from its report and written, rejects reported."""
    rows, rejects = pipe.inventory_to_index(table(spark, root, "inventory"), SOURCE_REPORT)
    target = out_dir(spark, "inventory_to_index")
    lines = writers.index_line(rows).select(
        F.concat(F.lit(target + "/indices/"), F.col("dataid"), F.lit("_"), F.col("year").cast("string"),
                 F.lit(".csv")).alias("path"), "dataid", "year", "line", "key", "filesize")
    writers.write_grouped_text(lines.filter(F.col("dataid").isNotNull() & F.col("year").isNotNull()),
                               ["key", "filesize"])
    writers.write_snapshot(rejects.groupBy("reason").agg(F.count(F.lit(1)).alias("keys")), target + "/rejects")
    return rows.select(*idx.INDEX_COLUMNS)


def index_from_tree(spark: SparkSession, root: str) -> DataFrame:
    """Index rows of the station tree listing's files as one dataset."""
    tree = read_tree_listing(lines_of(table(spark, root, "listing_lines"), "stations_tree.txt"))
    return idx.index_from_tree(tree, "STATIONS")


def index_from_descriptions(spark: SparkSession, root: str) -> DataFrame:
    """Index rows with the provider's own times for files whose latest copy succeeded."""
    last = tr.latest_attempts(table(spark, root, "copy_results")).filter(F.col("ok"))
    return idx.index_from_descriptions(table(spark, root, "file_descriptions"), last)


def write_index(spark: SparkSession, root: str) -> DataFrame:
    """Write every dataset-year index of the held files; one row per file written."""
    written = writers.write_index(idx.build_index(table(spark, root, "ledger")),
                                  root=out_dir(spark, "write_index") + "/")
    return written.select("path", "dataid", "year", "rows")


def publish_indexes(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild and write the index of every dataset-year with pending deletes or copies."""
    return pipe.publish_indexes(table(spark, root, "ledger"), out_dir(spark, "publish_indexes"))


def promote_staged(spark: SparkSession, root: str) -> DataFrame:
    """Staged index rows moved to the open bucket and merged over the canonical indexes."""
    merged, updated = pipe.promote_staged(table(spark, root, "index_lines"), table(spark, root, "move_log"),
                                          table(spark, root, "catalog_entries"))
    target = out_dir(spark, "promote_staged")
    tops = updated.select(F.col("id").alias("dataid"),
                          F.regexp_extract("index", r"^s3://[^/]+/([^/]+)/", 1).alias("top"))
    pipe.write_merged_indexes(merged, target, tops)
    writers.write_catalog(updated, csv_path=target + "/catalog_csv", json_path=target + "/catalog_json")
    return merged


def ingest_station_files(spark: SparkSession, root: str) -> DataFrame:
    """Register the station tree's files: upload log, headerless yearly indexes, catalog entries."""
    return pipe.ingest_station_files(table(spark, root, "listing_lines"), out_dir(spark, "ingest_station_files"))


def find_files(spark: SparkSession, root: str) -> DataFrame:
    """Files of the provider mirror that cover 2015 through 2019."""
    return idx.find_files(table(spark, root, "ledger"), table(spark, root, "catalog_entries"), "provider_mirror",
                          datetime(2015, 1, 1), datetime(2020, 1, 1))


FIND_FILES_SQL = """
SELECT entry_id, dataid, title, start, stop, 's3://arx-open/' || CASE WHEN starts_with(fullname, 'pub/data/')
       THEN substr(fullname, 10) ELSE fullname END AS datakey, filesize
FROM (SELECT l.*, c.title, coalesce(lead(l.start) OVER (PARTITION BY dataid, year
             ORDER BY filename, fullname, filesize, entry_id), l.start) AS stop
      FROM ledger l JOIN catalog_entries c ON c.id = l.dataid AND list_contains(c.collections, 'provider_mirror')
      WHERE l.status = 0 AND l.start IS NOT NULL AND l.year > 0)
WHERE start < TIMESTAMP '2020-01-01' AND (start >= TIMESTAMP '2015-01-01' OR stop > TIMESTAMP '2015-01-01')
"""
