"""Jobs over bucket inventory reports: reading, merging, comparing, versions, deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from archspark.jobs.base import out_dir, table
from archspark.operators import inventory as inv
from archspark.operators import transfer as tr
from archspark.plans import pipelines as pipe
from archspark.sinks import writers
from archspark.sources.inventory import read_inventory as read_report

SOURCE_REPORT = "src-2026-04-02"
BACKUP_REPORT = "dst-2026-04-02"


def read_inventory(spark: SparkSession, root: str) -> DataFrame:
    """All rows of the open bucket's report, duplicates kept."""
    return read_report(table(spark, root, "inventory"), SOURCE_REPORT)


READ_INVENTORY_SQL = """
SELECT shard, bucket, key, size, last_modified, etag, storage_class, version_id, is_latest, checksum_algorithm
FROM inventory WHERE report = 'src-2026-04-02'
"""


def merge_inventories(spark: SparkSession, root: str) -> DataFrame:
    """Bag union of both reports projected to key, size and checksum algorithm."""
    return inv.merge_inventories(table(spark, root, "inventory"), [SOURCE_REPORT, BACKUP_REPORT], checksum=True)


MERGE_INVENTORIES_SQL = """
SELECT key, size, checksum_algorithm FROM inventory WHERE report IN ('src-2026-04-02', 'dst-2026-04-02')
"""


def _sides(spark, root):
    rows = table(spark, root, "inventory")
    src = rows.filter(F.col("report") == SOURCE_REPORT)
    dst = rows.filter((F.col("report") == BACKUP_REPORT) & F.col("is_latest"))
    return src, dst


def missing_in_destination(spark: SparkSession, root: str) -> DataFrame:
    """Open-bucket (key, size) rows not matched by a latest backup row, as a bag difference."""
    src, dst = _sides(spark, root)
    return inv.missing_in_destination(src, dst)


MISSING_IN_DESTINATION_SQL = """
SELECT key, size FROM inventory WHERE report = 'src-2026-04-02'
EXCEPT ALL
SELECT key, size FROM inventory WHERE report = 'dst-2026-04-02' AND is_latest
"""


def compare_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Read both reports, list the source objects missing or resized in the backup, write the list."""
    src, dst = _sides(spark, root)
    missing = inv.missing_in_destination(src, dst)
    target = out_dir(spark, "compare_buckets")
    missing.write.mode("errorifexists").option("header", "false").csv(target + "/missing")
    return spark.read.schema("key string, size bigint").csv(target + "/missing")


COMPARE_BUCKETS_SQL = MISSING_IN_DESTINATION_SQL


def matching_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every row of each inventory shard that lists at least one netCDF object."""
    return inv.matching_shards(table(spark, root, "inventory"), r"\.nc$").select("shard", "key", "size")


MATCHING_SHARDS_SQL = r"""
SELECT shard, key, size FROM inventory i
WHERE EXISTS (SELECT 1 FROM inventory j WHERE j.report IS NOT DISTINCT FROM i.report AND j.shard = i.shard
              AND regexp_matches(j.key, '\.nc$'))
"""


def expand_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every stored backup version of each key marked for deletion."""
    ledger = table(spark, root, "ledger")
    keys = ledger.filter(F.col("status") == -1).select(
        F.regexp_replace("fullname", "^pub/data/", "").alias("key"))
    versions = table(spark, root, "inventory").filter(F.col("report") == BACKUP_REPORT)
    return inv.expand_versions(keys, versions)


EXPAND_VERSIONS_SQL = """
SELECT key, version_id, any_value(is_latest) AS is_latest FROM inventory
WHERE report = 'dst-2026-04-02' AND key IN (
  SELECT CASE WHEN starts_with(fullname, 'pub/data/') THEN substr(fullname, 10) ELSE fullname END
  FROM ledger WHERE status = -1)
GROUP BY key, version_id
"""


def list_objects(spark: SparkSession, root: str) -> DataFrame:
    """Latest objects of the open bucket under the mission folders named in the catalog."""
    roots = table(spark, root, "catalog_entries").select(
        F.concat(F.regexp_extract("index", r"^s3://[^/]+/([^/]+)/", 1), F.lit("/")).alias("prefix")) \
        .filter(F.col("prefix") != "/")
    return inv.list_objects(table(spark, root, "inventory"), SOURCE_REPORT, roots)


LIST_OBJECTS_SQL = r"""
SELECT bucket, key, size, version_id FROM (
  SELECT *, row_number() OVER (PARTITION BY key, version_id) AS k FROM inventory
  WHERE report = 'src-2026-04-02' AND coalesce(is_latest, true)
    AND split_part(key, '/', 1) || '/' IN (
      SELECT regexp_extract(index, '^s3://[^/]+/([^/]+)/', 1) || '/' FROM catalog_entries
      WHERE regexp_extract(index, '^s3://[^/]+/([^/]+)/', 1) <> ''))
WHERE k = 1
"""


def noncurrent_versions(spark: SparkSession, root: str) -> DataFrame:
    """Bytes of non-latest backup versions per top-level folder."""
    versions = table(spark, root, "inventory").filter(F.col("report") == BACKUP_REPORT)
    return inv.noncurrent_versions(versions)


NONCURRENT_VERSIONS_SQL = """
SELECT split_part(key, '/', 1) AS folder, count(*) AS versions, sum(size) AS bytes FROM (
  SELECT key, version_id, max(size) AS size FROM inventory
  WHERE report = 'dst-2026-04-02' AND is_latest = false GROUP BY key, version_id)
GROUP BY 1
"""


def audit_holdings(spark: SparkSession, root: str) -> DataFrame:
    """Held files missing from the open bucket or stored there with another size."""
    objects = table(spark, root, "inventory").filter(F.col("report") == SOURCE_REPORT)
    return inv.audit_holdings(table(spark, root, "ledger"), objects)


AUDIT_HOLDINGS_SQL = """
WITH held AS (SELECT DISTINCT fullname, filesize,
                CASE WHEN starts_with(fullname, 'pub/data/') THEN substr(fullname, 10) ELSE fullname END AS key
              FROM ledger WHERE status = 0),
obj AS (SELECT key, size FROM inventory WHERE report = 'src-2026-04-02'),
chk AS (SELECT * FROM held WHERE split_part(key, '/', 1) IN (SELECT split_part(key, '/', 1) FROM obj))
SELECT fullname, filesize,
       CASE WHEN NOT EXISTS (SELECT 1 FROM obj WHERE obj.key = chk.key) THEN 'missing' ELSE 'size' END AS problem
FROM chk
WHERE NOT EXISTS (SELECT 1 FROM obj WHERE obj.key = chk.key AND obj.size = chk.filesize)
"""


def deletion_order(spark: SparkSession, root: str) -> DataFrame:
    """Backup objects numbered for deletion: objects before markers, children before parents."""
    objs = table(spark, root, "inventory").filter(F.col("report") == BACKUP_REPORT)
    return tr.deletion_order(objs)


DELETION_ORDER_SQL = """
SELECT row_number() OVER (ORDER BY ends_with(key, '/'), key DESC, version_id DESC NULLS LAST) - 1 AS ordinal,
       key, version_id
FROM inventory WHERE report = 'dst-2026-04-02'
"""


def assign_batches(spark: SparkSession, root: str) -> DataFrame:
    """Deletion order in batches of 20,000 and waves of 8 batches."""
    return tr.assign_batches(deletion_order(spark, root)).select("key", "version_id", "ordinal", "batch", "wave")


ASSIGN_BATCHES_SQL = """
SELECT key, version_id, ordinal, ordinal // 20000 AS batch, ordinal // 20000 // 8 AS wave FROM (
""" + DELETION_ORDER_SQL + ")"


def purge_deleted(spark: SparkSession, root: str) -> DataFrame:
    """Delete plan for files that left upstream, written in batches (deletes run as a dry run)."""
    target = out_dir(spark, "purge_deleted")
    plan, _ = pipe.purge_deleted(table(spark, root, "ledger"), table(spark, root, "inventory"),
                                 target, bucket_uri=target + "/bucket/")
    return plan.select("key", "version_id", "ordinal", "batch", "wave")


PURGE_DELETED_SQL = """
WITH cand AS (
  SELECT DISTINCT CASE WHEN starts_with(fullname, 'pub/data/') THEN substr(fullname, 10) ELSE fullname END AS key
  FROM ledger WHERE status = -1
    AND fullname NOT IN (SELECT fullname FROM ledger WHERE status IN (0, 1))),
v AS (SELECT DISTINCT key, version_id FROM inventory
      WHERE report = 'dst-2026-04-02' AND NOT ends_with(key, '/') AND key IN (SELECT key FROM cand))
SELECT key, version_id, ordinal, ordinal // 20000 AS batch, ordinal // 20000 // 8 AS wave FROM (
  SELECT key, version_id, row_number() OVER (ORDER BY key DESC, version_id DESC NULLS LAST) - 1 AS ordinal FROM v)
"""


def reshape_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Open-bucket report reordered to (bucket, size, key) with keys given back their upstream root."""
    from archspark.sources.inventory import reshape_manifest as reshape
    rows = read_report(table(spark, root, "inventory"), SOURCE_REPORT)
    return reshape(rows, [1, 3, 2], "^", "pub/data/")


RESHAPE_MANIFEST_SQL = """
SELECT bucket AS c0, CAST(size AS VARCHAR) AS c1, regexp_replace(key, '^', 'pub/data/') AS c2
FROM inventory WHERE report = 'src-2026-04-02'
"""


def delete_objects(spark: SparkSession, root: str) -> DataFrame:
    """Dry-run deletion of every backup object, directory markers skipped."""
    objs = table(spark, root, "inventory").filter(F.col("report") == BACKUP_REPORT)
    plan = objs.select(F.concat(F.lit("s3://"), F.col("bucket"), F.lit("/"), F.col("key")).alias("path"))
    return writers.delete_objects(plan, dry_run=True)
