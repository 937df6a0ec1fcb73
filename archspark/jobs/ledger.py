"""Jobs over the holdings ledger: reconciliation, lookups, summaries and copy outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from archspark.jobs.base import NEWEST_LISTING_SQL, newest_listing, out_dir, table
from archspark.operators import ledger as led
from archspark.operators import transfer as tr
from archspark.plans import pipelines as pipe
from archspark.plans.coverage import update_coverage
from archspark.sinks.writers import read_snapshot, write_snapshot
from archspark.sources.listing import read_listing
from archspark.sources.rules import read_naming_rules

ARCHIVE_URL = "https://archive.example.org/"


def reconcile(spark: SparkSession, root: str) -> DataFrame:
    """The next ledger from the current one and the newest complete listing (no writes)."""
    lines = table(spark, root, "listing_lines")
    name, _, previous = newest_listing(lines)
    rules = read_naming_rules(table(spark, root, "naming_rules"))
    nxt = pipe.next_ledger(table(spark, root, "ledger"), read_listing(lines, name), rules, previous)
    return nxt.select("fullname", "filesize", "filename", "start", "dataid", "base", "year", "status")


def register_new(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows plus newest-listing keys it lacks, as pending rows."""
    lines = table(spark, root, "listing_lines")
    name, _, _ = newest_listing(lines)
    out = led.register_new(table(spark, root, "ledger"), read_listing(lines, name))
    return out.select("fullname", "filesize", "filename", "status")


REGISTER_NEW_SQL = f"""
WITH inc AS (
  SELECT * FROM (
    SELECT fullname, filesize, filename,
           row_number() OVER (PARTITION BY fullname, filesize ORDER BY line_id) AS k
    FROM (SELECT line_id,
                 CASE WHEN f[len(f)] <> '' THEN f[len(f)] END AS fullname,
                 CASE WHEN len(f) >= 2 THEN TRY_CAST(f[len(f) - 1] AS BIGINT) END AS filesize,
                 regexp_extract(CASE WHEN f[len(f)] <> '' THEN f[len(f)] END, '[^/]*$') AS filename
          FROM (SELECT line_id, regexp_split_to_array(trim(line, ' ' || chr(9) || chr(13) || chr(10)), '\\s+') AS f
                FROM listing_lines WHERE listing_file = {NEWEST_LISTING_SQL}))
    WHERE filesize IS NOT NULL) WHERE k = 1)
SELECT fullname, filesize, filename, status FROM ledger
UNION ALL
SELECT i.fullname, i.filesize, i.filename, 1 FROM inc i
WHERE NOT EXISTS (SELECT 1 FROM ledger l WHERE l.fullname = i.fullname AND l.filesize = i.filesize)
"""


def apply_results(spark: SparkSession, root: str) -> DataFrame:
    """Ledger after marking paths whose latest copy attempt succeeded as held (-1 rows deleted)."""
    ledger = table(spark, root, "ledger")
    copied = tr.copied_paths(table(spark, root, "copy_results"), ARCHIVE_URL)
    out = led.apply_results(ledger, copied=copied)
    return out.select("entry_id", "fullname", "filesize", F.col("status").cast("int"))


APPLY_RESULTS_SQL = """
WITH last AS (
  SELECT source, arg_max(ok, (finished_at, attempt_id)) AS ok FROM copy_results GROUP BY source),
copied AS (SELECT DISTINCT substr(source, length('https://archive.example.org/') + 1) AS fullname
           FROM last WHERE ok AND starts_with(source, 'https://archive.example.org/'))
SELECT entry_id, fullname, filesize,
       CAST(CASE WHEN fullname IN (SELECT fullname FROM copied) AND status = 1 THEN 0
                 WHEN fullname IN (SELECT fullname FROM copied) AND status = -1 THEN -2
                 ELSE status END AS INTEGER) AS status
FROM ledger
"""


def status_summary(spark: SparkSession, root: str) -> DataFrame:
    """File count and gigabytes per ledger status."""
    return led.status_summary(table(spark, root, "ledger")).select(
        F.col("status").cast("int"), "files", "gb")


STATUS_SUMMARY_SQL = """
SELECT CAST(status AS INTEGER) AS status, count(*) AS files, CAST(sum(filesize) AS DOUBLE) / 1e9 AS gb
FROM ledger GROUP BY status
"""


def duplicate_entries(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows whose (fullname, filesize) is held by more than one row."""
    return led.duplicate_entries(table(spark, root, "ledger")).select(
        "entry_id", "fullname", "filesize", "filename", "status", F.col("n").cast("long"))


DUPLICATE_ENTRIES_SQL = """
SELECT entry_id, fullname, filesize, filename, status, n FROM (
  SELECT *, count(*) OVER (PARTITION BY fullname, filesize) AS n FROM ledger) WHERE n > 1
"""


def dirty_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Dataset-years touched by pending deletes or copies."""
    return led.dirty_partitions(table(spark, root, "ledger")).select("dataid", "year")


DIRTY_PARTITIONS_SQL = """
SELECT DISTINCT dataid, CAST(year AS INTEGER) AS year FROM ledger
WHERE status IN (-1, 1) AND dataid IS NOT NULL AND year <> 0
"""


def ledger_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows pending a copy (status 1)."""
    return led.ledger_lookup(table(spark, root, "ledger"), status=1).select(
        "entry_id", "filename", "fullname", "filesize", "start", "dataid", "base", "year", "status")


LEDGER_LOOKUP_SQL = """
SELECT entry_id, filename, fullname, filesize, start, dataid, base, year, status FROM ledger WHERE status = 1
"""


def holdings_by_dataset_year(spark: SparkSession, root: str) -> DataFrame:
    """Held files, bytes and first and last start per dataset and year."""
    return led.holdings_by_dataset_year(table(spark, root, "ledger")).select(
        "dataid", "year", "files", "bytes", "first_start", "last_start")


HOLDINGS_BY_DATASET_YEAR_SQL = """
SELECT dataid, year, count(*) AS files, sum(filesize) AS bytes, min(start) AS first_start,
       max(start) AS last_start
FROM ledger WHERE status = 0 AND year > 0 GROUP BY dataid, year
"""


def plan_copy(spark: SparkSession, root: str) -> DataFrame:
    """Source, destination and transport for each pending file."""
    return tr.plan_copy(table(spark, root, "ledger"))


PLAN_COPY_SQL = """
SELECT DISTINCT fullname, filesize, 'https://archive.example.org/' || fullname AS source,
       's3://arx-open/' || CASE WHEN starts_with(fullname, 'pub/data/') THEN substr(fullname, 10)
                                ELSE fullname END AS dest,
       'http' AS transport
FROM ledger WHERE status = 1
"""


def plan_transfer(spark: SparkSession, root: str) -> DataFrame:
    """Pending files in filename order up to (and including the file crossing) a 2000 GB cap."""
    return tr.plan_transfer(table(spark, root, "ledger")).select("ordinal", "fullname", "filesize", "before")


PLAN_TRANSFER_SQL = """
SELECT * FROM (
  SELECT row_number() OVER w - 1 AS ordinal, fullname, filesize,
         CAST(coalesce(sum(coalesce(filesize, 0)) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
              AS BIGINT) AS before
  FROM ledger WHERE status = 1
  WINDOW w AS (ORDER BY filename NULLS FIRST, fullname NULLS FIRST, filesize NULLS FIRST))
WHERE before <= CAST(2000 AS BIGINT) * 1000000000
"""


def transfer_summary(spark: SparkSession, root: str) -> DataFrame:
    """Totals of the copy run and the dataset-years it touched."""
    return tr.transfer_summary(table(spark, root, "copy_results"), table(spark, root, "ledger"))


TRANSFER_SUMMARY_SQL = """
SELECT (SELECT count(*) FROM copy_results) AS attempts,
       (SELECT count(*) FROM copy_results WHERE ok) AS successes,
       (SELECT count(*) FROM copy_results WHERE NOT ok) AS failures,
       (SELECT CAST(sum(nbytes) AS BIGINT) FROM copy_results WHERE ok) AS bytes,
       (SELECT sum(seconds) FROM copy_results) AS seconds,
       (SELECT count(*) FROM (SELECT DISTINCT dataid, year FROM ledger
          WHERE 'https://archive.example.org/' || fullname IN (SELECT source FROM copy_results WHERE ok)))
         AS dataset_years
"""


def retry_failed_copies(spark: SparkSession, root: str) -> DataFrame:
    """Sources whose latest copy attempt failed, to queue again."""
    return tr.retry_failed_copies(table(spark, root, "copy_results"))


RETRY_FAILED_COPIES_SQL = """
SELECT source, arg_max(destination, (finished_at, attempt_id)) AS destination, count(*) AS attempts,
       arg_max(error, (finished_at, attempt_id)) AS error
FROM copy_results GROUP BY source HAVING NOT arg_max(ok, (finished_at, attempt_id))
"""


def ledger_history(spark: SparkSession, root: str) -> DataFrame:
    """The ledger as version 5 left it."""
    return led.ledger_as_of(table(spark, root, "ledger_log"), 5)


LEDGER_HISTORY_SQL = """
SELECT row_id, fullname, split_part(fullname, '/', -1) AS filename, filesize, start, dataid, base, year, status
FROM (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY version DESC, change_id DESC) AS k
      FROM ledger_log WHERE version <= 5)
WHERE k = 1 AND NOT removed
"""


def checksum_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Held files stored with other bytes than the provider's, saved as a queue of copies to make again."""
    found = led.checksum_mismatch(table(spark, root, "ledger"), table(spark, root, "object_checksums"),
                                  table(spark, root, "file_descriptions"))
    queue = out_dir(spark, "checksum_mismatch") + "/queue"
    write_snapshot(found, queue)
    return read_snapshot(spark, queue)


CHECKSUM_MISMATCH_SQL = """
WITH held AS (
  SELECT DISTINCT fullname, 'https://archive.example.org/' || fullname AS source,
         CASE WHEN starts_with(fullname, 'pub/data/') THEN substr(fullname, 10) ELSE fullname END AS path
  FROM ledger WHERE status = 0),
last AS (SELECT path, arg_max(coalesce(sha1, ''), (checked_at, check_id)) AS sha1 FROM object_checksums GROUP BY path),
stored AS (SELECT path, lower(hex(from_base64(sha1))) AS stored_sha1 FROM last
           WHERE regexp_full_match(sha1, '[A-Za-z0-9+/]{27}=')),
given AS (SELECT Name AS source, lower(Checksum) AS digest FROM file_descriptions
          WHERE ChecksumAlgorithm = 'SHA1' AND regexp_full_match(Checksum, '[0-9A-Fa-f]{40}'))
SELECT fullname, source, 's3://arx-open/' || path AS destination, stored_sha1, min(digest) AS provider_sha1
FROM held JOIN stored USING (path) JOIN given USING (source)
GROUP BY fullname, source, path, stored_sha1 HAVING NOT bool_or(digest = stored_sha1)
"""


def joint_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Days that every two datasets of a mission share."""
    return led.joint_coverage(table(spark, root, "ledger"))


JOINT_COVERAGE_SQL = """
WITH d AS (
  SELECT DISTINCT regexp_extract(fullname, '^pub/data/([^/]*)/', 1) AS mission, dataid, CAST(start AS DATE) AS day
  FROM ledger WHERE status = 0 AND start IS NOT NULL AND regexp_matches(fullname, '^pub/data/[^/]*/'))
SELECT a.mission, a.dataid AS dataset_a, b.dataid AS dataset_b, count(*) AS days, min(a.day) AS first_day,
       max(a.day) AS last_day
FROM d a JOIN d b ON a.mission = b.mission AND a.day = b.day AND a.dataid < b.dataid GROUP BY ALL
"""


def coverage_updates(spark: SparkSession, root: str) -> DataFrame:
    """What every ledger version changed in the coverage of datasets and years.

    The versions before the newest are worked off together; the newest one then continues from the stored coverage.
    """
    log, store = table(spark, root, "ledger_log"), out_dir(spark, "coverage")
    newest = log.agg(F.max("version")).first()[0]
    return update_coverage(log.filter(F.col("version") < newest), store).unionByName(update_coverage(log, store))


COVERAGE_UPDATES_SQL = """
WITH versions AS (SELECT DISTINCT version AS v FROM ledger_log),
state AS (
  SELECT v, l.*, row_number() OVER (PARTITION BY v, row_id ORDER BY version DESC, change_id DESC) AS k
  FROM versions JOIN ledger_log l ON version <= v),
held AS (
  SELECT v, dataid, year, count(*) AS files, CAST(sum(filesize) AS BIGINT) AS bytes, min(start) AS start, max(start) AS stop
  FROM state WHERE k = 1 AND NOT removed AND status = 0 AND start IS NOT NULL AND year > 0 GROUP BY ALL),
filled AS (
  SELECT v AS version, dataid, year, coalesce(files, 0) AS files, CASE WHEN files IS NULL THEN 0 ELSE bytes END AS bytes, start, stop
  FROM versions CROSS JOIN (SELECT DISTINCT dataid, year FROM held) LEFT JOIN held USING (v, dataid, year)),
compared AS (
  SELECT *, lag(files, 1, 0) OVER w AS files_, lag(bytes, 1, 0) OVER w AS bytes_, lag(start) OVER w AS start_, lag(stop) OVER w AS stop_
  FROM filled WINDOW w AS (PARTITION BY dataid, year ORDER BY version))
SELECT version, dataid, year, files, bytes, start, stop FROM compared
WHERE files <> files_ OR bytes IS DISTINCT FROM bytes_ OR start IS DISTINCT FROM start_ OR stop IS DISTINCT FROM stop_
"""
