"""Jobs over upstream listings: parsing, filters, naming, times and rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from archspark.jobs.base import NEWEST_LISTING_SQL, newest_listing, out_dir, table
from archspark.operators import listing as lst
from archspark.operators import naming
from archspark.operators.ledger import flag_modified as flag
from archspark.plans import pipelines as pipe
from archspark.sources.listing import lines_of, read_listing as parse, read_tree_listing as tree
from archspark.sources.rules import read_naming_rules as rules_of

TREE_FILE = "stations_tree.txt"


def _listing(spark, root):
    lines = table(spark, root, "listing_lines")
    name, at, previous = newest_listing(lines)
    return lines, name, at, previous


def _data_files(spark, root):
    lines, name, _, _ = _listing(spark, root)
    return lst.filter_data_files(parse(lines, name))


def _stamped(spark, root):
    rules = rules_of(table(spark, root, "naming_rules"))
    return naming.stamp_times(naming.resolve_datasets(_data_files(spark, root), rules))


def read_listing(spark: SparkSession, root: str) -> DataFrame:
    """Parsed lines of the newest upstream listing."""
    lines, name, _, _ = _listing(spark, root)
    return parse(lines, name).select("line_id", "mtime", "filesize", "fullname", "filename", "line")


def filter_data_files(spark: SparkSession, root: str) -> DataFrame:
    """Data files (``.cdf``, ``.nc``) of the newest listing."""
    return _data_files(spark, root).select("line_id", "fullname", "filesize", "mtime")


def filter_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Newest-listing lines that name data files and are not readme or checksum files."""
    lines, name, _, _ = _listing(spark, root)
    df = lst.filter_patterns(parse(lines, name), skip=[r"readme", r"\.md5$"], choose=[r"\.cdf$", r"\.nc$"])
    return df.select("line_id", "line")


FILTER_PATTERNS_SQL = """
SELECT line_id, line FROM listing_lines
WHERE listing_file = {newest} AND line IS NOT NULL
  AND NOT regexp_matches(line, 'readme') AND NOT regexp_matches(line, '\\.md5$')
  AND (regexp_matches(line, '\\.cdf$') OR regexp_matches(line, '\\.nc$'))
""".replace("{newest}", NEWEST_LISTING_SQL)


def large_objects(spark: SparkSession, root: str) -> DataFrame:
    """Data files of the newest listing larger than 5 GB."""
    return lst.large_objects(_data_files(spark, root), gb=5).select("line_id", "fullname", "filesize")


def flag_modified(spark: SparkSession, root: str) -> DataFrame:
    """Newest-listing files flagged 3 when modified since the previous listing, else 2."""
    lines, name, _, previous = _listing(spark, root)
    return flag(parse(lines, name), previous).select("line_id", "fullname", "mtime", "status")


def read_tree_listing(spark: SparkSession, root: str) -> DataFrame:
    """Files of the station tree listing with their sizes."""
    lines = table(spark, root, "listing_lines")
    return tree(lines_of(lines, TREE_FILE)).select("line_id", "filesize", "fullname", "filename")


def snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """Lines added and removed between the two monthly listings."""
    from archspark.operators.inventory import snapshot_diff as diff
    lines = table(spark, root, "listing_lines")
    prev = lines_of(lines, "listing_2026-03-01.txt.gz").select("line")
    curr = lines_of(lines, "listing_2026-04-01.txt.gz").select("line")
    return diff(prev, curr).select("change", "line")


SNAPSHOT_DIFF_SQL = """
WITH p AS (SELECT line, row_number() OVER (PARTITION BY line) AS k FROM listing_lines
           WHERE listing_file = 'listing_2026-03-01.txt.gz'),
     c AS (SELECT line, row_number() OVER (PARTITION BY line) AS k FROM listing_lines
           WHERE listing_file = 'listing_2026-04-01.txt.gz')
SELECT 'added' AS change, line FROM (SELECT line, k FROM c EXCEPT SELECT line, k FROM p)
UNION ALL
SELECT 'removed' AS change, line FROM (SELECT line, k FROM p EXCEPT SELECT line, k FROM c)
"""


def resolve_datasets(spark: SparkSession, root: str) -> DataFrame:
    """Dataset, base and template of each newest-listing data file, with the tier that found it."""
    rules = rules_of(table(spark, root, "naming_rules"))
    df = naming.resolve_datasets(_data_files(spark, root), rules)
    return df.select("line_id", "fullname", "dataid", "base", "template", "tier")


def stamp_times(spark: SparkSession, root: str) -> DataFrame:
    """Start and year of each newest-listing data file from its template."""
    return _stamped(spark, root).select("line_id", "dataid", "start", "year")


def infer_rules(spark: SparkSession, root: str) -> DataFrame:
    """Guessed rules for datasets of the newest listing that have none."""
    rules = rules_of(table(spark, root, "naming_rules"))
    df = naming.resolve_datasets(_data_files(spark, root), rules)
    return naming.infer_rules(df).select("dataid", "base", "template", "files")


def infer_times(spark: SparkSession, root: str) -> DataFrame:
    """Rule-free start time of each newest-listing data file."""
    return naming.infer_times(_data_files(spark, root)).select("line_id", "filename", "start")


def time_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How well the rule-free name layouts find times, per resolved dataset of
    the newest listing: files, timed files, their share and a missed name."""
    rules = rules_of(table(spark, root, "naming_rules"))
    resolved = naming.resolve_datasets(_data_files(spark, root), rules)
    return naming.time_coverage(naming.infer_times(resolved)).select(
        "dataid", "files", "timed", "share", "missed_example")


def split_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Newest-listing data files that have no dataset or no time, with the reason; both parts are saved."""
    return pipe.quarantine_rejects(_stamped(spark, root), out_dir(spark, "split_rejects"))


def reject_report(spark: SparkSession, root: str) -> DataFrame:
    """Rejected files and an example per reason and template."""
    _, rejects = naming.split_rejects(_stamped(spark, root))
    return naming.reject_report(rejects).select("reason", "template", "files", "example")


def holdings_diff(spark: SparkSession, root: str) -> DataFrame:
    """File names only upstream (newest listing), only held, or both."""
    from archspark.operators.ledger import holdings_diff as diff
    held = table(spark, root, "ledger").filter(F.col("status") == 0)
    return diff(_data_files(spark, root), held).select("filename", "side")


def read_naming_rules(spark: SparkSession, root: str) -> DataFrame:
    """Ordered naming rules of the archive's own host."""
    return rules_of(table(spark, root, "naming_rules")).select("rule_order", "dataid", "base", "template")


READ_NAMING_RULES_SQL = """
SELECT rule_order, dataid, base, template FROM (
  SELECT rule_order, dataid, regexp_replace(substr(url, length('https://archive.example.org/') + 1), '/+$', '') AS base,
         filenaming AS template, row_number() OVER (PARTITION BY dataid ORDER BY rule_order DESC) AS k
  FROM naming_rules WHERE starts_with(url, 'https://archive.example.org/'))
WHERE k = 1
"""
