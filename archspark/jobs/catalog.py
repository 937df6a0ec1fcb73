"""Jobs over the dataset catalog, provider descriptions and the staging move log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from archspark.jobs.base import out_dir, run_time, table
from archspark.operators import catalog as cat
from archspark.plans import pipelines as pipe
from archspark.sinks import writers
from archspark.sources import catalog as src


def read_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Typed catalog entries with parsed times."""
    return src.read_catalog(table(spark, root, "catalog_entries"))


def read_dataset_descriptions(spark: SparkSession, root: str) -> DataFrame:
    """Provider dataset descriptions as catalog rows."""
    return src.read_dataset_descriptions(table(spark, root, "dataset_descriptions"))


def read_file_descriptions(spark: SparkSession, root: str) -> DataFrame:
    """Provider file records of every dataset overlapping 2015 through 2019."""
    return src.read_file_descriptions(table(spark, root, "file_descriptions"), None,
                                      datetime(2015, 1, 1), datetime(2020, 1, 1))


def dataset_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Coverage of every dataset with held files, as of the newest listing."""
    return cat.dataset_coverage(table(spark, root, "ledger"), run_time(spark, root))


DATASET_COVERAGE_SQL = """
SELECT dataid, min(start) AS start, max(start) AS stop,
       's3://arx-open/' || split_part(CASE WHEN starts_with(min(base), 'pub/data/') THEN substr(min(base), 10)
                                          ELSE min(base) END, '/', 1) || '/indices/' AS "index",
       (SELECT max(listed_at) FROM listing_lines WHERE starts_with(listing_file, 'listing_')) AS modification
FROM ledger WHERE status = 0 AND start IS NOT NULL AND year > 0 GROUP BY dataid
"""


def merge_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The catalog widened by (and extended with) the provider's dataset descriptions."""
    c = src.read_catalog(table(spark, root, "catalog_entries"))
    u = src.read_dataset_descriptions(table(spark, root, "dataset_descriptions"))
    return cat.merge_catalog(c, u, other_cols=["title"]).select("id", "start", "stop", "title")


def dataset_roots(spark: SparkSession, root: str) -> DataFrame:
    """Each provider dataset's common directory and top folder."""
    return cat.dataset_roots(table(spark, root, "file_descriptions"))


def compact_movelog(spark: SparkSession, root: str) -> DataFrame:
    """The current move-log record of each dataset."""
    return cat.compact_movelog(table(spark, root, "move_log"))


COMPACT_MOVELOG_SQL = """
SELECT dataid, destination, staging, subdir, registryloc, catalog_stub, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY dataid ORDER BY seq DESC, destination DESC, staging DESC) AS k
  FROM move_log) WHERE k = 1
"""


def _pending(spark, root):
    ids = table(spark, root, "dataset_descriptions").select(F.col("Id").alias("dataid"))
    return cat.pending_datasets(ids, table(spark, root, "move_log"))


def pending_datasets(spark: SparkSession, root: str) -> DataFrame:
    """Provider datasets not yet staged."""
    return _pending(spark, root)


PENDING_DATASETS_SQL = """
SELECT DISTINCT Id AS dataid FROM dataset_descriptions
WHERE Id IS NOT NULL AND Id NOT IN (SELECT dataid FROM move_log WHERE dataid IS NOT NULL)
"""


def select_datasets(spark: SparkSession, root: str) -> DataFrame:
    """Pending provider datasets, numbered in byte order."""
    return cat.select_datasets(_pending(spark, root))


SELECT_DATASETS_SQL = """
SELECT row_number() OVER (ORDER BY dataid) - 1 AS ordinal, dataid FROM (""" + PENDING_DATASETS_SQL + ")"


def datasets_in_collection(spark: SparkSession, root: str) -> DataFrame:
    """Catalog entries of the KIRO mission collection."""
    return cat.datasets_in_collection(table(spark, root, "catalog_entries"), "KIRO")


DATASETS_IN_COLLECTION_SQL = """
SELECT id, "index" FROM catalog_entries WHERE list_contains(collections, 'KIRO')
"""


def catalog_drift(spark: SparkSession, root: str) -> DataFrame:
    """Datasets offered upstream but not catalogued, and catalogued ones no longer offered."""
    return cat.catalog_drift(table(spark, root, "catalog_entries"),
                             table(spark, root, "dataset_descriptions").select(F.col("Id").alias("id")))


CATALOG_DRIFT_SQL = """
SELECT DISTINCT Id AS id, 'added' AS change FROM dataset_descriptions
WHERE Id IS NOT NULL AND Id NOT IN (SELECT id FROM catalog_entries WHERE id IS NOT NULL)
UNION ALL
SELECT DISTINCT id, 'dropped' FROM catalog_entries
WHERE id IS NOT NULL AND id NOT IN (SELECT Id FROM dataset_descriptions WHERE Id IS NOT NULL)
"""


def normalize_times(spark: SparkSession, root: str) -> DataFrame:
    """Catalog time texts rewritten as extended ISO in UTC."""
    entries = table(spark, root, "catalog_entries").select("id", "start", "stop", "modification", "creation")
    return cat.normalize_times(entries)


def attach_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Metadata of every staged dataset: catalog entry, else provider description, else none."""
    return cat.attach_metadata(table(spark, root, "move_log"),
                               src.read_catalog(table(spark, root, "catalog_entries")),
                               src.read_dataset_descriptions(table(spark, root, "dataset_descriptions")))


def write_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Write the catalog as a sorted headerless CSV and as JSON; returns the CSV lines."""
    target = out_dir(spark, "write_catalog")
    entries = src.read_catalog(table(spark, root, "catalog_entries"))
    return writers.write_catalog(entries, csv_path=target + "/csv", json_path=target + "/json")


def publish_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Recompute coverage of datasets with pending changes and write the whole catalog."""
    return pipe.publish_catalog(table(spark, root, "ledger"), table(spark, root, "catalog_entries"),
                                run_time(spark, root), out_dir(spark, "publish_catalog"))


def stage_datasets(spark: SparkSession, root: str) -> DataFrame:
    """Stage every provider dataset not yet moved, using the recorded copy outcomes."""
    return pipe.stage_datasets(table(spark, root, "file_descriptions"), table(spark, root, "copy_results"),
                               table(spark, root, "move_log"), table(spark, root, "dataset_descriptions"),
                               out_dir(spark, "stage_datasets"))
