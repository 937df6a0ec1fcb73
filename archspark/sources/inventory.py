"""Bucket inventory reports: one row per listed object version."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from archspark.functions.cast import try_cast
from pyspark.sql import types as T

INVENTORY_COLUMNS = ["shard", "bucket", "key", "size", "last_modified", "etag", "storage_class",
                     "version_id", "is_latest", "checksum_algorithm"]

# Column names an inventory manifest may use, mapped to ours.
MANIFEST_NAMES = {
    "Bucket": "bucket", "Key": "key", "Size": "size", "LastModifiedDate": "last_modified",
    "ETag": "etag", "StorageClass": "storage_class", "VersionId": "version_id",
    "IsLatest": "is_latest", "ChecksumAlgorithm": "checksum_algorithm",
}


def read_inventory(inventory: DataFrame, report: str) -> DataFrame:
    """All rows of one report, duplicates kept, in the stored column order."""
    return inventory.filter(F.col("report") == report).select(*INVENTORY_COLUMNS)


def read_inventory_manifest(spark: SparkSession, manifest_path: str, data_root: str | None = None, scheme: str = "s3a://") -> DataFrame:
    """All rows of the CSV shards that an inventory manifest names, with the ``shard`` of each.

    Shards lie under ``data_root``, by default the manifest's ``destinationBucket``.  ``fileSchema`` names the columns
    (default Bucket, Key, Size); surplus ones are named a, b, ...  One scan reads all shards, each compressed
    one as a partition of its own, and parses only the columns that a query selects.
    """
    manifest = json.loads("\n".join(r.value for r in spark.read.text(manifest_path).collect()))
    if data_root is None:
        data_root = scheme + manifest["destinationBucket"].removeprefix("arn:aws:s3:::")
    names = [n.strip() for n in manifest.get("fileSchema", "Bucket, Key, Size").split(",")]
    cols = [MANIFEST_NAMES.get(n, n.lower()) for n in names]
    paths = [f"{data_root.rstrip('/')}/{f['key']}" for f in manifest.get("files", [])]
    if paths:
        width = len(spark.read.csv(paths[0], header=False).columns)
        cols += [chr(ord("a") + i) for i in range(width - len(cols))]
    schema = T.StructType([T.StructField(c, T.StringType()) for c in cols])
    if not paths:
        rows = spark.createDataFrame([], schema).withColumn("shard", F.lit(None).cast("string"))
    else:
        rows = spark.read.schema(schema).csv(paths, header=False, escape='"').withColumn("shard", F.col("_metadata.file_name"))
    return rows.withColumn("size", try_cast("size", "bigint")) if "size" in cols else rows


def reshape_manifest(rows: DataFrame, order: list[int], pattern: str, replacement: str) -> DataFrame:
    """Columns chosen by position (as text, ``c0..``), regex-rewritten in the new last column.

    No header row is added; NULL stays NULL.
    """
    cols = rows.columns
    picked = [F.col(cols[i]).cast("string") for i in order]
    picked[-1] = F.regexp_replace(picked[-1], pattern, replacement)
    return rows.select(*[c.alias(f"c{i}") for i, c in enumerate(picked)])
