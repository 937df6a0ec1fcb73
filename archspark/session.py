"""Session helpers: configuration, checkpoint folder and table loading."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Settings every job relies on: UTC wall-clock times, adaptive execution for
# runtime re-planning (skew splits, partition coalescing, late broadcast).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.driver.memory": "16g",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "archspark", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the UTC zone to an existing session and make sure checkpoints work."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    checkpoint_root(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    A cluster names it in ``spark.checkpoint.dir``; that value is always used
    when present.  Only a local-mode session with nothing configured gets a
    fresh private folder, as happens in tests.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return sc.getCheckpointDir()


def table_path(spark: SparkSession, label: str) -> str:
    """A new, unique path under the shared checkpoint root (not created)."""
    root = checkpoint_root(spark)
    return root.rstrip("/") + f"/{label}-{uuid.uuid4().hex[:12]}"


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared checkpoint root for written tables."""
    path = table_path(spark, label)
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and continue from the stored rows.

    The rows are written as a Parquet table in the shared checkpoint folder
    and read back, which cuts the lineage: a lost executor re-reads the table
    instead of recomputing with possibly different partition boundaries, and
    side effects inside the plan run once.  Unlike an RDD checkpoint of an
    unpersisted plan, which runs the plan once to count and again to save,
    the write runs it exactly once.  Plans with NULL-typed columns, which
    Parquet cannot store, use a reliable checkpoint instead.
    """
    spark = df.sparkSession
    if any(isinstance(f.dataType, T.NullType) for f in df.schema.fields):
        checkpoint_root(spark)
        return df.checkpoint(eager=True)
    path = table_path(spark, "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
