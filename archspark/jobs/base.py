"""Table access and defaults shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from archspark.session import load, prepare, scratch_dir


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    prepare(spark)
    return load(spark, root, name)


def newest_listing(listing_lines: DataFrame, prefix: str = "listing_"):
    """``(name, listed_at, previous listed_at)`` of the newest complete listing."""
    files = (listing_lines.filter(F.col("listing_file").startswith(prefix))
             .groupBy("listing_file").agg(F.max("listed_at").alias("listed_at"))
             .orderBy(F.col("listed_at").desc(), F.col("listing_file").desc()).limit(1).collect())
    if not files:
        return None, None, None
    name, at = files[0]["listing_file"], files[0]["listed_at"]
    previous = (listing_lines.filter(F.col("listed_at") < F.lit(at))
                .agg(F.max("listed_at").alias("p")).collect()[0]["p"])
    return name, at, previous


# The same choice in DuckDB SQL.
NEWEST_LISTING_SQL = ("(SELECT listing_file FROM listing_lines WHERE listing_file LIKE 'listing\\_%' ESCAPE '\\' "
                      "GROUP BY listing_file ORDER BY max(listed_at) DESC, listing_file DESC LIMIT 1)")


def run_time(spark: SparkSession, root: str):
    """The run's clock value: the time of the newest complete listing."""
    return newest_listing(table(spark, root, "listing_lines"))[1]


def out_dir(spark: SparkSession, name: str) -> str:
    """A fresh output folder for one run of a job, under the shared checkpoint root."""
    return scratch_dir(spark, name)
