"""Work plans: what to copy, in which order, under which byte cap, in which batch.

Global orders (the transfer queue, delete batches) use
:func:`with_global_order`, which numbers rows and sums bytes across range
partitions instead of pulling the whole list into one window task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from archspark.functions.paths import strip_leading
from archspark.operators.common import with_global_order

ARCHIVE_URL = "https://archive.example.org/"
OPEN_BUCKET = "s3://arx-open/"
DATA_ROOT = "pub/data/"
GB = 10 ** 9


def plan_copy(ledger: DataFrame, src: str = ARCHIVE_URL, dst: str = OPEN_BUCKET,
              staging: str | None = None, strip: str = DATA_ROOT) -> DataFrame:
    """(source, dest, transport) for each pending (status 1) file.

    The destination is the staging location when one is given.  Transport
    follows the source scheme: http(s), s3, else local.
    """
    pending = ledger.filter(F.col("status") == 1).select("fullname", "filesize").distinct()
    source = F.concat(F.lit(src), F.col("fullname"))
    dest = F.concat(F.lit(staging if staging else dst), strip_leading(F.col("fullname"), strip))
    transport = (F.when(source.startswith("http://") | source.startswith("https://"), F.lit("http"))
                 .when(source.startswith("s3://"), F.lit("s3")).otherwise(F.lit("local")))
    return pending.select("fullname", "filesize", source.alias("source"), dest.alias("dest"),
                          transport.alias("transport"))


def plan_transfer(ledger: DataFrame, cap_gb: float = 2000, limit: int | None = None) -> DataFrame:
    """Pending files in (filename, fullname, filesize) order until the running total passes the cap.

    ``before`` is the byte total of earlier rows; a row is kept while
    ``before`` is at most the cap, so the file that crosses it is included.
    """
    pending = ledger.filter(F.col("status") == 1).select("filename", "fullname", "filesize")
    order = [F.col("filename").asc_nulls_first(), F.col("fullname").asc_nulls_first(),
             F.col("filesize").asc_nulls_first()]
    ranked = with_global_order(pending, order, before_of="filesize")
    kept = ranked.filter(F.col("before") <= F.lit(int(cap_gb * GB)))
    if limit is not None:
        kept = kept.filter(F.col("ordinal") < limit)
    return kept.select("ordinal", "fullname", "filesize", "before", "filename")


def assign_batches(ordered: DataFrame, size: int = 20000, per_wave: int = 8,
                   ordinal: str = "ordinal") -> DataFrame:
    """Batch (ordinal div size) and wave (batch div per_wave) of numbered rows.

    The last partial batch is kept, so every row is covered.
    """
    batch = F.floor(F.col(ordinal) / F.lit(size)).cast("long")
    return ordered.withColumn("batch", batch) \
        .withColumn("wave", F.floor(F.col("batch") / F.lit(per_wave)).cast("long"))


def deletion_order(objects: DataFrame, start: int | None = None, end: int | None = None) -> DataFrame:
    """Objects before directory markers, each in descending key order, numbered from 0.

    In descending order children come before their parents, because a
    parent key is a prefix of its children's keys and so sorts lower.  Ties on the key go by
    version_id descending with NULL last.  ``[start, end)`` restricts the
    ordinals.  Identical rows keep their multiplicity.
    """
    df = objects.select("key", "version_id").withColumn("_dir", F.col("key").endswith("/"))
    order = [F.col("_dir").asc_nulls_first(), F.col("key").desc_nulls_last(),
             F.col("version_id").desc_nulls_last()]
    out = with_global_order(df, order).drop("_dir")
    if start is not None:
        out = out.filter(F.col("ordinal") >= start)
    if end is not None:
        out = out.filter(F.col("ordinal") < end)
    return out.select("ordinal", "key", "version_id")


def latest_attempts(copy_results: DataFrame) -> DataFrame:
    """Per source, its latest attempt (greatest finished_at, then attempt_id) and attempt count."""
    cols = ["attempt_id", "destination", "ok", "nbytes", "seconds", "error", "finished_at"]
    picked = copy_results.groupBy("source").agg(
        F.max_by(F.struct(*cols), F.struct("finished_at", "attempt_id")).alias("_v"),
        F.count(F.lit(1)).alias("attempts"))
    return picked.select("source", *[F.col("_v." + c).alias(c) for c in cols], "attempts")


def copied_paths(copy_results: DataFrame, src: str = ARCHIVE_URL) -> DataFrame:
    """``fullname`` of every path whose latest copy attempt from ``src`` succeeded."""
    ok = latest_attempts(copy_results).filter(F.col("ok") & F.col("source").startswith(src))
    return ok.select(F.substring(F.col("source"), len(src) + 1, 1 << 30).alias("fullname"))


def retry_failed_copies(copy_results: DataFrame) -> DataFrame:
    """Sources whose latest attempt failed, with attempt count, last error and destination."""
    last = latest_attempts(copy_results)
    return last.filter(~F.col("ok")).select("source", "destination", "attempts", "error")


def transfer_summary(copy_results: DataFrame, ledger: DataFrame, src: str = ARCHIVE_URL) -> DataFrame:
    """Attempts, successes, failures, bytes, seconds and distinct dataset-years copied."""
    totals = copy_results.agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("ok")).alias("successes"),
        F.count_if(~F.col("ok")).alias("failures"),
        F.sum(F.when(F.col("ok"), F.col("nbytes"))).alias("bytes"),
        F.sum("seconds").alias("seconds"))
    good = copy_results.filter(F.col("ok")).select(F.col("source")).distinct()
    keyed = ledger.select(F.concat(F.lit(src), F.col("fullname")).alias("source"), "dataid", "year")
    years = keyed.join(good, "source", "left_semi").select("dataid", "year").distinct() \
        .agg(F.count(F.lit(1)).alias("dataset_years"))
    # Both sides are single-row aggregates; they are paired on a constant key.
    one = F.lit(1).alias("_k")
    out = totals.select("*", one).join(years.select("*", one), "_k")
    return out.select(F.col("attempts").cast("long"), F.col("successes").cast("long"),
                      F.col("failures").cast("long"), F.col("bytes").cast("long"),
                      F.col("seconds").cast("double"), F.col("dataset_years").cast("long"))


def superseded_files(pairs: DataFrame, ledger: DataFrame) -> DataFrame:
    """Distinct ``old`` of (old, new) pairs whose ``new`` is held (status 0)."""
    held = ledger.filter(F.col("status") == 0).select(F.col("fullname").alias("new")).distinct()
    return pairs.join(held, "new", "left_semi").select("old").distinct()
