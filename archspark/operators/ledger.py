"""The holdings ledger: one row per (fullname, filesize, status).

Statuses: -2 deleted, -1 to delete, 0 held, 1 to fetch.  A listing run adds
transient statuses 2 (listed) and 3 (listed and modified since the last run).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from archspark.functions.paths import basename, strip_leading
from archspark.operators.common import latest_by

KEY = ["fullname", "filesize"]
ATTRS = ["filename", "start", "dataid", "base", "year"]
LEDGER_COLUMNS = ["fullname", "filesize", "filename", "dataid", "base", "year", "start", "status"]
GB = 10 ** 9


def flag_modified(listing: DataFrame, lastdate) -> DataFrame:
    """Adds ``status``: 3 when mtime cut to the minute is after ``lastdate``, else 2."""
    if lastdate is None:
        return listing.withColumn("status", F.lit(2))
    cut = F.date_trunc("minute", F.col("mtime")).cast("timestamp_ntz")
    after = cut > F.lit(lastdate).cast("timestamp_ntz")
    return listing.withColumn("status", F.when(after, F.lit(3)).otherwise(F.lit(2)))


def collapse_incoming(incoming: DataFrame) -> DataFrame:
    """One incoming row per key, the one with the highest status."""
    return latest_by(incoming, KEY, [F.col("status")], ATTRS + ["status"])


def reconcile(ledger: DataFrame, incoming: DataFrame) -> DataFrame:
    """The next ledger from the prior one and a complete listing (statuses 2 and 3).

    Per key: -2 rows stay; pending rows (1) are re-derived; held or
    to-delete rows (0, -1) stay held when listed unchanged, are fetched again
    when modified and are marked -1 when absent; a listed key with no held
    row is fetched (status 1).  A key has at most four prior rows (one per
    status), so they are gathered per key and the whole step is a single
    full outer join of two key-partitioned aggregates.
    """
    inc = collapse_incoming(incoming.select(*KEY, *ATTRS, "status"))
    inc = inc.select(*KEY, F.struct(*ATTRS, "status").alias("inc"))
    prior = ledger.groupBy(*KEY).agg(
        F.collect_list(F.struct(*ATTRS, F.col("status").cast("int").alias("status"))).alias("rows"))
    j = prior.join(inc, KEY, "full_outer")
    rows = F.coalesce(F.col("rows"), F.array().cast(prior.schema["rows"].dataType))

    def row(status: int, src: Column) -> Column:
        return F.struct(*[src[a].alias(a) for a in ATTRS], F.lit(status).alias("status"))

    deleted = F.filter(rows, lambda r: r["status"] == -2)
    active = F.filter(rows, lambda r: r["status"].isin(0, -1))
    # Prefer the held row's attributes when both 0 and -1 exist.
    held = F.array_sort(active, lambda a, b: b["status"] - a["status"])
    absent = F.transform(active, lambda r: row(-1, r))
    keep_held = F.array(row(0, F.get(held, 0)))
    fetch = F.array(row(1, F.col("inc")))
    listed = F.when((F.size(active) > 0) & (F.col("inc.status") == 2), keep_held).otherwise(fetch)
    out = F.concat(deleted, F.when(F.col("inc").isNull(), absent).otherwise(listed))
    result = j.select(*KEY, F.explode(out).alias("r")).select(
        *KEY, *[F.col("r." + a).alias(a) for a in ATTRS], F.col("r.status").alias("status"))
    return result.dropDuplicates(KEY + ["status"]).select(*LEDGER_COLUMNS)


def register_new(ledger: DataFrame, incoming: DataFrame) -> DataFrame:
    """Existing rows unchanged plus incoming keys absent from the ledger, as status 1."""
    first = latest_by(incoming.filter(F.col("filesize").isNotNull()), KEY,
                      [-F.col("line_id")], ["filename"])
    new = first.join(ledger.select(*KEY).distinct(), KEY, "left_anti")
    existing = ledger.select(*KEY, "filename", F.col("status").cast("int"))
    return existing.unionByName(new.select(*KEY, "filename", F.lit(1).alias("status")))


def holdings_diff(upstream: DataFrame, held: DataFrame, key: str = "filename") -> DataFrame:
    """Each distinct key with ``side``: upstream_only, held_only or both."""
    u = upstream.select(key).distinct().withColumn("_u", F.lit(True))
    h = held.select(key).distinct().withColumn("_h", F.lit(True))
    j = u.join(h, key, "full_outer")
    side = (F.when(F.col("_u") & F.col("_h"), F.lit("both"))
            .when(F.col("_u"), F.lit("upstream_only")).otherwise(F.lit("held_only")))
    return j.select(key, side.alias("side"))


def apply_results(ledger: DataFrame, copied: DataFrame | None = None, deleted: DataFrame | None = None,
                  bulk: bool = False) -> DataFrame:
    """Confirmed copies: 1 -> 0 and -1 -> -2 on that path.  Confirmed deletes: -1 -> -2.

    ``copied`` and ``deleted`` are single-column ``fullname`` tables.  With
    ``bulk``, every pending row is held and every -1 row deleted.
    """
    status = F.col("status")
    if bulk:
        return ledger.withColumn("status", F.when(status == 1, F.lit(0))
                                 .when(status == -1, F.lit(-2)).otherwise(status))
    df = ledger
    if copied is not None:
        df = df.join(copied.select("fullname").distinct().withColumn("_c", F.lit(True)), "fullname", "left")
    else:
        df = df.withColumn("_c", F.lit(None).cast("boolean"))
    if deleted is not None:
        df = df.join(deleted.select("fullname").distinct().withColumn("_d", F.lit(True)), "fullname", "left")
    else:
        df = df.withColumn("_d", F.lit(None).cast("boolean"))
    c = F.coalesce(F.col("_c"), F.lit(False))
    d = F.coalesce(F.col("_d"), F.lit(False))
    new = (F.when(c & (status == 1), F.lit(0)).when(c & (status == -1), F.lit(-2))
           .when(d & (status == -1), F.lit(-2)).otherwise(status))
    return df.withColumn("status", new.cast("int")).drop("_c", "_d")


def status_summary(ledger: DataFrame) -> DataFrame:
    """File count and gigabytes per status."""
    return ledger.groupBy("status").agg(
        F.count(F.lit(1)).alias("files"),
        (F.sum("filesize").cast("double") / GB).alias("gb"))


def duplicate_entries(ledger: DataFrame, keys=("fullname", "filesize")) -> DataFrame:
    """Rows whose key group has more than one row, with the group size ``n``.

    Counted by aggregation and joined back (null-safe, so NULL keys form a
    group), which adaptive skew handling splits if one key is very large.
    """
    keys = list(keys)
    counts = ledger.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    counts = counts.select(*[F.col(k).alias("_k_" + k) for k in keys], "n")
    cond = None
    for k in keys:
        c = ledger[k].eqNullSafe(counts["_k_" + k])
        cond = c if cond is None else cond & c
    return ledger.join(counts, cond, "inner").drop(*["_k_" + k for k in keys])


def dirty_partitions(ledger: DataFrame, statuses=(-1, 1), prior: DataFrame | None = None) -> DataFrame:
    """Distinct (dataid, year) touched by the given statuses, merged with ``prior``.

    Status 0 in ``statuses`` means every dataset-year is rebuilt.
    """
    df = ledger if 0 in statuses else ledger.filter(F.col("status").isin(*statuses))
    out = df.select("dataid", F.col("year").cast("int"))
    if prior is not None:
        out = out.unionByName(prior.select("dataid", F.col("year").cast("int")))
    return out.filter(F.col("dataid").isNotNull() & (F.col("year") != 0)).distinct()


def ledger_lookup(ledger: DataFrame, status: int | None = None, column: str | None = None,
                  value=None, limit: int | None = None) -> DataFrame:
    """Rows by status and/or column equality; with a limit, the first rows by key."""
    df = ledger
    if status is not None:
        df = df.filter(F.col("status") == status)
    if column is not None:
        df = df.filter(F.col(column) == F.lit(value))
    if limit is not None:
        df = df.orderBy("fullname", "filesize", "status").limit(limit)
    return df


def holdings_by_dataset_year(ledger: DataFrame) -> DataFrame:
    """Held files, bytes and first and last start per (dataid, year)."""
    held = ledger.filter((F.col("status") == 0) & (F.col("year") > 0))
    return held.groupBy("dataid", "year").agg(
        F.count(F.lit(1)).alias("files"), F.sum("filesize").alias("bytes"),
        F.min("start").alias("first_start"), F.max("start").alias("last_start"))


def ledger_as_of(log: DataFrame, version: int) -> DataFrame:
    """Ledger rows as they stood after ``version``, from the log of what each version changed.

    A row's state is the last change up to that version; rows then removed are left out.
    """
    cols = ["fullname", "filesize", "start", "dataid", "base", "year", "status"]
    state = latest_by(log.filter(F.col("version") <= version), ["row_id"], [F.col("version"), F.col("change_id")],
                      [*cols, "removed"])
    return state.filter(~F.col("removed")).select(
        "row_id", "fullname", basename(F.col("fullname")).alias("filename"), *cols[1:])


def checksum_mismatch(ledger: DataFrame, checks: DataFrame, files: DataFrame, src: str = "https://archive.example.org/",
                      dest_prefix: str = "s3://arx-open/", data_root: str = "pub/data/") -> DataFrame:
    """Held files whose latest stored SHA-1 equals none of the provider's, with source and destination to copy again.

    Text that doesn't encode 20 bytes counts as no digest.  Both digests are given as lower-case hexadecimal.
    """
    raw = F.expr("try_to_binary(sha1, 'base64')")
    stored = latest_by(checks, ["path"], [F.col("checked_at"), F.col("check_id")], ["sha1"]) \
        .select("path", F.when(F.octet_length(raw) == 20, F.lower(F.hex(raw))).alias("stored_sha1")) \
        .filter(F.col("stored_sha1").isNotNull())
    given = files.filter((F.col("ChecksumAlgorithm") == "SHA1") & F.col("Checksum").rlike(r"\A[0-9A-Fa-f]{40}\z")) \
        .select(F.col("Name").alias("source"), F.lower("Checksum").alias("_given"))
    path = strip_leading(F.col("fullname"), data_root)
    held = ledger.filter(F.col("status") == 0).select("fullname").distinct().select(
        "fullname", F.concat(F.lit(src), F.col("fullname")).alias("source"), path.alias("path"))
    found = held.join(stored, "path").join(given, "source").groupBy("fullname", "source", "path", "stored_sha1").agg(
        F.min("_given").alias("provider_sha1"), F.max(F.col("_given") == F.col("stored_sha1")).alias("_same"))
    return found.filter(~F.col("_same")).select("fullname", "source", F.concat(F.lit(dest_prefix), "path").alias("destination"),
                                                "stored_sha1", "provider_sha1")


def joint_coverage(ledger: DataFrame, data_root: str = "pub/data/") -> DataFrame:
    """Days on which two datasets of a mission both have held files: their number, first and last.

    Each dataset's days of a month are the bits of one number, so the pairs
    are joined by month and compared with one bitwise AND.
    """
    inside = rf"^{data_root}([^/]*)/"
    held = ledger.filter((F.col("status") == 0) & F.col("start").isNotNull() & F.col("fullname").rlike(inside))
    months = held.groupBy(F.regexp_extract("fullname", inside, 1).alias("mission"),
                          F.trunc(F.to_date("start"), "month").alias("month"), "dataid") \
        .agg(F.bit_or(F.expr("shiftleft(1, day(start) - 1)")).alias("days"))
    side = lambda p: months.select("mission", "month", F.col("dataid").alias(f"dataset_{p}"), F.col("days").alias(p))
    both = side("a").join(side("b"), ["mission", "month"]).filter("dataset_a < dataset_b") \
        .withColumn("both", F.expr("a & b")).filter("both <> 0")
    return both.groupBy("mission", "dataset_a", "dataset_b").agg(
        F.sum(F.bit_count("both")).cast("long").alias("days"),
        F.min(F.expr("date_add(month, bit_count((both & -both) - 1))")).alias("first_day"),
        F.max(F.expr("date_add(month, length(bin(both)) - 1)")).alias("last_day"))
