"""Bucket inventories: merging reports, comparing buckets and versions, audits.

Inventories are large fact tables (one row per object version).  Every
operator here is a filter, a projection, a hash aggregate or a bag
difference (``exceptAll``), so the work is spread by key and never gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from archspark.functions.paths import first_segment, strip_leading

DATA_ROOT = "pub/data/"


def merge_inventories(inventory: DataFrame, reports: list[str], checksum: bool = False) -> DataFrame:
    """Bag union of the rows of ``reports`` projected to key and size.

    With ``checksum`` the checksum algorithm is carried (NULL where absent).
    No dedupe and no ordering: duplicates across reports stay.
    """
    cols = ["key", "size"] + (["checksum_algorithm"] if checksum else [])
    return inventory.filter(F.col("report").isin(*reports)).select(*cols)


def missing_in_destination(src: DataFrame, dst: DataFrame) -> DataFrame:
    """Multiset difference on (key, size): a size mismatch counts as missing."""
    return src.select("key", "size").exceptAll(dst.select("key", "size"))


def snapshot_diff(prev: DataFrame, curr: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Rows added (in ``curr`` only) and removed (in ``prev`` only), as bags of whole rows."""
    cols = cols or prev.columns
    p, c = prev.select(*cols), curr.select(*cols)
    added = c.exceptAll(p).withColumn("change", F.lit("added"))
    removed = p.exceptAll(c).withColumn("change", F.lit("removed"))
    return added.unionByName(removed).select("change", *cols)


def matching_shards(rows: DataFrame, pattern: str, shard_cols=("report", "shard"),
                    col: str = "key") -> DataFrame:
    """Every row of each shard that has at least one row whose ``col`` matches ``pattern``."""
    shard_cols = list(shard_cols)
    hits = rows.filter(F.col(col).rlike(pattern)).select(*shard_cols).distinct()
    return rows.join(hits, shard_cols, "left_semi")


def expand_versions(keys: DataFrame, versions: DataFrame, prefix: bool = False) -> DataFrame:
    """Every stored version (distinct key, version_id) of each listed key.

    ``keys`` has one column ``key``.  With ``prefix`` a version matches when
    its key starts with a listed key.  That theta join is made an equi-join:
    each stored key is cut at the distinct lengths of the listed keys (a
    bounded set of small integers) and the cuts are joined to the list, so no
    key-by-key product is formed.
    """
    v = versions.select("key", "version_id", "is_latest")
    wanted = keys.select("key").filter(F.col("key").isNotNull()).distinct()
    if not prefix:
        hits = v.join(wanted, "key", "left_semi")
    else:
        lengths = sorted(r.n for r in wanted.select(F.length("key").alias("n")).distinct().collect())
        k = F.col("key")
        cuts = F.array(*[F.when(F.length(k) >= n, F.substring(k, 1, n)) for n in lengths]) \
            if lengths else F.array().cast("array<string>")
        expanded = v.select("*", F.explode(cuts).alias("_p"))
        hits = expanded.join(wanted.withColumnRenamed("key", "_p"), "_p", "left_semi").drop("_p")
    return hits.dropDuplicates(["key", "version_id"])


def under_prefixes(df: DataFrame, prefixes: DataFrame, col: str = "key") -> DataFrame:
    """Rows whose ``col`` starts with any value of ``prefixes.prefix`` (literal, case-sensitive).

    The prefix test is an equi-join: each value is cut at the distinct
    prefix lengths (a bounded set of small integers) and the cuts are
    semi-joined to the prefix list.
    """
    wanted = prefixes.select("prefix").filter(F.col("prefix").isNotNull()).distinct()
    lengths = sorted(r.n for r in wanted.select(F.length("prefix").alias("n")).distinct().collect())
    if not lengths:
        return df.limit(0)
    k = F.col(col)
    cuts = F.array_distinct(F.array(*[F.when(F.length(k) >= n, F.substring(k, 1, n)) for n in lengths]))
    tagged = df.withColumn("_row", F.monotonically_increasing_id())
    hits = tagged.select("_row", F.explode(cuts).alias("prefix")).join(wanted, "prefix", "left_semi") \
        .select("_row").distinct()
    return tagged.join(hits, "_row", "left_semi").drop("_row")


def list_objects(inventory: DataFrame, report: str, roots: list[str] | DataFrame,
                 all_versions: bool = False) -> DataFrame:
    """Objects of a report under any of ``roots`` (literal prefixes, a list or a ``prefix`` table).

    A key under two roots appears once.  Without ``all_versions`` only
    latest rows (NULL counts as latest) are kept, each (key, version_id) once.
    """
    df = inventory.filter(F.col("report") == report).select("bucket", "key", "size", "version_id",
                                                            "is_latest")
    if isinstance(roots, DataFrame):
        df = under_prefixes(df, roots)
    else:
        cond = F.lit(False)
        for r in roots:
            cond = cond | F.col("key").startswith(r)
        df = df.filter(cond)
    if all_versions:
        return df.select("bucket", "key", "size", "version_id")
    df = df.filter(F.coalesce(F.col("is_latest"), F.lit(True)))
    return df.select("bucket", "key", "size", "version_id").dropDuplicates(["key", "version_id"])


def noncurrent_versions(versions: DataFrame) -> DataFrame:
    """Distinct non-latest versions and their bytes per top-level folder."""
    old = versions.filter(F.col("is_latest") == F.lit(False))
    distinct = old.groupBy("key", "version_id").agg(F.max("size").alias("size"))
    return distinct.groupBy(first_segment(F.col("key")).alias("folder")).agg(
        F.count(F.lit(1)).alias("versions"), F.sum("size").alias("bytes"))


def audit_holdings(ledger: DataFrame, objects: DataFrame, data_root: str = DATA_ROOT) -> DataFrame:
    """Held (fullname, filesize) rows missing from the inventory or stored with another size.

    Only missions (first key segment) that the inventory covers are checked.
    The inventory is reduced to (key, sizes) per key first, then joined once.
    """
    held = ledger.filter(F.col("status") == 0).select("fullname", "filesize").distinct()
    held = held.withColumn("key", strip_leading(F.col("fullname"), data_root))
    missions = objects.select(first_segment(F.col("key")).alias("_m")).distinct()
    held = held.join(missions, first_segment(F.col("key")) == F.col("_m"), "left_semi")
    sizes = objects.groupBy("key").agg(F.collect_set("size").alias("_sizes"))
    j = held.join(sizes, "key", "left")
    problem = (F.when(F.col("_sizes").isNull(), F.lit("missing"))
               .when(~F.array_contains(F.col("_sizes"), F.col("filesize")), F.lit("size")))
    return j.select("fullname", "filesize", problem.alias("problem")).filter(F.col("problem").isNotNull())
