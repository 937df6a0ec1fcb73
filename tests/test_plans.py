"""Global orders, byte caps, batches and delete plans."""

from archspark.operators import transfer as tr
from archspark.operators.common import with_global_order
from archspark.operators.inventory import expand_versions, missing_in_destination
from conftest import rows
from pyspark.sql import functions as F

GB = 10 ** 9


def test_plan_transfer_includes_crossing_file(spark):
    ledger = spark.createDataFrame([(f"f{i}.cdf", f"p/f{i}.cdf", GB, 1) for i in range(4)] +
                                   [("z.cdf", "p/z.cdf", None, 1), ("held.cdf", "p/held.cdf", GB, 0)],
                                   "filename string, fullname string, filesize bigint, status int")
    got = rows(tr.plan_transfer(ledger, cap_gb=2), "ordinal", "fullname", "before")
    assert got == [(0, "p/f0.cdf", 0), (1, "p/f1.cdf", GB), (2, "p/f2.cdf", 2 * GB)]
    assert len(rows(tr.plan_transfer(ledger, cap_gb=2, limit=2))) == 2


def test_global_order_does_not_depend_on_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"), (F.col("id") % 13).alias("v"))
    def ordered(out):
        return sorted((r.k, r.ordinal, r.before) for r in out.collect())

    one = ordered(with_global_order(df, [F.col("k")], before_of="v", partitions=1))
    many = ordered(with_global_order(df.repartition(7), [F.col("k")], before_of="v", partitions=11))
    assert one == many
    assert [r[1] for r in one] == list(range(5000))
    by_key = {k: v for k, v in df.collect()}
    running = 0
    for k, _, before in one:
        assert before == running
        running += by_key[k]


def test_deletion_order_children_first_and_batches_cover_all(spark):
    objs = spark.createDataFrame([("a/", None), ("a/b/", None), ("a/b/c.cdf", "v1"), ("a/b/c.cdf", "v2"),
                                  ("a/b/c.cdf", None), ("a/d.cdf", "v1"), ("a/d.cdf", "v1")],
                                 "key string, version_id string")
    order = tr.deletion_order(objs)
    got = [(r.key, r.version_id) for r in order.orderBy("ordinal").collect()]
    assert got == [("a/d.cdf", "v1"), ("a/d.cdf", "v1"), ("a/b/c.cdf", "v2"), ("a/b/c.cdf", "v1"),
                   ("a/b/c.cdf", None), ("a/b/", None), ("a/", None)]
    batches = rows(tr.assign_batches(order, size=3, per_wave=2), "ordinal", "batch", "wave")
    assert [b for _, b, _ in batches] == [0, 0, 0, 1, 1, 1, 2]
    assert [w for _, _, w in batches] == [0, 0, 0, 0, 0, 0, 1]
    window = rows(tr.deletion_order(objs, start=2, end=4), "ordinal")
    assert window == [(2,), (3,)]


def test_missing_in_destination_is_a_bag_difference(spark):
    src = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), ("c", 3)], "key string, size bigint")
    dst = spark.createDataFrame([("a", 1), ("b", 9), ("d", 4)], "key string, size bigint")
    assert rows(missing_in_destination(src, dst)) == [("a", 1), ("b", 2), ("c", 3)]


def test_expand_versions_exact_and_prefix(spark):
    versions = spark.createDataFrame([("x/a.cdf", "1", True), ("x/a.cdf", "2", False), ("x/a.cdf.bak", "1", True),
                                      ("x/b.cdf", None, True), ("x/b.cdf", None, True)],
                                     "key string, version_id string, is_latest boolean")
    keys = spark.createDataFrame([("x/a.cdf",), ("x/b.cdf",)], "key string")
    assert rows(expand_versions(keys, versions), "key", "version_id") == \
        sorted([("x/a.cdf", "1"), ("x/a.cdf", "2"), ("x/b.cdf", None)], key=repr)
    assert len(rows(expand_versions(keys, versions, prefix=True))) == 4


def test_plan_copy_transport_and_staging(spark):
    ledger = spark.createDataFrame([("pub/data/m/a.cdf", 5, 1), ("pub/data/m/a.cdf", 5, 1), ("pub/data/m/b.cdf", 5, 0)],
                                   "fullname string, filesize bigint, status int")
    got = rows(tr.plan_copy(ledger, staging="s3://stage/"), "source", "dest", "transport")
    assert got == [("https://archive.example.org/pub/data/m/a.cdf", "s3://stage/m/a.cdf", "http")]
