"""Copies are real, and only real copies count."""

import os
from datetime import datetime

from archspark.plans import pipelines
from archspark.sinks import writers

from tests.conftest import rows


def test_snapshot_without_marker_is_skipped(spark, tmp_path):
    root = str(tmp_path / "s")
    writers.write_snapshot(spark.range(3), root)
    os.makedirs(f"{root}/v=2")  # a write that broke off
    assert writers.read_snapshot(spark, root).count() == 3


def test_copy_objects_copies_or_says_so(spark, tmp_path):
    (tmp_path / "a").write_bytes(b"abc")
    plan = spark.createDataFrame([(f"{tmp_path}/a", f"{tmp_path}/b"), (f"{tmp_path}/none", f"{tmp_path}/c")],
                                 "source string, destination string")
    assert not any(r.ok for r in writers.copy_objects(plan, dry_run=True).collect())
    assert not (tmp_path / "b").exists()
    assert sorted((r.ok, r.nbytes) for r in writers.copy_objects(plan, retries=1).collect() if r.ok) == [(True, 3)]
    assert (tmp_path / "b").read_bytes() == b"abc"


def test_pending_files_are_held_once_copied(spark, tmp_path):
    (tmp_path / "site/pub/data/m").mkdir(parents=True)
    (tmp_path / "site/pub/data/m/a").write_bytes(b"abc")
    ledger = spark.createDataFrame(
        [(f"pub/data/m/{n}", 3, n, "D", "pub/data/m", 2020, datetime(2020, 1, 1), 1) for n in ("a", "missing")],
        "fullname string, filesize long, filename string, dataid string, base string, year int, start timestamp_ntz, status int")
    after, summary = pipelines.transfer_pending(ledger, None, f"{tmp_path}/out", src=f"{tmp_path}/site/",
                                                dst=f"{tmp_path}/store/", copy=True)
    assert rows(after, "filename", "status") == [("a", 0), ("missing", 1)]
    assert (tmp_path / "store/m/a").read_bytes() == b"abc"
    assert rows(summary, "attempts", "successes", "failures", "bytes") == [(2, 1, 1, 3)]


def test_station_files_of_one_name_are_all_kept(spark):
    # Two files of the same name in different folders of a made-up tree.
    names = ["station/a/20200101.txt", "station/b/20200101.txt"]
    tree = spark.createDataFrame([(n, "20200101.txt", 1) for n in names], "fullname string, filename string, filesize long")
    assert pipelines.station_index(tree).count() == 2


def test_only_the_planned_size_of_a_path_is_held(spark, tmp_path):
    gb = 1_000_000_000
    ledger = spark.createDataFrame(
        [("pub/data/m/a", size, "a", "D", "pub/data/m", 2020, datetime(2020, 1, 1), status) for size, status in ((3 * gb, 1), (4 * gb, 1), (5, -1))],
        "fullname string, filesize long, filename string, dataid string, base string, year int, start timestamp_ntz, status int")
    results = spark.createDataFrame([(1, f"{pipelines.ARCHIVE_URL}pub/data/m/a", "s3://arx-open/m/a", True, 3 * gb, 1.0, None, datetime(2020, 1, 2))],
                                    "attempt_id long, source string, destination string, ok boolean, nbytes long, seconds double, error string, finished_at timestamp_ntz")
    after, _ = pipelines.transfer_pending(ledger, results, str(tmp_path), cap_gb=2)
    assert rows(after, "filesize", "status") == [(3 * gb, 0), (4 * gb, 1), (5, -2)]
