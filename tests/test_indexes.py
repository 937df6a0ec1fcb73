"""Index layouts, validation and repair, index builders and the index writer."""

import os
from datetime import datetime

from pyspark.sql import functions as F

from archspark.operators import indexes as idx
from archspark.sinks import writers
from archspark.sources.index import read_index
from archspark.sources.listing import read_tree_listing
from archspark.session import scratch_dir
from conftest import rows

LINES = "line_id bigint, index_file string, line_no int, line string"


def index_lines(spark):
    files = {
        "s3://b/m/indices/A_X_2020.csv": ["#start, stop, datakey, filesize",
                                          "2020-01-01T00:00:00Z,2020-01-02T00:00:00Z,s3://b/a1.cdf,10",
                                          "2020-01-02T00:00:00Z,2020-01-02T00:00:00Z,s3://b/a2.cdf,20"],
        "s3://b/m/indices/B_2021.csv": ["2021-03-01T00:00:00Z,2021-03-01T00:00:00Z,s3://b/b1.cdf,5"],
        "s3://b/m/indices/C_2019.csv": ["#start,key,filesize,stop,checksum,checksum_algorithm",
                                        "2019-05-01T00:00:00Z,s3://b/c1.cdf,7,2019-05-02T00:00:00Z,abc,SHA1"],
        "s3://b/m/indices/D_2018.csv": ["#time, s3key, filesize", "2018-01-01T00:00:00Z,s3://b/d1.cdf,3",
                                        "2018-01-01T00:00:00Z,s3://b/d2.cdf"],
        # Made up for the test: header claims start, stop, key, size but rows are start, key, size, stop.
        "s3://b/m/indices/E_2017.csv": ["#start, stop, key, filesize",
                                        "2017-01-01T00:00:00Z,s3://b/e1.cdf,4,2017-01-02T00:00:00Z",
                                        "2017-01-02T00:00:00Z,s3://b/e2.cdf"],
    }
    data, n = [], 0
    for f, lines in files.items():
        for i, line in enumerate(lines, 1):
            n += 1
            data.append((n, f, i, line))
    return spark.createDataFrame(data, LINES)


def test_read_index_layouts(spark):
    got = {(r.index_file.rsplit("/", 1)[-1], r.line_no): (r.dataid, r.year, r.start, r.stop, r.datakey, r.filesize)
           for r in read_index(index_lines(spark)).collect()}
    assert got[("A_X_2020.csv", 2)] == ("A_X", 2020, datetime(2020, 1, 1), datetime(2020, 1, 2), "s3://b/a1.cdf", 10)
    assert got[("B_2021.csv", 1)][4] == "s3://b/b1.cdf"
    assert got[("C_2019.csv", 2)][3] == datetime(2019, 5, 2)
    assert got[("D_2018.csv", 2)] == ("D", 2018, datetime(2018, 1, 1), None, "s3://b/d1.cdf", 3)
    assert ("D_2018.csv", 3) not in got


def test_validate_and_repair(spark):
    lines = index_lines(spark)
    verdict = {r.index_file.rsplit("/", 1)[-1]: (r.rows, r.short_rows, r.good)
               for r in idx.validate_index(lines).collect()}
    assert verdict["A_X_2020.csv"] == (2, 0, True)
    assert verdict["E_2017.csv"] == (2, 1, False)
    assert verdict["D_2018.csv"][2] is False
    fixed = [r for r in idx.repair_index(lines).collect() if r.index_file.endswith("E_2017.csv")]
    assert [(r.start, r.stop, r.datakey, r.filesize) for r in fixed] == \
        [("2017-01-01T00:00:00Z", "2017-01-02T00:00:00Z", "s3://b/e1.cdf", "4")]
    report = {r.index_file.rsplit("/", 1)[-1]: (r.repaired, r.rows, r.dropped)
              for r in idx.repair_report(lines).collect()}
    assert report["E_2017.csv"] == (True, 1, 1)
    assert report["A_X_2020.csv"] == (False, 2, 0)


def test_index_from_tree(spark):
    lines = spark.createDataFrame([
        (1, "|-- [    4096000]  global/2020/20200201/2020020102.net.01s.dmap"),
        (2, "`-- [      81920]  station/2024/20240101/20240101_AAA.01s.dmap"),
        (3, "|-- 20240101"), (4, ""), (5, "2 directories, 2 files"),
        (6, "`-- [      81920]  station/2024/20241301/20241301_AAA.01s.dmap")], "line_id bigint, line string")
    tree = read_tree_listing(lines)
    assert len(rows(tree)) == 3
    got = rows(idx.index_from_tree(tree, "S"), "datakey", "start", "filesize")
    assert got == [("s3://arx-open/stations/global/2020/20200201/2020020102.net.01s.dmap",
                    datetime(2020, 2, 1, 2), 4096000),
                   ("s3://arx-open/stations/station/2024/20240101/20240101_AAA.01s.dmap",
                    datetime(2024, 1, 1), 81920)]


def test_index_from_inventory(spark):
    objs = spark.createDataFrame([
        ("bk", "SAT/s1/plasma/fast/l2/ion/2021/11/x_20211128063000_v1.cdf", 1),
        ("bk", "SAT/s1/mag/slow/l2/2021/11/x_20211128_v1.cdf", 2),
        ("bk", "SAT/s1/mag/slow/l2/2021/11/x_v1.cdf", 3),
        ("bk", "SAT/s1/mag/slow/l3/2021/x_20211128_v1.cdf", 4)], "bucket string, key string, size bigint")
    got = rows(idx.index_from_inventory(objs), "dataid", "year", "start")
    assert got == [("S1_MAG_SLOW", 2021, datetime(2021, 11, 28)),
                   ("S1_PLASMA_FAST", 2021, datetime(2021, 11, 28, 6, 30))]
    assert len(rows(idx.inventory_rejects(objs))) == 2


def test_index_from_inventory_without_year_folder(spark):
    objs = spark.createDataFrame([
        ("bk", "SAT/s1/mag/l2/x_20211128063000_v1.cdf", 1),
        ("bk", "x_20211128_v1.cdf", 2)], "bucket string, key string, size bigint")
    assert rows(idx.index_from_inventory(objs), "dataid", "year", "datakey") == [
        ("S1_MAG", 2021, "s3://bk/SAT/s1/mag/l2/x_20211128063000_v1.cdf")]
    assert rows(idx.inventory_rejects(objs)) == [("x_20211128_v1.cdf", "no dataset")]


def test_build_and_write_index_round_trip(spark):
    ledger = spark.createDataFrame([
        ("pub/data/sat/mag/2020/sat_mag_20200105_v01.cdf", "sat_mag_20200105_v01.cdf", 5, datetime(2020, 1, 5)),
        ("pub/data/sat/mag/2020/sat_mag_20200101_v01.cdf", "sat_mag_20200101_v01.cdf", 100, datetime(2020, 1, 1)),
        ("pub/data/sat/mag/2021/sat_mag_20210101_v01.nc", "sat_mag_20210101_v01.nc", 7, datetime(2021, 1, 1))],
        "fullname string, filename string, filesize bigint, start timestamp_ntz") \
        .selectExpr("*", "'SAT_MAG' AS dataid", "'pub/data/sat/mag' AS base", "year(start) AS year", "0 AS status")
    built = idx.build_index(ledger)
    assert rows(built, "datakey", "stop")[0] == ("s3://arx-open/sat/mag/2020/sat_mag_20200101_v01.cdf",
                                                 datetime(2020, 1, 5))
    root = scratch_dir(spark, "test-index") + "/"
    empty = spark.createDataFrame([("SAT_MAG", 2019, "pub/data/sat/mag")], "dataid string, year int, base string")
    for _ in range(2):
        written = rows(writers.write_index(built, root=root, empty=empty), "path", "rows")
    assert [(p.rsplit("/", 1)[-1], n) for p, n in written] == \
        [("SAT_MAG_2019.csv", 0), ("SAT_MAG_2020.csv", 2), ("SAT_MAG_2021.csv", 1)]
    path = root.replace("file:", "") + "sat/indices/SAT_MAG_2020.csv"
    text = open(path).read().splitlines()
    assert text == ["#start, stop, datakey, filesize",
                    "2020-01-01T00:00:00Z,2020-01-05T00:00:00Z,s3://arx-open/sat/mag/2020/sat_mag_20200101_v01.cdf,100",
                    "2020-01-05T00:00:00Z,2020-01-05T00:00:00Z,s3://arx-open/sat/mag/2020/sat_mag_20200105_v01.cdf,5"]
    assert open(root.replace("file:", "") + "sat/indices/SAT_MAG_2019.csv").read() == \
        "#start, stop, datakey, filesize\n"
    assert not any(n.startswith(".tmp") for n in os.listdir(root.replace("file:", "") + "sat/indices"))


def test_index_gaps_against_brute_force(spark):
    from datetime import timedelta
    t0 = datetime(2020, 1, 1)
    # Hourly files with one missing stretch, a repeated start, a dateless row
    # and a dataset with a single file.
    hours = [0, 1, 2, 3, 9, 10, 11, 11, 12]
    data = [("A", f"pub/data/a/a_{i}.cdf", f"a_{i:02d}.cdf", 100, t0 + timedelta(hours=h), 2020, 0)
            for i, h in enumerate(hours)]
    data += [("A", "pub/data/a/a_x.cdf", "a_x.cdf", 5, None, 0, 0),
             ("B", "pub/data/b/b_0.cdf", "b_0.cdf", 7, t0, 2020, 0)]
    ledger = spark.createDataFrame(
        data, "dataid string, fullname string, filename string, filesize bigint, start timestamp_ntz, "
              "year int, status int").withColumn("base", F.lit("pub/data"))
    got = [(r.dataid, r.start, r.gap_seconds, r.cadence_seconds)
           for r in idx.index_gaps(idx.build_index(ledger)).collect()]
    ordered = sorted((d for d in data if d[4] is not None), key=lambda d: (d[0], d[2], d[1]))
    steps = {}
    for a, b in zip(ordered, ordered[1:]):
        if a[0] == b[0] and (b[4] - a[4]).total_seconds() > 0:
            steps.setdefault(a[0], []).append((a[4], int((b[4] - a[4]).total_seconds())))
    expected = []
    for dataid, pairs in steps.items():
        values = sorted(v for _, v in pairs)
        median = values[(len(values) - 1) // 2]
        expected += [(dataid, s, v, median) for s, v in pairs if v > 3 * median]
    assert sorted(got) == sorted(expected)
    assert got == [("A", t0 + timedelta(hours=3), 6 * 3600, 3600)]
