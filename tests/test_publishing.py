"""Written results: whole catalog entries, staged files, deletes by version, late listing lines."""

import json
from datetime import datetime

from archspark.plans import pipelines
from archspark.sinks import writers
from archspark.sources.catalog import CATALOG_COLUMNS

from tests.conftest import rows

LEDGER = "fullname string, filesize long, filename string, dataid string, base string, year int, start timestamp_ntz, status int"


def held(name, day, status=0, size=1, dataid="D"):
    start = datetime(2020, 1, day)
    return (f"pub/data/m/{name}", size, name, dataid, "pub/data/m", 2020, start, status)


def catalog(spark, *ids):
    schema = ", ".join(f"`{c}` {'array<string>' if c == 'collections' else 'string'}" for c in CATALOG_COLUMNS)
    known = {"title": "A title", "contact": "Someone", "start": "2019-01-01", "stop": "2019-02-01", "index": "s3://arx-open/m/indices/",
             "indextype": "csv", "collections": ["c"]}
    return spark.createDataFrame([tuple({**known, "id": i}.get(c) for c in CATALOG_COLUMNS) for i in ids], schema)


def test_published_catalog_keeps_title_and_contact(spark, tmp_path):
    ledger = spark.createDataFrame([held("a", 1), held("b", 3), held("c", 5, 1), held("n", 2, dataid="N"), held("o", 2, 1, dataid="N")], LEDGER)
    pipelines.publish_catalog(ledger, catalog(spark, "D", "X"), datetime(2021, 1, 1), str(tmp_path))
    text = spark.read.text(f"{tmp_path}/catalog_json").first()[0]
    entries = {e["id"]: e for e in json.loads(text)["catalog"]}
    assert sorted(entries) == ["D", "N", "X"]
    assert entries["D"]["title"] == entries["X"]["title"] == "A title" and entries["D"]["contact"] == "Someone"
    assert (entries["D"]["start"], entries["D"]["stop"]) == ("2020-01-01T00:00:00Z", "2020-01-03T00:00:00Z")
    assert entries["X"]["start"] == "2019-01-01T00:00:00Z"


def test_file_is_deleted_only_when_all_versions_are(spark, tmp_path):
    ledger = spark.createDataFrame([held("a", 1, -1), held("b", 1, -1)], LEDGER)
    inventory = spark.createDataFrame([("dst-2026-04-02", f"m/{n}", v) for n, v in (("a", "1"), ("a", "2"), ("b", "1"), ("b", "bad"))],
                                      "report string, key string, version_id string")

    def remove(path, version):
        if version == "bad":
            raise OSError("refused")

    _, after = pipelines.purge_deleted(ledger, inventory, str(tmp_path), "s3://backup/", dry_run=False, remove=remove)
    assert rows(after, "filename", "status") == [("a", -2), ("b", -1)]
    results = writers.read_snapshot(spark, f"{tmp_path}/delete_results")
    assert results.filter("deleted").count() == 3 and results.count() == 4


def test_staging_copies_files_and_writes_what_the_log_names(spark, tmp_path):
    source = tmp_path / "site"
    (source / "pub/data/m").mkdir(parents=True)
    (source / "pub/data/m/a.cdf").write_bytes(b"abc")
    files = spark.createDataFrame([("D", f"{source}/pub/data/m/a.cdf", "2020-01-01T00:00:00Z", "2020-01-02T00:00:00Z", 3, None, None)],
                                  "dataid string, Name string, StartTime string, EndTime string, Length long, Checksum string, ChecksumAlgorithm string")
    log = spark.createDataFrame([("OLD", "d", "s", "u", "r", "c", 7)],
                                "dataid string, destination string, staging string, subdir string, registryloc string, catalog_stub string, seq long")
    described = spark.createDataFrame([("D", "A title")], "Id string, Label string")
    staged = pipelines.stage_datasets(files, None, log, described, f"{tmp_path}/out", copy=True, src=f"{source}/").collect()
    assert open(staged[0]["datakey"], "rb").read() == b"abc"
    saved = {r["dataid"]: r for r in writers.read_snapshot(spark, f"{tmp_path}/out/move_log").collect()}
    assert saved["OLD"]["seq"] == 7 and saved["D"]["seq"] == 8
    assert json.load(open(saved["D"]["catalog_stub"]))["catalog"][0]["title"] == "A title"


def test_large_dataset_year_is_split_over_slices(spark):
    from archspark.operators.indexes import with_next_start
    days = [(("D", "E")[d % 9 == 0], 2020, datetime(2020, 1 + d // 28, 1 + d % 28) if d % 50 else None, f"{d:04}") for d in range(300)]
    df = spark.createDataFrame(days, "dataid string, year int, start timestamp_ntz, filename string")
    got = {r["filename"]: r["stop"] for r in with_next_start(df, ["filename"]).collect()}
    for dataset in "DE":
        own = [d for d in days if d[0] == dataset]
        for a, b in zip(own, own[1:] + [(None,) * 4]):
            assert got[a[3]] == (b[2] or a[2])


def test_inventory_to_index_takes_latest_objects_and_reports_rejects(spark):
    inventory = spark.createDataFrame([
        ("r", True, "SAT/s1/mag/l2/b_20211129_v1.cdf", 2),
        ("r", True, "SAT/s1/mag/l2/a_20211128_v1.cdf", 1),
        ("r", True, "SAT/s1/mag/l2/a_20211128_v1.cdf", 1),
        ("r", False, "SAT/s1/mag/l2/a_20211127_v0.cdf", 1),
        ("r", True, "notes.cdf", 3),
        ("other", True, "SAT/s1/mag/l2/c_20211130_v1.cdf", 4)],
        "report string, is_latest boolean, key string, size bigint").selectExpr("*", "'bk' AS bucket")
    found, rejects = pipelines.inventory_to_index(inventory, "r")
    assert rows(found, "dataid", "year", "start", "stop", "filesize") == [
        ("S1_MAG", 2021, datetime(2021, 11, 28), datetime(2021, 11, 29), 1),
        ("S1_MAG", 2021, datetime(2021, 11, 29), datetime(2021, 11, 29), 2)]
    assert rows(rejects) == [("notes.cdf", "no time")]


def stored_once(df):
    """Whether a listing's times come from stored rows instead of running the patterns of names again."""
    return "regexp_replace" not in df._jdf.queryExecution().optimizedPlan().toString()


def listed_files(spark):
    rules = spark.createDataFrame([(1, "M_A", "pub/data/m", "m_a_%Y%m%d_v%Q.cdf")], "rule_order long, dataid string, base string, template string")
    names = ["m_a_20200105_v1.cdf", "m_a_20201305_v1.cdf", "notes.cdf"]
    listing = spark.createDataFrame([(i, datetime(2020, 2, 1), 1, f"pub/data/m/{n}", n, n) for i, n in enumerate(names)],
                                    "line_id long, mtime timestamp_ntz, filesize long, fullname string, filename string, line string")
    return pipelines.incoming_listing(listing, rules, datetime(2020, 1, 1))


def test_rejects_of_a_listing_read_stored_times(spark):
    _, rejects = listed_files(spark)
    assert stored_once(rejects)
    assert rows(rejects, "filename", "reason") == [("m_a_20201305_v1.cdf", "no time"), ("notes.cdf", "no dataset")]


def test_incoming_files_of_a_listing_read_stored_times(spark):
    incoming, _ = listed_files(spark)
    assert stored_once(incoming)
    assert rows(incoming, "filename", "start", "status") == [("m_a_20200105_v1.cdf", datetime(2020, 1, 5), 3)]
