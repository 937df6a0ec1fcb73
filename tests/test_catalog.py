"""Catalog merges, metadata and dataset roots over small made-up tables."""

import json
from datetime import datetime

from archspark.operators import catalog
from archspark.operators.transfer import superseded_files
from archspark.sources.catalog import read_catalog_json

from tests.conftest import rows

FIELDS = "id string, title string, start timestamp_ntz, stop timestamp_ntz, contact string"


def day(n):
    return datetime(2020, 1, n)


def test_merge_widens_the_time_range_and_keeps_the_entry(spark):
    known = spark.createDataFrame([("a", "T", day(2), day(5), "x"), ("c", "C", day(1), None, "x")], FIELDS)
    new = spark.createDataFrame([("a", "U", day(1), None, "y"), ("b", "B", day(3), day(4), "y")], FIELDS)
    assert rows(catalog.merge_catalog(known, new), "id", "title", "start", "stop") == [
        ("a", "T", day(1), day(5)), ("b", "B", day(3), day(4)), ("c", "C", day(1), None)]


def test_metadata_comes_from_the_catalog_first(spark):
    ids = spark.createDataFrame([("a",), ("a",), ("b",), ("n",), (None,)], "dataid string")
    known = spark.createDataFrame([("a", None, day(2), day(5), "x")], FIELDS)
    described = spark.createDataFrame([("a", "U", day(1), None, "y"), ("b", "B", day(3), day(4), "y")], FIELDS)
    assert rows(catalog.attach_metadata(ids, known, described), "id", "source", "title", "contact") == [
        ("a", "catalog", None, "x"), ("b", "provider", "B", "y"), ("n", "none", None, None)]


def test_times_are_rewritten_or_null(spark):
    entries = spark.createDataFrame([("a", "2020-01-02"), ("b", "2020-01-02T03:04:05Z"), ("c", "soon")], "id string, start string")
    assert rows(catalog.normalize_times(entries, ["start"])) == [
        ("a", "2020-01-02T00:00:00Z"), ("b", "2020-01-02T03:04:05Z"), ("c", None)]


def test_root_is_the_common_folder_without_its_year(spark):
    site = catalog.ARCHIVE_URL + "pub/data/"
    files = spark.createDataFrame([("x", site + "m/x/2020/a.cdf"), ("x", site + "m/x/2021/b.cdf"), ("y", site + "n/2020/a.cdf")],
                                  "dataid string, Name string")
    assert rows(catalog.dataset_roots(files), "dataid", "root", "top") == [("x", "pub/data/m/x", "m"), ("y", "pub/data/n", "n")]


def test_superseded_files_wait_for_the_new_one(spark):
    pairs = spark.createDataFrame([("a1", "a2"), ("a1", "a2"), ("b1", "b2")], "old string, new string")
    ledger = spark.createDataFrame([("a2", 0), ("b2", 1)], "fullname string, status int")
    assert rows(superseded_files(pairs, ledger)) == [("a1",)]


def test_stub_of_single_fields_is_one_entry(spark, tmp_path):
    files = {"stub": [{"id": "a"}, {"title": "T"}, {"start": "2020-01-01"}], "whole": [{"id": "b", "title": "B"}, {"dataset_id": "c"}],
             "bare": [{"id": "d"}, {"id": "e"}]}
    for name, entries in files.items():
        (tmp_path / f"{name}.json").write_text(json.dumps({"catalog": entries}))
    assert rows(read_catalog_json(spark, str(tmp_path)), "id", "title", "start") == [
        ("a", "T", "2020-01-01"), ("b", "B", None), ("c", None, None), ("d", None, None), ("e", None, None)]
