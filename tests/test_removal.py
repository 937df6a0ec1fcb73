"""Datasets that upstream dropped, and staged files that have arrived."""

import json
import os

import pytest

from archspark.plans import removal
from archspark.sinks import writers

from tests.conftest import rows
from tests.test_publishing import LEDGER, catalog, held

INVENTORY = "report string, bucket string, key string, version_id string, size long, is_latest boolean"


def remover(folder, refused=()):
    """Notes each removal as a file; some versions refuse to go."""
    def remove(path, version):
        if version in refused:
            raise OSError("refused")
        with open(os.path.join(folder, f"{path}@{version}".replace("/", "|")), "x"):
            pass
    return remove


@pytest.fixture
def noted(tmp_path):
    (tmp_path / "noted").mkdir()
    return lambda: sorted(n.replace("|", "/") for n in os.listdir(tmp_path / "noted"))


def test_dropped_dataset_goes_everywhere_and_the_rest_later(spark, tmp_path, noted):
    ledger = spark.createDataFrame([held("a", 1, dataid="OLD"), held("b", 2, -1, dataid="OLD"), held("shared", 3, dataid="OLD"),
                                    held("shared", 3, 1, dataid="D"), held("c", 4), held("lost", 5, dataid="OLD")], LEDGER)
    inventory = spark.createDataFrame(
        [("src", "open", "m/a", None, 10, True), ("src", "open", "m/a", None, 12, True), ("dst", "backup", "m/a", "1", 10, False),
         ("dst", "backup", "m/b", "bad", 5, True), ("dst", "backup", "m/b", "2", 6, False), ("dst", "backup", "m/shared", "1", 7, True),
         ("dst", "backup", "m/ab", "1", 9, True), ("dst", "backup", "m/c", "1", 9, True)], INVENTORY)
    described = spark.createDataFrame([("D",)], "Id string")
    entries, out = catalog(spark, "OLD", "D", "old"), str(tmp_path / "out")
    report = removal.retire_datasets(entries, described, ledger, inventory, out, remover(tmp_path / "noted", {"bad"}))
    assert rows(report) == [("OLD", 3, 4, 33), ("old", 0, 0, 0)]
    assert noted() == ["s3://arx-open/m/indices/OLD_2020.csv@None", "s3://backup/m/a@1", "s3://backup/m/b@2", "s3://open/m/a@None"]
    after = writers.read_snapshot(spark, f"{out}/ledger")
    assert rows(after, "filename", "dataid", "status") == [("a", "OLD", -2), ("b", "OLD", -1), ("c", "D", 0), ("lost", "OLD", -2),
                                                          ("shared", "D", 1), ("shared", "OLD", 0)]
    left = json.loads(spark.read.text(f"{out}/catalog_json").first()[0])["catalog"]
    assert [e["id"] for e in left] == ["D"]
    # The next run starts from the written ledger and catalog, and has only the refused version left to delete.
    again = removal.retire_datasets(catalog(spark, "D"), described, after, inventory, out, remover(tmp_path / "noted"))
    assert again.count() == 0 and "s3://backup/m/b@bad" in noted() and len(noted()) == 5
    assert rows(writers.read_snapshot(spark, f"{out}/ledger").filter("filename = 'b'"), "status") == [(-2,)]


def test_staging_is_cleared_once_all_files_are_there(spark, tmp_path, noted):
    log = [("D", "s3://open/m/d/", "s3://stage/old/m/d/", 1), ("D", "s3://open/m/d/", "s3://stage/run/m/d/", 2),
           ("HALF", "s3://open/m/h/", "s3://stage/run/m/h/", 3), ("NONE", "s3://open/m/n/", "s3://stage/run/m/n/", 4)]
    log = spark.createDataFrame([(*r[:3], None, None, None, r[3]) for r in log],
                                "dataid string, destination string, staging string, subdir string, registryloc string, catalog_stub string, seq long")
    files = spark.createDataFrame([("D", "web/m/d/1", 5), ("D", "web/m/d/1", 6), ("D", "web/m/d/2", None), ("HALF", "web/m/h/1", 5),
                                   ("HALF", "web/m/h/2", 5), ("HALF", "web/m/h/3", 5), ("OTHER", "web/m/o/1", 5)],
                                  "dataid string, Name string, Length long")
    inventory = spark.createDataFrame([("src", "open", "m/d/1", None, 6, True), ("src", "open", "m/d/2", None, 1, True),
                                       ("src", "open", "m/h/1", None, 5, True), ("src", "open", "m/h/2", None, 4, True),
                                       ("src", "open", "m/h/3", None, 5, False), ("dst", "open", "m/h/3", None, 5, True)], INVENTORY)
    report = removal.clear_staging(log, files, inventory, str(tmp_path / "out"), remover(tmp_path / "noted"), "src", "web/")
    assert rows(report, "dataid", "staging", "files", "arrived", "cleared") == [
        ("D", "s3://stage/run/m/d/", 2, 2, True), ("HALF", "s3://stage/run/m/h/", 3, 1, False), ("NONE", "s3://stage/run/m/n/", 0, 0, False)]
    assert noted() == ["s3://stage/run/m/d/1@None", "s3://stage/run/m/d/2@None"]
    assert rows(writers.read_snapshot(spark, f"{tmp_path}/out/not_arrived")) == [("HALF", "web/m/h/2"), ("HALF", "web/m/h/3")]
