"""Copies that are read back: whole objects, and parts of large ones."""

import base64
import hashlib
import os
from datetime import datetime, timezone

import pytest

from archspark.sinks import mirror

from tests.conftest import rows

WHEN = datetime(2020, 5, 17, 3, 4, 5, 678000)
NAMES = {"m/a.cdf": b"abc" * 1000, "m/A.cdf": b"", "m/_hidden": b"\x00" * 2500, "m/.dot": b"1", "m/é ü/with space": b"x" * 1000, "m/lost": None}


def sha(data):
    return base64.b64encode(hashlib.sha1(data).digest()).decode()


@pytest.fixture
def objects(spark):
    return spark.createDataFrame([(p, c, WHEN) for p, c in NAMES.items()], "path string, content binary, modified timestamp_ntz")


def stored(root):
    found = {}
    for folder, _, files in os.walk(root):
        found |= {os.path.relpath(os.path.join(folder, f), root): open(os.path.join(folder, f), "rb").read() for f in files}
    return found


def test_mirror_keeps_bytes_and_times(spark, objects, tmp_path):
    want = sorted(((p, c is not None, None if c is None else len(c), None if c is None else sha(c)) for p, c in NAMES.items()), key=repr)
    for _ in range(2):
        result = mirror.mirror_bucket(objects, str(tmp_path))
        assert rows(result, "path", "ok", "nbytes", "sha1") == want
        assert [r.path for r in result.filter("error IS NOT NULL").collect()] == ["m/lost"]
        assert stored(tmp_path) == {p: c for p, c in NAMES.items() if c is not None}
    assert os.stat(tmp_path / "m/a.cdf").st_mtime == WHEN.replace(tzinfo=timezone.utc).timestamp()


def test_mirror_refuses_paths_that_lead_elsewhere(spark, tmp_path):
    made_up = spark.createDataFrame([("../out", b"x", None), ("fine", b"x", None)], "path string, content binary, modified timestamp")
    assert rows(mirror.mirror_bucket(made_up, f"{tmp_path}/in"), "path", "ok") == [("../out", False), ("fine", True)]
    assert stored(tmp_path) == {"in/fine": b"x"}


def expected_parts(size):
    return sorted((p, k, k * size, len(c[k * size:(k + 1) * size]), sha(c[k * size:(k + 1) * size]), sha(c))
                  for p, c in NAMES.items() if c is not None for k in range(max(1, -(-len(c) // size))))


def test_parts_join_to_the_object(objects, tmp_path):
    for size in (1000, 1000, 700, 10_000):
        copied, written, failed = mirror.copy_in_parts(objects, str(tmp_path), size)
        assert rows(copied) == expected_parts(size)
        assert rows(failed, "path") == [("m/lost",)]
        assert stored(tmp_path) == {p: c for p, c in NAMES.items() if c is not None}
    assert written.count() == 0  # all were there


def test_broken_off_copy_resumes_with_missing_parts(objects, tmp_path):
    # A run that broke off after two of three parts.
    parts = mirror._open_file(str(tmp_path), "m/a.cdf")
    os.makedirs(os.path.dirname(parts))
    with open(parts, "wb") as f:
        f.write(NAMES["m/a.cdf"][:2000])
    copied, written, _ = mirror.copy_in_parts(objects.filter("path = 'm/a.cdf'"), str(tmp_path), 1000)
    assert rows(written, "part") == [(2,)] and copied.count() == 3
    assert stored(tmp_path) == {"m/a.cdf": NAMES["m/a.cdf"]}


def test_changed_object_replaces_its_copy(spark, tmp_path):
    for content in (b"a" * 3000, b"a" * 1000 + b"b" * 2000, b"a" * 1500):
        copied, _, failed = mirror.copy_in_parts(spark.createDataFrame([("x", content)], "path string, content binary"), str(tmp_path), 1000)
        assert failed.count() == 0 and {r.object_sha1 for r in copied.collect()} == {sha(content)}
        assert stored(tmp_path) == {"x": content}


def test_parts_of_a_large_file_are_read_by_range(spark, tmp_path):
    data = os.urandom(5_000_001)
    (tmp_path / "source").write_bytes(data)
    files = [("big", f"{tmp_path}/source", len(data)), ("short", f"{tmp_path}/source", len(data) + 9), ("none", f"{tmp_path}/none", 5)]
    copied, written, failed = mirror.copy_in_parts(spark.createDataFrame(files, "path string, source string, length long"), f"{tmp_path}/to", 1 << 20)
    assert (tmp_path / "to/big").read_bytes() == data and copied.count() == 5
    assert sorted(r.path for r in failed.collect()) == ["none", "short"]
    assert not (tmp_path / "to/short").exists()
    # The length needn't fit an int.
    assert mirror.object_parts(spark.createDataFrame([("x", "y", 100 << 30)], "path string, source string, length long"), 1 << 30).count() == 100
