"""Image headers are read by ranges and give dataset and time."""

import gzip
import json
from datetime import datetime

import pyarrow as pa

from archspark.operators import content
from archspark.plans.images import register_images
from archspark.sources.inventory import read_inventory_manifest
from conftest import rows


def header(**cards):
    """A made-up FITS header, filled up to its block."""
    text = "".join(f"{k:8}= {v}".ljust(80) for k, v in cards.items()) + "END".ljust(80)
    return text.ljust(-(-len(text) // 2880) * 2880).encode()


def image(data=b"", **second):
    return header(SIMPLE="T", BITPIX="8", NAXIS="1" if data else "0", NAXIS1=str(len(data))) \
        + data.ljust(-(-len(data) // 2880) * 2880, b"\0") + header(XTENSION="'IMAGE   '", BITPIX="8", NAXIS="0", **second)


class Counted:
    """A file that counts the bytes read from it."""

    def __init__(self, data):
        self.file, self.read_bytes = pa.BufferReader(data), 0

    def read(self, n):
        data = self.file.read(n)
        self.read_bytes += len(data)
        return data

    def seek(self, *to):
        return self.file.seek(*to)

    def tell(self):
        return self.file.tell()


def test_bytes_read_do_not_grow_with_the_image():
    read = []
    for length in (10, 5_000_000):
        data = image(b"x" * length, TELESCOP="'SDO/AIA'", CHECKSUM="'made up'")
        file = Counted(data)
        assert content._harvest_one(file, len(data), False)[0::2] == ("SDO/AIA", "unread")
        read.append(file.read_bytes)
    assert read == [5760, 5760]


def test_stored_files_read_like_bytes_at_hand(spark, tmp_path):
    files = {"a": image(b"x" * 9000, TELESCOP="'O''Hara  ' / name", T_OBS="'2020-01-02T03:04:05.5Z'"), "b": image()[:2880], "c": image()[:100],
             "d": header(SIMPLE="T", BITPIX="8", NAXIS="x")}
    for name, data in files.items():
        (tmp_path / name).write_bytes(data)
    stored = content.read_fits_headers(spark.createDataFrame([(str(tmp_path / n),) for n in [*files, "gone"]], "path string"))
    found = {r.path.rsplit("/", 1)[1]: r for r in stored.collect()}
    at_hand = content.harvest_fits_headers(spark.createDataFrame(list(files.items()), "path string, content binary"))
    for r in at_hand.collect():
        assert r[1:] == found[r.path][1:]
    assert found["a"].keywords == {"TELESCOP": "O'Hara", "T_OBS": "2020-01-02T03:04:05.5Z"}
    assert (found["b"].error, found["c"].error) == ("no second header unit", "truncated")
    assert found["d"].error.startswith("unparsable") and found["gone"].error.startswith("unreadable")


def test_checksum_covers_header_and_data(spark):
    unit = bytearray(header(XTENSION="'IMAGE   '", BITPIX="8", NAXIS="0", CHECKSUM="'0000000000000000'"))
    total = sum(int.from_bytes(unit[i:i + 4], "big") for i in range(0, 2880, 4)) % 0xFFFFFFFF
    # The last card is blank; its last word takes what is missing to minus zero.
    unit[-4:] = ((0xFFFFFFFF - total + int.from_bytes(unit[-4:], "big")) % 0xFFFFFFFF).to_bytes(4, "big")
    first = header(SIMPLE="T", BITPIX="8", NAXIS="0")
    verdicts = [content._verdict(pa.BufferReader(first + bytes(u)), 2880, 5760) for u in (unit, unit[:-1] + b"?", unit[:-4])]
    assert verdicts == ["ok", "bad", "truncated"]


def test_images_are_registered_by_their_headers(spark, tmp_path):
    files = [("x/1", image(TELESCOP="'SDO/AIA'", T_OBS="'2020-01-02T00:00:00'")), ("x/2", image(TELESCOP="'SDO/AIA'", T_OBS="'2021-05-01T00:00:00Z'")),
             ("x/3", image(TELESCOP="'SDO/AIA'", T_OBS="'MISSING'")), ("x/4", image(T_OBS="'2021-05-01T00:00:00Z'")), ("x/5", b"text"), ("x/6", None)]
    catalog = spark.createDataFrame([("SDO_AIA", "old", datetime(2020, 6, 1), datetime(2022, 1, 1), None), ("B", "b", None, None, None)],
                                    "id string, index string, start timestamp_ntz, stop timestamp_ntz, modification timestamp_ntz")
    found = register_images(spark.createDataFrame(files, "path string, content binary"), catalog, str(tmp_path))
    assert rows(found, "dataid", "year", "start", "datakey") == [
        ("SDO_AIA", 2020, datetime(2020, 1, 2), "s3://arx-open/x/1"), ("SDO_AIA", 2021, datetime(2021, 5, 1), "s3://arx-open/x/2")]
    assert rows(spark.read.parquet(f"{tmp_path}/rejects/v=1")) == [("x/3", "no time"), ("x/4", "no telescope")]
    assert (tmp_path / "indices/SDO_AIA_2020.csv").read_text().splitlines()[1:] == [
        "2020-01-02T00:00:00Z,2020-01-02T00:00:00Z,s3://arx-open/x/1,5760"]
    assert [r.value for r in spark.read.text(f"{tmp_path}/catalog_csv").collect()] == ["SDO_AIA,2020-01-02T00:00:00Z,2022-01-01T00:00:00Z,old,"]


def test_manifest_with_two_shards(spark, tmp_path):
    shards = {"data/1.csv.gz": '"src","a b","3","x1","y"\n"src","c","","x2","y"\n', "data/2.csv.gz": '"src","d ""q""","5","x3","y"\n'}
    (tmp_path / "reports/data").mkdir(parents=True)
    for key, text in shards.items():
        (tmp_path / "reports" / key).write_bytes(gzip.compress(text.encode()))
    (tmp_path / "manifest.json").write_text(json.dumps({
        "sourceBucket": "src", "destinationBucket": "arn:aws:s3:::reports", "fileSchema": "Bucket, Key, Size",
        "files": [{"key": key} for key in shards]}, indent=1))
    found = read_inventory_manifest(spark, f"{tmp_path}/manifest.json", scheme=f"file:{tmp_path}/")
    assert found.columns == ["bucket", "key", "size", "a", "b", "shard"]
    assert rows(found, "shard", "key", "size", "a") == [
        ("1.csv.gz", "a b", 3, "x1"), ("1.csv.gz", "c", None, "x2"), ("2.csv.gz", 'd "q"', 5, "x3")]
    assert "ReadSchema: struct<key:string>" in found.select("key")._jdf.queryExecution().toString()
