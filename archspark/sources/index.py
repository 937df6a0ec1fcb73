"""Index files: one CSV per dataset and year listing each file's time span.

Five layouts exist; the header line of each file decides how its rows read:

=========================================  =====================================
header                                      row fields
=========================================  =====================================
``#start, stop, datakey, filesize``         start, stop, key, size
``#start, stop, key, filesize``             start, stop, key, size
``#start,key,filesize[,...]``               start, key, size, [stop, checksum, algorithm]
``#time, s3key, filesize``                  start, key, size
(none)                                      start, stop, key, size
=========================================  =====================================
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from archspark.functions.cast import try_cast

from archspark.functions.paths import basename
from archspark.functions.times import iso_utc

STANDARD_HEADER = "#start, stop, datakey, filesize"


def index_file_parts(index_file):
    """Dataset id and year from an index file name ``<ID>_<YYYY>.csv``."""
    name = basename(index_file)
    dataid = F.regexp_extract(name, r"^(.*)_(\d{4})\.csv$", 1)
    year = F.regexp_extract(name, r"^(.*)_(\d{4})\.csv$", 2)
    return F.when(dataid != "", dataid), F.when(year != "", year.cast("int"))


def split_index_lines(index_lines: DataFrame) -> DataFrame:
    """Data lines with their file's header and comma fields.

    Adds ``header`` (first '#' line of the file, NULL if none), ``fields``
    and ``n`` (field count).  Headers are one row per file, joined back on
    the file name.
    """
    is_header = F.col("line").startswith("#")
    headers = (index_lines.filter(is_header).groupBy("index_file")
               .agg(F.min_by("line", "line_no").alias("header")))
    data = index_lines.filter(~is_header)
    return (data.join(headers, "index_file", "left")
            .withColumn("fields", F.split(F.col("line"), ","))
            .withColumn("n", F.size("fields")))


def _field(i):
    return F.trim(F.get(F.col("fields"), i))


def _layout(header):
    h = F.regexp_replace(F.lower(header), r"\s", "")
    return (F.when(header.isNull(), F.lit("plain"))
            .when(h.isin("#start,stop,datakey,filesize", "#start,stop,key,filesize"), F.lit("plain"))
            .when(h.startswith("#start,key,filesize"), F.lit("staged"))
            .when(h == "#time,s3key,filesize", F.lit("three"))
            .otherwise(F.lit("plain")))


def read_index(index_lines: DataFrame) -> DataFrame:
    """Index rows of any layout: ``index_file, line_no, dataid, year, start, stop, datakey,
    filesize, checksum, checksum_algorithm``.  Lines with under three fields give no row."""
    df = split_index_lines(index_lines).filter(F.col("n") >= 3)
    layout = _layout(F.col("header"))
    staged_or_three = layout.isin("staged", "three")
    start = _field(0)
    stop = F.when(layout == "plain", _field(1)).when(layout == "staged", _field(3))
    key = F.when(staged_or_three, _field(1)).otherwise(_field(2))
    size = F.when(staged_or_three, _field(2)).otherwise(_field(3))
    checksum = F.when(layout == "staged", _field(4))
    algorithm = F.when(layout == "staged", _field(5))
    dataid, year = index_file_parts(F.col("index_file"))
    return df.select(
        "index_file", "line_no",
        dataid.alias("dataid"), year.alias("year"),
        iso_utc(start).alias("start"), iso_utc(stop).alias("stop"),
        key.alias("datakey"), try_cast(size, "bigint").alias("filesize"),
        checksum.alias("checksum"), algorithm.alias("checksum_algorithm"),
    )
