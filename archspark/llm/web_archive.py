"""Content-addressed archive of web pages.

A page becomes a WARC record.  The archive stores each payload once, under its SHA-256, and keeps the
exact header of every record beside it.  Joining the two gives the original records back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
RECORD_ID = "<urn:page:%s>"


def base32(hexadecimal: Column) -> Column:
    """Base32 text of a digest of 160 bits given in hexadecimal."""
    bits = F.array_join(F.transform(F.split(hexadecimal, ""), lambda c: F.lpad(F.conv(c, 16, 2), 4, "0")), "")
    return F.transform(F.array(bits), lambda b: F.array_join(F.transform(
        F.sequence(F.lit(0), F.lit(31)),
        lambda i: F.substring(F.lit(BASE32), F.conv(F.substring(b, i * 5 + 1, F.lit(5)), 2, 10).cast("int") + 1, F.lit(1))), ""))[0]


def write_archive(pages: DataFrame, path: str, date: str, least_bytes: int = 0) -> None:
    """Writes ``pages(page_id, url, html)`` below ``path``, as tables ``payloads`` and ``headers``.

    Of pages with equal payloads of at least ``least_bytes``, the one with the least id is a response and the
    others revisit it; shorter ones are all responses.  A null html is an empty payload, a null url an empty address.
    Repeated rows give one record each.  ``date`` is the records' WARC-Date.  Equal payloads
    are combined before they are shuffled, so a page with very many copies isn't gathered in one task.
    """
    pages = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"),
                         F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    pages = pages.withColumn("address", F.sha2("payload", 256))
    (pages.groupBy("address").agg(F.max("payload").alias("payload"))
     .write.option("compression", "zstd").parquet(f"{path}/payloads"))
    facts = pages.select("page_id", "url", "address", F.octet_length("payload").alias("n"), F.sha1("payload").alias("sha1"))
    first = facts.groupBy("address").agg(F.min("page_id").alias("first"))
    rows = facts.join(first, "address").withColumn("again", (F.col("page_id") != F.col("first")) & (F.col("n") >= least_bytes))
    record = lambda c: F.format_string(RECORD_ID, F.col(c).cast("string"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(F.col("again"), "revisit").otherwise("response")),
        line("WARC-Record-ID", record("page_id")), line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")),
        F.when(F.col("again"), F.concat(
            line("WARC-Refers-To", record("first")),
            line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))).otherwise(""),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32(F.col("sha1")))),
        line("Content-Type", F.lit("text/html; charset=utf-8")),
        line("Content-Length", F.when(F.col("again"), F.lit(0)).otherwise(F.col("n")).cast("string")), F.lit("\r\n"))
    rows.select("page_id", header.alias("header"), "address").write.parquet(f"{path}/headers")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """``(page_id, header, payload)`` of every record; a revisit gets the payload that it refers to.

    Raises an error if a stored payload no longer has the digest it is stored under.
    """
    payloads = spark.read.parquet(f"{path}/payloads").withColumn(
        "payload", F.when(F.sha2("payload", 256) == F.col("address"), F.col("payload"))
        .otherwise(F.raise_error(F.concat(F.lit("damaged payload "), F.col("address")))))
    return spark.read.parquet(f"{path}/headers").join(payloads, "address").select("page_id", "header", "payload")


def record_bytes(records: DataFrame) -> DataFrame:
    """``(page_id, record)``: records as they stand in a WARC file.  A revisit has no block of its own."""
    own = F.when(F.col("header").contains("WARC-Type: revisit\r\n"), F.lit(b"")).otherwise(F.col("payload"))
    return records.select("page_id", F.concat(F.col("header").cast("binary"), own, F.lit(b"\r\n\r\n")).alias("record"))


def describe_records(records: DataFrame) -> DataFrame:
    """``(page_id, payload_bytes, payload_digest, record_type, refers_to)`` as read from headers and payloads."""
    kind = records.schema["page_id"].dataType
    field = lambda name, value: F.regexp_extract("header", f"\r\n{name}: {value}\r\n", 1)
    refers = field("WARC-Refers-To", "<urn:page:(.*?)>")
    return records.select(
        "page_id", F.octet_length("payload").cast("long").alias("payload_bytes"),
        base32(F.sha1("payload")).alias("payload_digest"), field("WARC-Type", r"(\w+)").alias("record_type"),
        F.when(refers != "", refers).cast(kind).alias("refers_to"))
