"""Catalog entries, provider dataset descriptions and provider file descriptions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from archspark.functions.times import iso_utc

CATALOG_TIMES = ["start", "stop", "modification", "creation"]
CATALOG_COLUMNS = ["id", "index", "title", "start", "stop", "modification", "indextype", "filetype",
                   "description", "resource", "creation", "citation", "contact", "about",
                   "collections"]


def read_catalog(entries: DataFrame) -> DataFrame:
    """One typed row per catalog entry, times parsed to UTC, collections as a list."""
    exprs = []
    for c in CATALOG_COLUMNS:
        exprs.append(iso_utc(F.col(c)).alias(c) if c in CATALOG_TIMES else F.col(c))
    return entries.select(*exprs)


def read_catalog_json(spark: SparkSession, path: str) -> DataFrame:
    """Catalog rows from JSON documents holding a ``catalog`` array.

    Accepts whole entries and stubs that list the fields of one dataset as
    one-key objects; an entry keyed by ``dataset_id`` instead of ``id`` is accepted too.  Returns the catalog
    columns as text, ready for :func:`read_catalog`.
    """
    doc = spark.read.option("multiLine", "true").json(path)
    if "catalog" not in doc.columns:
        return spark.createDataFrame([], ",".join(f"{c} string" for c in CATALOG_COLUMNS[:-1])
                                     + ",collections array<string>")
    entries = doc.select(F.explode(_join_stub(doc.schema["catalog"].dataType.elementType.names)).alias("e")).select("e.*")
    cols = set(entries.columns)
    out = []
    for c in CATALOG_COLUMNS:
        if c == "id" and "id" not in cols and "dataset_id" in cols:
            out.append(F.col("dataset_id").alias("id"))
        elif c == "id" and "id" in cols and "dataset_id" in cols:
            out.append(F.coalesce("id", "dataset_id").alias("id"))
        elif c in cols:
            out.append(F.col(c).cast("array<string>" if c == "collections" else "string").alias(c))
        else:
            out.append(F.lit(None).cast("array<string>" if c == "collections" else "string").alias(c))
    return entries.select(*out)


def _join_stub(keys: list[str]) -> Column:
    """The ``catalog`` array, with one-key objects of a single dataset joined to one entry."""
    single = F.forall("catalog", lambda e: F.size(F.array_compact(F.array(*[F.when(e[k].isNotNull(), 1) for k in keys]))) <= 1)
    ids = [k for k in ("id", "dataset_id") if k in keys]
    named = F.array_distinct(F.array_compact(F.flatten(F.array(*[F.col("catalog")[k].cast("array<string>") for k in ids])))) \
        if ids else F.array()
    joined = F.struct(*[F.get(F.array_compact(F.col("catalog")[k]), F.lit(0)).alias(k) for k in keys])
    return F.when(single & (F.size(named) == 1), F.array(joined)).otherwise(F.col("catalog"))


def read_dataset_descriptions(descriptions: DataFrame) -> DataFrame:
    """Provider dataset descriptions as catalog rows."""
    return descriptions.select(
        F.col("Id").alias("id"),
        F.col("Label").alias("title"),
        F.col("Notes").alias("resource"),
        F.col("Notes").alias("about"),
        F.col("PiName").alias("contact"),
        F.col("SpaseResourceID").alias("contact_id"),
        iso_utc(F.col("TimeInterval.Start")).alias("start"),
        iso_utc(F.col("TimeInterval.End")).alias("stop"),
        F.lit("csv").alias("indextype"),
    )


def read_dataset_descriptions_json(spark: SparkSession, path: str) -> DataFrame:
    """Saved provider responses holding ``DatasetDescription`` arrays."""
    doc = spark.read.option("multiLine", "true").json(path)
    return doc.select(F.explode("DatasetDescription").alias("d")).select("d.*")


def read_file_descriptions(files: DataFrame, dataid: str | None = None,
                           start=None, stop=None) -> DataFrame:
    """Provider file records whose interval overlaps ``[start, stop)``.

    Rows with an unparsable start are dropped; repeated rows are kept.
    """
    df = files.select(
        "dataid",
        F.col("Name").alias("url"),
        iso_utc(F.col("StartTime")).alias("start"),
        iso_utc(F.col("EndTime")).alias("stop"),
        F.col("Length").alias("filesize"),
        F.col("Checksum").alias("checksum"),
        F.col("ChecksumAlgorithm").alias("checksum_algorithm"),
    ).filter(F.col("start").isNotNull())
    if dataid is not None:
        df = df.filter(F.col("dataid") == dataid)
    if stop is not None:
        df = df.filter(F.col("start") < F.lit(stop).cast("timestamp_ntz"))
    if start is not None:
        df = df.filter(F.col("stop").isNull() | (F.col("stop") >= F.lit(start).cast("timestamp_ntz")))
    return df


def read_file_descriptions_json(spark: SparkSession, path: str) -> DataFrame:
    """Saved ``FileDescription`` responses, one ``<dataid>.json`` file per dataset."""
    doc = spark.read.option("multiLine", "true").json(path)
    return doc.select(
        F.regexp_extract(F.col("_metadata.file_name"), r"^(.*)\.json$", 1).alias("dataid"),
        F.explode("FileDescription").alias("f")).select("dataid", "f.*")
