"""Jobs over object bytes: checksums, file types, headers and copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from archspark.jobs.base import out_dir, table
from archspark.operators import content
from archspark.plans import images
from archspark.sinks import mirror, writers
from archspark.sources.catalog import read_catalog


def checksum_objects(spark: SparkSession, root: str) -> DataFrame:
    """Base64 SHA-1 of every object, or an error row when unreadable."""
    return content.checksum_objects(table(spark, root, "objects"))


CHECKSUM_OBJECTS_SQL = """
SELECT path, CASE WHEN content IS NOT NULL THEN to_base64(unhex(sha1(content))) END AS sha1,
       CASE WHEN content IS NULL THEN 'unreadable' END AS error
FROM objects
"""


def classify_objects(spark: SparkSession, root: str) -> DataFrame:
    """File type of every object from its leading bytes."""
    return content.classify_objects(table(spark, root, "objects"))


CLASSIFY_OBJECTS_SQL = """
SELECT path, CASE WHEN content IS NULL THEN NULL
                  WHEN octet_length(content) = 0 THEN 'empty'
                  WHEN starts_with(hex(content), 'CDF30001') OR starts_with(hex(content), 'CDF26002') THEN 'cdf'
                  WHEN starts_with(hex(content), '894844460D0A1A0A') THEN 'hdf5'
                  WHEN starts_with(hex(content), '43444601') OR starts_with(hex(content), '43444602') THEN 'netcdf'
                  WHEN starts_with(hex(content), '53494D504C4520203D') THEN 'fits'
                  ELSE 'other' END AS filetype
FROM objects
"""


def harvest_fits_headers(spark: SparkSession, root: str) -> DataFrame:
    """Telescope-specific keywords of every FITS object's second header unit, with checksum verdict."""
    return content.harvest_fits_headers(table(spark, root, "objects"))


def register_images(spark: SparkSession, root: str) -> DataFrame:
    """Registers the image files whose headers give telescope and time, with indexes, catalog entries and rejects."""
    return images.register_images(table(spark, root, "image_files"), read_catalog(table(spark, root, "catalog_entries")),
                                  out_dir(spark, "register_images"))


def mirror_bucket(spark: SparkSession, root: str) -> DataFrame:
    """Copies every object to a folder of this run, with its modified time, and verifies each copy."""
    return mirror.mirror_bucket(table(spark, root, "objects"), out_dir(spark, "mirror"))


def copy_in_parts(spark: SparkSession, root: str) -> DataFrame:
    """Copies every object in parts of 1,000 bytes to a folder of this run; objects that can't be read are listed beside it."""
    target = out_dir(spark, "parts")
    copied, _, failed = mirror.copy_in_parts(table(spark, root, "objects"), f"{target}/objects", 1000)
    writers.write_snapshot(failed, f"{target}/failed")
    return copied
