"""Exact copies of texts, found through an extendible-hash index on shared files.

Every distinct text has one entry in the index, under a key of 64 bits, the head of its SHA-256 digest.  The leading bits of the key
choose its bucket, so that a bucket is a range of keys, kept in one file and written by one task.  A directory has one
cell for each value of the leading bits.  Where a bucket would hold too many entries, it splits in two by one more bit, and
once a bucket uses more bits than the directory has, the directory doubles.

Copies are told by comparing whole texts, never by hash alone.  The comparison starts where the texts are read: each task
reduces the copies it finds to one, so a text that makes up a third of the corpus reaches the index a few times only.
Different texts with the same key form a chain, in which the digest of the text picks the entry.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from math import ceil, log2

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from archspark.llm.groups import join_groups
from archspark.session import materialize, table_path

BUCKET_ENTRIES = 500_000  # entries that a bucket holds before it splits; about 60 bytes each
SPARE_BITS = 3  # bits that are counted beyond those an even spread of keys needs


def _plain(with_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.ascii_lower(pc.fill_null(batch.column(1).cast(pa.large_string()), ""))
            digests = [hashlib.sha256(t.as_buffer()).digest() for t in texts]
            columns = [batch.column(0), pa.array([int.from_bytes(d[:8], "big", signed=True) for d in digests], pa.int64()),
                       pa.array([d.hex() for d in digests], pa.string())]
            yield pa.RecordBatch.from_arrays(columns + [texts] * with_text, names=["id", "key", "text_sha256", "text"][:3 + with_text])
    return run


def plain_texts(docs: DataFrame, id_col: str, text_col: str, with_text: bool) -> DataFrame:
    """``(id, key, text_sha256)``, and ``text`` if asked, with A-Z in lower case.  Null counts as empty."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_plain(with_text), f"id {kind}, key long, text_sha256 string" + ", text string" * with_text)


def split_buckets(counts: dict[int, int], bits: int, most: int) -> list[tuple[int, int]]:
    """``(first cell, last cell)`` of each bucket, from the number of entries in each of ``2 ** bits`` cells.

    Starts with one bucket for all keys and halves every bucket with more than ``most`` entries.  One cell can't be
    halved any further.
    """
    buckets, depth = [0], 0
    done = []
    while buckets:
        held = Counter()
        for cell, n in counts.items():
            held[cell >> (bits - depth)] += n
        full = [b for b in buckets if held[b] > most and depth < bits]
        done += [(b << (bits - depth), ((b + 1) << (bits - depth)) - 1) for b in set(buckets) - set(full)]
        buckets = [half for b in full for half in (2 * b, 2 * b + 1)]
        depth += 1
    return sorted(done)


def write_index(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text", most: int = BUCKET_ENTRIES) -> None:
    """Writes the index of all texts to ``path``, one folder per bucket, with ``most`` entries in a bucket.

    Entries are ``(key, link, text_sha256, keep_id, group_size)``: ``link`` numbers the chain of a key from 0, ``keep_id`` is the
    greatest id among the copies and ``group_size`` their number.
    """
    spark = docs.sparkSession
    entries = materialize(plain_texts(docs, id_col, text_col, True).groupBy("key", "text_sha256", "text")
                          .agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size")).drop("text"))
    bits = max(1, ceil(log2(max(entries.count(), 1) / most))) + SPARE_BITS if most else 1
    cell = F.shiftrightunsigned("key", 64 - bits)
    # The directory: its number of cells is the number of entries over ``most``, times sixteen at the most.
    counts = {r.cell: r.n for r in entries.groupBy(cell.alias("cell")).agg(F.count("*").alias("n")).collect()}
    directory = spark.createDataFrame([(c, b) for b, (a, z) in enumerate(split_buckets(counts, bits, most)) for c in range(a, z + 1)],
                                      "cell long, bucket int")
    chain = Window.partitionBy("bucket", "key").orderBy("text_sha256")
    (entries.withColumn("cell", cell).join(directory, "cell").drop("cell").repartition("bucket")
     .withColumn("link", F.row_number().over(chain) - 1).sortWithinPartitions("bucket", "key", "link")
     .write.partitionBy("bucket").parquet(path))


def read_index(spark: SparkSession, path: str, id_type: str = "long") -> DataFrame:
    """The entries of an index."""
    return spark.read.schema(f"key long, text_sha256 string, keep_id {id_type}, group_size long, link int, bucket int").parquet(path)


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", most: int = BUCKET_ENTRIES) -> DataFrame:
    """``(<id_col>, keep_id, group_size, kept, text_sha256)`` for every row of ``docs``.

    Texts are equal when identical but for the case of A-Z.  Of equal texts, the row with the greatest id stays.  Null and
    empty texts are equal.  Rows that repeat an id count one by one and share its result.  A null id is below all others.
    Other columns are ignored.
    """
    path, kind = table_path(docs.sparkSession, "text-index"), docs.select(id_col).schema[0].dataType.simpleString()
    write_index(docs, path, id_col, text_col, most)
    rows = materialize(plain_texts(docs, id_col, text_col, False))
    index = read_index(docs.sparkSession, path, kind).drop("link", "bucket")
    return join_groups(rows, index, ["key", "text_sha256"], "group_size").select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
