"""Token totals kept up to date by signed changes.

Totals by source, language and tokenizer are sums, so a change to the corpus is a row that adds or
takes away: +1 document and its tokens for an insert, -1 and the same tokens for a delete, and both for a
revised text.  Changes come in batches with an id.  Each batch is one folder of the store, written whole or
not at all; committing an id again changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from archspark.llm.pieces import encoder, in_parts, send_model

KEYS = ["source", "lang", "tokenizer"]
SUMS = ["documents", "characters", "tokens"]


def _count(name: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = encoder(name)
        for batch in batches:
            texts = [t or "" for t in batch.column(3).to_pylist()]
            counts = [len(ids) for a, z in in_parts(texts) for ids in tool.encode(texts[a:z])]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array([len(t) for t in texts], pa.int64()), pa.array(counts, pa.int64())],
                names=["source", "lang", "sign", "characters", "tokens"])
    return run


def signed_counts(changes: DataFrame, model: str, version: str) -> DataFrame:
    """Sums by source, language and tokenizer version of ``changes(source, lang, sign, text)``.

    ``sign`` is 1 for a text that comes in and -1 for one that goes; a null text has no tokens.
    Counts are added up before they are shuffled.
    """
    rows = (changes.select(F.col("source").cast("string"), F.col("lang").cast("string"), F.col("sign").cast("int"), "text")
            .mapInArrow(_count(send_model(changes, model)),
                        "source string, lang string, sign int, characters long, tokens long"))
    return rows.groupBy("source", "lang", F.lit(version).alias("tokenizer")).agg(
        F.sum("sign").cast("long").alias("documents"), F.sum(F.col("sign") * F.col("characters")).alias("characters"),
        F.sum(F.col("sign") * F.col("tokens")).alias("tokens"))


def _committed(spark: SparkSession, path: str) -> bool:
    fs_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return fs_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(fs_path)


def commit(store: str, batch: str, counts: DataFrame) -> bool:
    """Adds the sums of one batch to the store, unless that batch is there.  Returns whether it was added.

    A batch that broke off left no success marker, isn't counted in the totals and is written anew.
    """
    path = f"{store}/batch={batch}"
    if _committed(counts.sparkSession, path):
        return False
    counts.write.mode("overwrite").parquet(path)
    return True


def totals(spark: SparkSession, store: str, batches: list[str]) -> DataFrame:
    """Totals over the committed ones of ``batches``.  Groups whose documents have all gone are left out."""
    paths = [p for b in batches if _committed(spark, p := f"{store}/batch={b}")]
    try:
        rows = spark.read.parquet(*paths) if paths else None
    except AnalysisException:
        rows = None  # only batches without rows
    if rows is None:
        rows = spark.createDataFrame([], ", ".join([f"{k} string" for k in KEYS] + [f"{s} long" for s in SUMS]))
    return (rows.groupBy(*KEYS).agg(*[F.sum(s).alias(s) for s in SUMS]).filter("documents <> 0 OR tokens <> 0"))
