"""Prepares a training corpus: toxic documents, repeated lines and near copies go, sources are mixed to
their weights, and what is left is encoded.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame.  ``run`` writes it as Parquet and reads it
back as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from archspark.jobs.base import table
from archspark.llm import jobs
from archspark.llm.line_dedup import drop_repeated_lines
from archspark.llm.mixing import mix_sources
from archspark.llm.pieces import encode_documents
from archspark.llm.shingle_join import similar_documents
from archspark.llm.toxicity import scored
from archspark.session import materialize

WORD = r"[^\x20\x09-\x0D]"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that aren't scored as toxic.  Each is judged by itself, also where rows repeat an id or have none."""
    return scored(docs, table(spark, sf_dir, "labels")).filter("score < 0.5").select("row.*")


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, or the first longer form of it that no column has."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without repeated lines.  Those of which no word is left go; those that had none stay."""
    dropped = free_name(docs, "n_dropped")
    rows = drop_repeated_lines(docs, count_col=dropped).filter((F.col(dropped) == 0) | F.col("text").rlike(WORD))
    return rows.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group whose five-word shingles overlap by 80 percent."""
    copies = similar_documents(docs).filter("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them: not at all, once or twice.  Those without words, and rows without an id, stay once."""
    times = F.when(F.col("size") > 0, F.col("taken") / F.col("size")).otherwise(1).cast("int")
    mixed = (mix_sources(docs.filter("doc_id IS NOT NULL"), jobs.SOURCE_WEIGHTS).select(F.col("doc_id").alias("_of"), times.alias("_times"))
             .dropDuplicates(["_of"]))
    # The columns go along as one, so that none can have the name of another.
    rows = docs.select(F.struct(*docs.columns).alias("_row")).join(mixed, F.col("_row.doc_id") == F.col("_of"), "left")
    return rows.select(F.explode(F.array_repeat("_row", F.coalesce("_times", F.lit(1)))).alias("_row")).select("_row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document."""
    return encode_documents(docs, jobs.piece_model()).select("doc_id", "ids", F.size("ids").alias("n_tokens"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_lines),
    ("near copies", drop_near_copies),
    ("source mix", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents``."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
