"""The corpus jobs over a folder of tables, with their production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from archspark.jobs.base import table
from archspark.llm import (exact_index, fingerprints, line_dedup, mixing, personal_data, pieces, quality, shingle_join, token_alignment,
                           token_totals, toxicity, web_archive)
from archspark.session import table_path

SOURCE_WEIGHTS = (3, 1, 2)
CAPTURED = "2026-01-01T00:00:00Z"


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def byte_vocabulary() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose four-word shingles overlap by 85 percent."""
    return shingle_join.similar_documents(table(spark, root, "documents"), 4, 85)


def fingerprint_edits(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of documents and of edited copies, with their likeness."""
    return fingerprints.fingerprint_edits(table(spark, root, "documents"))


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """A mix of one and a half times the corpus, shared by source weight."""
    return mixing.mix_sources(table(spark, root, "documents"), SOURCE_WEIGHTS)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measurements, failure bits and verdict of the current quality policy."""
    ledger = quality.rule_ledger(table(spark, root, "documents"))
    rows = quality.apply_policy(quality.apply_policy(ledger, "base", "_sound"), "v1")
    return rows.select("doc_id", *quality.MEASURES[:5], (~F.col("_sound")).alias("base_failed"), "kept", "failed")


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token totals by source and language after the first batch, which adds every document."""
    store = table_path(spark, "token-totals")
    docs = table(spark, root, "documents").select("source", "lang", F.lit(1).alias("sign"), "text")
    token_totals.commit(store, "first", token_totals.signed_counts(docs, piece_model(), "piece_bpe_32k"))
    return token_totals.totals(spark, store, ["first"])


def drop_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the lines that repeat an earlier one."""
    return line_dedup.drop_repeated_lines(table(spark, root, "documents")).select("doc_id", "text", "n_dropped")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity.toxicity_scores(table(spark, root, "documents"), table(spark, root, "labels"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Places of personal data in every document."""
    return personal_data.span_digests(personal_data.personal_spans(table(spark, root, "documents")))


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's piece ids and of the text that they decode to."""
    return pieces.encoding_digests(table(spark, root, "documents"), piece_model())


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Writes all pages to an archive and describes the records read back from it."""
    path = table_path(spark, "archive")
    web_archive.write_archive(table(spark, root, "pages"), path, CAPTURED)
    return web_archive.describe_records(web_archive.read_archive(spark, path))


def align_tokenizers(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two vocabularies meet in every document, and how strong those links are in the corpus."""
    return token_alignment.link_strengths(token_alignment.align_documents(table(spark, root, "documents"), byte_vocabulary(), piece_model()))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """The document that stays of each group of equal texts."""
    return exact_index.exact_copies(table(spark, root, "documents"))
