"""Document fingerprints by MinHash, and near copies found through their bands.

A fingerprint holds, for each of 64 universal hash permutations, 16 bits of the least hash over the
document's five-word shingles.  The share of equal positions estimates the Jaccard likeness of two
documents' shingle sets.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from archspark.llm.graph import components
from archspark.llm.words import shingle_hashes, shingle_sets, text_blocks, word_hashes, word_spans
from archspark.session import materialize

SHINGLE_WORDS = 5
PERMUTATIONS = 64
BAND_VALUES = 4  # signature values per band: at a likeness of 0.8, all 16 bands differ in 2 of 10,000 pairs
PENDING_CHARS = 4 << 20  # characters of text worked on at once

_rng = np.random.default_rng(11)
_FACTORS = _rng.integers(0, 2**32, PERMUTATIONS, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _rng.integers(0, 2**32, PERMUTATIONS, dtype=np.uint32)


def signatures(texts: pa.Array) -> np.ndarray:
    """One row of PERMUTATIONS values per text.  Texts without words share one signature."""
    parts = []
    for first, last, data, offsets in text_blocks(texts):
        starts, ends, heads = word_spans(data, offsets)
        hashes, bounds = shingle_hashes(word_hashes(data, starts, ends), heads, SHINGLE_WORDS)
        hashes = (hashes >> np.uint64(32)).astype(np.uint32)
        filled = np.flatnonzero(np.diff(bounds))
        least = np.full((last - first, PERMUTATIONS), 2**32 - 1, dtype=np.uint32)
        if len(filled):
            moved = np.empty_like(hashes)
            for k in range(PERMUTATIONS):
                np.multiply(hashes, _FACTORS[k], out=moved)
                moved += _SHIFTS[k]
                least[filled, k] = np.minimum.reduceat(moved, bounds[filled])
        parts.append((least & np.uint32(0xFFFF)).astype(np.uint16))
    return np.concatenate(parts) if parts else np.zeros((0, PERMUTATIONS), np.uint16)


def _text(signature: np.ndarray) -> str:
    return base64.b64encode(signature.tobytes()).decode()


def _compare(rows: list[tuple]) -> pa.RecordBatch:
    """Fingerprints of all rows but the last and of their edited texts.  Each row's next document follows it."""
    plain = signatures(pa.array([r[3] for r in rows], pa.large_string()))
    own, edited = [], []
    for i, (row, after) in enumerate(zip(rows, rows[1:])):
        if not row[1]:
            n = len(row[3]) // 4
            own.append(i)
            edited.append(row[3][:len(row[3]) - n] + after[3][:n])
    changed = signatures(pa.array(edited, pa.large_string()))
    own = np.array(own, dtype=np.int64)
    return pa.RecordBatch.from_arrays([
        pa.array([rows[i][2] for i in own], pa.int64()),
        pa.array([len(rows[i][3]) for i in own], pa.int64()),
        pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
        pa.array([_text(s) for s in plain[own]], pa.string()),
        pa.array([_text(s) for s in changed], pa.string()),
        pa.array((plain[own] == changed).mean(axis=1) if len(own) else [], pa.float64()),
        pa.array((plain[own] == plain[own + 1]).mean(axis=1) if len(own) else [], pa.float64()),
    ], names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, chars = [], 0
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            for row in zip(*(c.to_pylist() for c in batch.slice(at, 500).columns)):
                rows.append(row)
                chars += len(row[3])
                if chars > PENDING_CHARS:
                    if len(rows) > 1:
                        yield _compare(rows)
                    rows, chars = rows[-1:], 0
    if len(rows) > 1:
        yield _compare(rows)


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every document and of a disturbed copy, to see how far a fingerprint tells them apart.

    In the disturbed copy, the last quarter of the characters gives way to the first as many of the next document by
    id (after the last comes the first).  A null text counts as empty.  Ids are distinct integers; rows
    that repeat an id follow each other in no set order.  An empty table gives an empty result.

    The texts move once: blocks of neighbouring ids go to one task, which gets the first
    document of the next block as well.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    cuts = [i / (4 * parts) for i in range(4 * parts)]
    bounds = docs.agg(F.min("id").alias("least"), F.percentile_approx("id", cuts, 20_000).alias("cuts")).first()
    bounds = sorted({bounds.least, *(bounds.cuts or [])} - {None})
    known = F.array(*[F.lit(b).cast("long") for b in bounds]) if bounds else F.array(F.lit(0).cast("long"))
    block = F.size(F.filter(known, lambda b: b <= F.col("id"))) - 1
    before = F.pmod(F.col("block") - 1, F.lit(max(1, len(bounds))))
    placed = docs.withColumn("block", block).withColumn("places", F.when(
        F.array_contains(known, F.col("id")),
        F.array(F.struct(F.col("block").alias("block"), F.lit(False).alias("next")),
                F.struct(before.alias("block"), F.lit(True).alias("next"))))
        .otherwise(F.array(F.struct(F.col("block").alias("block"), F.lit(False).alias("next")))))
    placed = placed.select(F.explode("places").alias("p"), "id", "text").select("p.block", "p.next", "id", "text")
    return (placed.repartition(parts, "block").sortWithinPartitions("block", "next", "id")
            .mapInArrow(_edits, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                "edited_fingerprint string, near_edited double, near_next double"))


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = signatures(batch.column(1))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([r.tobytes() for r in rows], pa.binary())],
                                         names=["id", "signature"])


def _alike(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for i, (x, y) in enumerate(zip(*(shingle_sets(batch.column(k), SHINGLE_WORDS) for k in (2, 3)))):
                both = len(np.intersect1d(x, y, assume_unique=True))
                if both * 100 >= percent * (len(x) + len(y) - both):
                    kept.append(i)
            yield pa.RecordBatch.from_arrays([c.take(pa.array(kept, pa.int64())) for c in batch.columns[:2]],
                                             names=["a", "b"])
    return run


def near_copies(docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(<id_col>, copy_of)``: the least id of each document's group of near copies.

    Documents whose signatures agree on a whole band are compared on their shingle sets; each band's
    least document stands for the others there, so no band emits all its pairs.  Documents without
    words, and those without a near copy, have their own id.  Ids are distinct integers.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    worded = docs.filter(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    signed = materialize(worded.mapInArrow(_sign, "id long, signature binary"))
    first = signed.groupBy("signature").agg(F.min("id").alias("first"))
    wide = 2 * BAND_VALUES
    bands = materialize(first.select("first", F.posexplode(F.array(
        *[F.substring("signature", k * wide + 1, wide) for k in range(PERMUTATIONS // BAND_VALUES)]))
        .alias("band", "part")))
    hubs = bands.groupBy("band", "part").agg(F.min("first").alias("a"), F.max("first").alias("z")).filter("a <> z")
    pairs = bands.join(hubs, ["band", "part"]).filter("a <> first").select("a", F.col("first").alias("b"))
    same = signed.join(first, "signature").filter("id <> first").select(F.col("first").alias("a"), F.col("id").alias("b"))
    side = lambda p: worded.select(F.col("id").alias(p), F.col("text").alias(f"text_{p}"))
    links = (pairs.unionByName(same).distinct().join(side("a"), "a").join(side("b"), "b")
             .select("a", "b", "text_a", "text_b").mapInArrow(_alike(percent), "a long, b long"))
    groups = components(links)
    return (docs.select("id").join(groups, F.col("id") == F.col("node"), "left")
            .select(F.col("id").alias(id_col), F.coalesce("root", "id").alias("copy_of")))
