"""Mixing sources to target weights by thresholds on a hash of each document.

A source that is to give a share of its words takes the documents whose hash lies below a threshold.
The threshold comes from sums of words by hash bucket; only the bucket that the budget ends in is
split further.  No document is sorted and no source is gathered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from archspark.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
BUCKET_BITS = 10
LEVELS = 4  # 40 bits of the hash: about one document per last bucket at 10**12 documents a source
MOST_COPIES = 2


def source_targets(sizes: DataFrame, weights: Sequence[float], budget_percent: int) -> DataFrame:
    """``(source, source_size, target)`` from ``(source, source_size)``, one row per source.

    Sources take the weights in turn by name, null last, and share the budget by weight.  A source's
    target stops at MOST_COPIES times its size; the rest goes to the others by weight.
    """
    # These windows see one row per source.
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    ranked = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
    ranked = ranked.withColumn("most", F.col("source_size") * float(MOST_COPIES))
    # Sources fill up in the order of their room per weight; the level is what the others get per weight.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(1))
    level = ((F.sum("source_size").over(everything) * (budget_percent / 100) - (F.sum("most").over(upto) - F.col("most")))
             / F.sum("weight").over(rest))
    ranked = ranked.withColumn("level", level)
    open_level = F.max(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))).over(everything)
    return ranked.select("source", "source_size", F.coalesce(
        F.least(F.col("most"), open_level * F.col("weight")), F.col("most")).alias("target"))


def _bucket(level: int):
    return F.shiftrightunsigned("hash", 64 - BUCKET_BITS * (level + 1)).bitwiseAND(2**BUCKET_BITS - 1)


def mix_sources(docs: DataFrame, weights: Sequence[float], budget_percent: int = 150, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``(<id_col>, size, source_size, target, taken)``: how many words the mix takes of each document.

    A document is taken 0, 1 or 2 times as a whole, so a source misses its target by about half a
    document at most.  ``size`` counts words; a null text has none.  Documents with equal id and text
    are taken alike, and the same rows always give the same mix.
    """
    sized = materialize(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.xxhash64(id_col, text_col).alias("hash"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, budget_percent)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = materialize(targets.withColumn("copies", whole.cast("long"))
                        .withColumn("open", F.col("target") - F.col("copies") * F.col("source_size"))
                        .withColumn("below", F.lit(0).cast("long")))
    inside = sized.select("source", "hash", "size")
    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    for level in range(LEVELS):
        sums = inside.groupBy("source", _bucket(level).alias("bucket")).agg(F.sum("size").alias("words"))
        upto = Window.partitionBy("source").orderBy("bucket")
        sums = sums.withColumn("upto", F.sum("words").over(upto))
        s = state.select(F.col("source").alias("of"), "open")
        # The bucket in which the open budget ends; what lies below is taken whole.
        ends = (sums.join(s, F.col("source").eqNullSafe(F.col("of"))).filter(F.col("upto") > F.col("open"))
                .groupBy("source").agg(F.min(F.struct("bucket", "upto", "words")).alias("end"))
                .select(F.col("source").alias("of"), "end"))
        last = level == LEVELS - 1
        joined = state.join(ends, F.col("source").eqNullSafe(F.col("of")), "left")
        left = F.col("open") - (F.col("end.upto") - F.col("end.words"))
        bucket = F.col("end.bucket") + ((left * 2 >= F.col("end.words")).cast("long") if last else F.lit(0))
        state = materialize(joined.select(
            "source", "source_size", "target", "copies",
            F.when(F.col("end").isNull(), F.col("open")).otherwise(left).alias("open"),
            (F.col("below") + F.when(F.col("end").isNull(), F.lit(0)).otherwise(
                F.shiftleft(bucket.cast("long"), BUCKET_BITS * (LEVELS - 1 - level)))).alias("below")))
        s = ends.select("of", F.col("end.bucket").alias("bucket"))
        if not last:
            inside = (inside.withColumn("at", _bucket(level))
                      .join(s, F.col("source").eqNullSafe(F.col("of")) & (F.col("at") == F.col("bucket")))
                      .select("source", "hash", "size"))
    s = state.select(F.col("source").alias("of"), "source_size", "target", "copies", "below")
    place = F.shiftrightunsigned("hash", 64 - BUCKET_BITS * LEVELS)
    return (sized.join(s, F.col("source").eqNullSafe(F.col("of")))
            .select(F.col("id").alias(id_col), "size", "source_size", "target",
                    (F.col("size") * (F.col("copies") + (place < F.col("below")).cast("long"))).alias("taken")))
