"""Shared building blocks: even spreading, latest-record selection and
global ordinals over a total order without a single-partition window."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from archspark.session import materialize

def spread(df: DataFrame) -> DataFrame:
    """``df`` spread evenly over the cluster when it arrives in fewer partitions
    than there are task slots, e.g. from one gzip file or one Parquet row
    group; otherwise ``df`` unchanged, adding no shuffle.

    Meant for regex-heavy per-row work on scans without an exchange, whose
    partition count is known from planning alone.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def latest_by(df: DataFrame, keys: list[str], order: list[Column], value_cols: list[str]) -> DataFrame:
    """One row per key: the values of the row greatest in ``order``.

    Uses ``max_by`` over a struct, a hash aggregate with map-side partial
    aggregation, so a hot key never gathers its rows in one task.
    """
    ordering = F.struct(*order)
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), ordering).alias("_v"))
    return picked.select(*keys, *[F.col("_v." + c).alias(c) for c in value_cols])


def _local_positions(value_col: str | None):
    """Per-partition row index and running total, kept across Arrow batches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = 0
        total = 0
        for batch in batches:
            n = batch.num_rows
            cols = list(batch.columns) + [pa.array(np.arange(index, index + n, dtype=np.int64))]
            names = list(batch.schema.names) + ["_local"]
            if value_col is not None:
                vals = pc.fill_null(batch.column(value_col).cast(pa.int64()), 0).to_numpy()
                csum = np.cumsum(vals)
                cols.append(pa.array(csum - vals + total, type=pa.int64()))
                names.append("_local_before")
                total += int(vals.sum())
            index += n
            yield pa.RecordBatch.from_arrays(cols, names=names)

    return run


def with_global_order(df: DataFrame, order: list[Column], ordinal: str = "ordinal",
                      before_of: str | None = None, before: str = "before",
                      partitions: int | None = None) -> DataFrame:
    """Adds a zero-based ``ordinal`` (and optionally the running total ``before``
    of ``before_of`` over earlier rows) in the total order ``order``.

    An unpartitioned window would send every row to one task.  Instead the
    rows are range-partitioned and sorted on ``order`` (boundaries are
    sampled), each partition numbers its rows and totals its values in one
    streaming pass, and the result is checkpointed so that partition
    boundaries never change on recomputation.  The per-partition counts and
    totals (one row per partition) give prefix offsets that are broadcast
    back.  ``order`` must be a total order (add tie-breakers) for the result
    to be deterministic.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    sorted_df = sorted_df.withColumn("_pid", F.spark_partition_id())
    fields = list(sorted_df.schema.fields) + [T.StructField("_local", T.LongType())]
    if before_of is not None:
        fields.append(T.StructField("_local_before", T.LongType()))
    local = sorted_df.mapInArrow(_local_positions(before_of), T.StructType(fields))
    local = materialize(local)
    aggs = [F.count(F.lit(1)).alias("_n")]
    if before_of is not None:
        aggs.append(F.sum(F.coalesce(F.col(before_of).cast("long"), F.lit(0))).alias("_s"))
    per_part = local.groupBy("_pid").agg(*aggs)
    cum = F.sum("_n").over(_partition_order()) - F.col("_n")
    offset_cols = [cum.alias("_row_off")]
    if before_of is not None:
        offset_cols.append((F.sum("_s").over(_partition_order()) - F.col("_s")).alias("_val_off"))
    # One row per partition: an unpartitioned window here touches only that.
    offsets = per_part.select("_pid", *offset_cols)
    out = local.join(F.broadcast(offsets), "_pid")
    out = out.withColumn(ordinal, (F.col("_local") + F.col("_row_off")).cast("long"))
    if before_of is not None:
        out = out.withColumn(before, (F.col("_local_before") + F.col("_val_off")).cast("long"))
    return out.drop("_pid", "_local", "_local_before", "_row_off", "_val_off")


def _partition_order():
    from pyspark.sql import Window
    return Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
