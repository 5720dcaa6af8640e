"""Surrogate keys: stable ids for natural keys, and dense numbering at scale.

``number_rows`` numbers rows 1..N in a total order without a single-partition
window: rows are range-partitioned and sorted on the order columns, each
partition counts its rows, and a prefix sum over the (few) partition counts
gives each partition its offset. The range-partitioned rows are checkpointed to
the shared folder first so that both passes see the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.sources.sinks import shared_dir


def number_rows(df: DataFrame, order_cols: list[str], start: Column | int = 0, name: str = "row_number") -> DataFrame:
    """Add ``name`` = start + 1, + 2, ... following ``order_cols`` ascending (a total order)."""
    shared_dir(df.sparkSession)  # checkpoint() below needs the shared folder registered
    ranged = (
        df.repartitionByRange(*order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint()
    )
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: small by construction, so a broadcast and a single
    # ordered window are safe here.
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    begin = start if isinstance(start, Column) else F.lit(start)
    return (
        ranged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (begin + F.col("_offset") + local + 1).cast("bigint"))
        .drop("_pid", "_mid", "_offset")
    )


def surrogate_keys(existing: DataFrame, incoming: DataFrame, natural_key: str = "sku",
                   key: str = "surrogate_key") -> DataFrame:
    """One key per distinct incoming natural key.

    Known natural keys keep their key (the smallest if several); unknown ones get
    max(existing key) + 1, + 2, ... in ascending binary order of the natural key.
    Rerunning with the output as ``existing`` changes nothing.
    """
    known = existing.groupBy(natural_key).agg(F.min(key).alias(key))
    wanted = incoming.select(natural_key).filter(F.col(natural_key).isNotNull()).distinct()
    keep = wanted.join(known, natural_key)
    new = wanted.join(known, natural_key, "left_anti")
    top = F.coalesce(existing.agg(F.max(key)).scalar(), F.lit(0)).cast("bigint")
    numbered = number_rows(new, [natural_key], start=top, name=key)
    return keep.select(natural_key, F.col(key).cast("bigint").alias(key)).unionByName(numbered.select(natural_key, key))
