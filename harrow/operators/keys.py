"""Consecutive surrogate keys without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the input is materialised once (so a recomputation after a lost
executor sees the same partitions), each partition's row count is taken, the
running offsets of those counts are computed on the small per-partition table,
and each row's key is its partition's offset plus its position in the
partition. Only the per-partition table, one row per partition, travels to
the driver and back as a broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harrow.session import materialize


def number_rows(df: DataFrame, key: str, start: int = 1, order_by: list[str] | None = None) -> tuple[DataFrame, int]:
    """Add ``key`` (consecutive from ``start``) and return the row count as well.

    With ``order_by`` the numbering follows that order (range-partitioned on
    it first); otherwise which row gets which number is open. The per-partition
    counts are collected (one small row per partition, a bound set by the
    partitioning, not by the data), their running offsets are computed on the
    driver and broadcast back as a table of the same size.
    """
    if order_by:
        df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    stable = materialize(df)
    positioned = stable.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    # monotonically_increasing_id puts the partition id in the upper 31 bits.
    positioned = positioned.withColumn("_pos", F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), 33))
    sizes = sorted((r["_part"], r["_n"]) for r in
                   positioned.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).collect())
    offsets, running = [], 0
    for part, n in sizes:
        offsets.append((part, running))
        running += n
    spark = df.sparkSession
    table = spark.createDataFrame(offsets or [(0, 0)], "_part int, _before bigint")
    numbered = positioned.join(F.broadcast(table), "_part", "inner")
    out = numbered.select(
        (F.lit(start).cast("bigint") + F.col("_before") + F.col("_pos")).alias(key),
        *stable.columns,
    )
    return out, running


def assign_surrogate_keys(df: DataFrame, key: str, start: int = 1, order_by: list[str] | None = None) -> DataFrame:
    """Add ``key``: consecutive integers from ``start``, no gaps, no repeats."""
    return number_rows(df, key, start, order_by)[0]
