"""Text files read as numbered lines, in parallel, without loading any file whole.

The reader splits large files into blocks that different tasks read. To give
every line its exact number within its file, a first scan counts the lines of
each block and notes where the block begins in its task. The counts are summed
over the earlier blocks of the same file (a small table, one row per block), and
a second scan adds each line's position in its block. Both scans cut the same
files into the same blocks, so the text is neither copied nor shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_numbered_lines(spark: SparkSession, path: str, name_from: str = "file_path") -> DataFrame:
    """Rows ``(file_name, line_no, line)`` for every line of the text files under ``path``.

    ``line_no`` counts from 1 within each file. ``file_name`` is the file's
    full path by default (``name_from="file_name"`` gives the base name).
    """
    lines = spark.read.text(path).select(
        F.col(f"_metadata.{name_from}").alias("file_name"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("value").alias("line"),
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    blocks = lines.groupBy("_path", "_block", "_part").agg(F.min("_mono").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("_path", "_block", "_part", (F.coalesce(F.sum("_n").over(earlier), F.lit(0))
                                                         - F.col("_first") + F.lit(1)).alias("_shift"))
    # A block that the two scans cut differently must not lose its lines unnoticed.
    shift = F.coalesce("_shift", F.raise_error(F.lit("files changed while their lines were numbered")).cast("bigint"))
    return lines.join(offsets, ["_path", "_block", "_part"], "left").select(
        "file_name", (F.col("_mono") + shift).cast("int").alias("line_no"), "line")
