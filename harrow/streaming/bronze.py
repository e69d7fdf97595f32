"""Incremental landing of files into a bronze table.

A file-source stream lists the landing folder, remembers in its checkpoint
which files it has taken, and appends their rows, unchanged, to the bronze
table through the file sink, whose commit log makes each batch land exactly
once. Running again with ``availableNow`` reads only files not yet taken, so a
rerun with nothing new adds nothing, and a stop at any point resumes where it
left off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def landed_stream(spark: SparkSession, landing: str, schema: T.StructType, max_files: int = 1) -> DataFrame:
    """Rows of files landed in ``landing`` (Parquet), as a stream, a few files per batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", str(max_files))
        .parquet(landing)
    )


def ingest_bronze(spark: SparkSession, landing: str, schema: T.StructType, target: str, checkpoint: str,
                  max_files: int = 1, wait: bool = True) -> StreamingQuery:
    """Append every newly landed file's rows to the bronze table at ``target``.

    Rows are kept as landed, with the landed file's name added as
    ``landed_file``. With ``wait`` the call returns once everything available
    has been taken.
    """
    stream = landed_stream(spark, landing, schema, max_files).withColumn("landed_file", F.col("_metadata.file_name"))
    query = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(target)
    )
    if wait:
        query.awaitTermination()
    return query


def read_bronze(spark: SparkSession, target: str, columns: list[str]) -> DataFrame:
    """The bronze table as committed by the file sink."""
    return spark.read.parquet(target).select(*columns)
