"""Per-micro-batch tables for ``foreachBatch`` sinks that must survive replays.

Structured Streaming may run a micro-batch again after a failure. A sink that
appends would then write twice. Here every batch writes its own partition
folder ``<table>/batch=<id>`` in overwrite mode, and a batch only ever reads
partitions of earlier batches, so running batch ``n`` again rewrites exactly
what it wrote the first time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from harrow.sources.published import publish, published


def batch_path(table: str, batch_id: int) -> str:
    """The partition folder of one batch."""
    return f"{table}/batch={batch_id}"


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one batch's rows, replacing whatever an earlier run of the same batch wrote."""
    df.write.mode("overwrite").parquet(batch_path(table, batch_id))


def read_before(spark: SparkSession, table: str, batch_id: int, schema: str | None = None) -> DataFrame | None:
    """All partitions of batches before ``batch_id``; None when there are none yet."""
    try:
        df = spark.read.parquet(table)
    except AnalysisException:
        return None
    if "batch" not in df.columns:
        return None
    return df.where(F.col("batch") < batch_id).drop("batch")


def read_all(spark: SparkSession, table: str) -> DataFrame | None:
    """Every batch partition of a table; None when nothing was written yet."""
    try:
        df = spark.read.parquet(table)
    except AnalysisException:
        return None
    return df.drop("batch") if "batch" in df.columns else df


# Batches of a long-running table lie in spans; a new span begins by storing the one before it in few files.
SPAN = 64


def span_path(table: str, batch_id: int) -> str:
    """The folder of one batch of a table that is stored in spans."""
    return f"{table}/span={batch_id // SPAN}/batch={batch_id}"


def begin_span(spark: SparkSession, table: str, batch_id: int, merge: Callable[[DataFrame], DataFrame] | None = None,
               partition_by: tuple[str, ...] = ()) -> None:
    """At the first batch of a span, stores what earlier batches wrote as one set of larger files.

    With ``merge``, all earlier rows are merged into one table; without it, the
    rows of the last span are stored as they are. Readers switch to the new
    files in one step, and a batch that runs again changes nothing. The small
    files stay, for readers that already use them, and are safe to remove later.
    """
    stored = published(spark, table)[1]
    if batch_id == 0 or batch_id % SPAN or int(stored.get("until", 0)) >= batch_id:
        return
    part = "all" if merge else f"span {batch_id // SPAN - 1}"
    rows = read_spans(spark, table) if merge else _open_span(spark, table, batch_id - 1)
    if rows is not None:
        place = f"{table}/merged/{uuid.uuid4().hex}"
        rows = merge(rows) if merge else rows
        rows.hint("rebalance", *partition_by).write.partitionBy(*partition_by).parquet(place)
        publish(spark, table, {part: place, "until": str(batch_id)})


def read_spans(spark: SparkSession, table: str, before: int | None = None) -> DataFrame | None:
    """All rows of a table in spans (of batches before ``before``), with their ``batch``; None when there are none."""
    stored = published(spark, table)[1]
    until = int(stored.pop("until", 0))
    parts = [spark.read.parquet(place) for place in stored.values()]
    latest = _open_span(spark, table, until)
    if latest is not None:
        parts.append(latest if before is None else latest.where(F.col("batch") < before))
    return reduce(DataFrame.unionByName, parts) if parts else None


def _open_span(spark: SparkSession, table: str, batch_id: int) -> DataFrame | None:
    try:
        rows = spark.read.parquet(f"{table}/span={batch_id // SPAN}")
    except AnalysisException:
        return None
    return rows if "batch" in rows.columns else None
