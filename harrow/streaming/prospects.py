"""Estimate requests answered continuously as they arrive.

The pool is read as a table: its counts per store and band are computed once
when the stream starts and written to a small table every micro-batch joins,
so a batch never rescans the pool. Two queries read the landed requests:

* a streaming aggregation keeps the order metadata in the state store (per
  order and version: the latest request's JSON, and how many requests came);
  in update mode each batch writes only the orders it touched, and the
  metadata table is the latest version of each, whatever the batching;
* the answering query writes each batch's estimate rows, log messages and
  outcomes, and one CSV per valid request that, so far, is the latest for its
  path, recorded in the file manifest; the effective file of a path is the
  one written for its latest request.

Every batch writes only its own partitions, overwritten on replay.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from harrow.functions import jsonish as J
from harrow.plans import estimator as E
from harrow.streaming import batches
from harrow.streaming.bronze import landed_stream

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("function_name", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("ip_address", T.StringType()),
    T.StructField("body", T.StringType()),
])


def metadata_state(requests: DataFrame) -> DataFrame:
    """Per (orderId, version): the latest request's JSON with its ordering key, and a count."""
    parsed = E.request_fields(E.parse_estimate_requests(requests)).where(F.col("key_message").isNull())
    latest = F.struct("received_at", "request_id")
    return parsed.groupBy("orderId", "version").agg(
        F.max_by(F.struct(latest.alias("at"), J.to_text(J.field(F.col("doc"), "segments")).alias("segments"),
                          J.to_text(J.field(F.col("doc"), "orderQuantity")).alias("OrderQuantity")), latest).alias("last"),
        F.count(F.lit(1)).alias("n"),
    )


def metadata_from_state(state: DataFrame, now: dt.datetime) -> DataFrame:
    """The order metadata table of a folded state."""
    return state.select(
        "orderId", "version", F.col("last.segments").alias("segments"), F.lit("B2C").alias("dataset"),
        F.col("last.OrderQuantity").alias("OrderQuantity"),
        F.when(F.col("n") > 1, F.lit("in progress")).otherwise(F.lit("Quantity Estimator")).alias("status"),
        F.lit(now).cast("timestamp_ntz").alias("CreatedDate"),
    )


def answer_batch(spark: SparkSession, requests: DataFrame, batch_id: int, out_root: str, now: dt.datetime,
                 bucket: str) -> None:
    """Answer one micro-batch of requests; every output is this batch's own partition."""
    # Parsed and checked once for all of the batch's outputs.
    requests = E.request_fields(E.parse_estimate_requests(requests)).persist()
    counts = spark.read.parquet(f"{out_root}/pool_counts")
    rows = E.estimate_rows(E.explode_order_segments(requests), counts, now)
    batches.write_batch(rows, f"{out_root}/estimates", batch_id)
    rows = spark.read.parquet(batches.batch_path(f"{out_root}/estimates", batch_id))

    # Files: a request writes its path only if no earlier batch holds a later request for it.
    paths = E.export_paths(requests, bucket)
    earlier = batches.read_before(spark, f"{out_root}/manifest", batch_id)
    owners = paths.groupBy("path").agg(F.max_by("request_id", F.struct("received_at", "request_id")).alias("request_id"),
                                       F.max(F.struct("received_at", "request_id")).alias("_at"))
    if earlier is not None:
        prior_owner = earlier.groupBy("path").agg(F.max(F.struct("received_at", "request_id")).alias("_prior"))
        owners = owners.join(prior_owner, "path", "left").where(
            F.col("_prior").isNull() | (F.col("_at") > F.col("_prior"))
        ).drop("_prior")
    writing = paths.join(owners.select("request_id"), "request_id", "left_semi")
    E.write_estimate_files(writing, rows, batches.batch_path(f"{out_root}/files", batch_id), mode="overwrite")
    manifest = E.estimate_manifest(paths, rows).join(paths.select("request_id", "received_at"), "request_id")
    manifest = manifest.join(writing.select("request_id").withColumn("written", F.lit(True)), "request_id", "left")
    batches.write_batch(manifest.fillna(False, subset=["written"]).withColumn("files_batch", F.lit(batch_id)),
                        f"{out_root}/manifest", batch_id)

    batches.write_batch(E.estimate_log_messages(requests), f"{out_root}/log_messages", batch_id)
    batches.write_batch(E.order_outcomes(requests, E.estimate_manifest(paths, rows), 0.0),
                        f"{out_root}/outcomes", batch_id)
    requests.unpersist()


def stream_prospect_estimates(spark: SparkSession, landing: str, pool: DataFrame, out_root: str, checkpoint: str,
                              now: dt.datetime = E.DEFAULT_NOW, bucket: str = E.DEFAULT_BUCKET,
                              max_files: int = 1, wait: bool = True) -> list[StreamingQuery]:
    """Answer every request landed so far, resuming from ``checkpoint``; pool counts are taken once per start."""
    E.prospects_by_store_band(pool).write.mode("overwrite").parquet(f"{out_root}/pool_counts")
    # A landed file is read by one task; parsing its requests is the work, so they are spread first.
    tasks = spark.sparkContext.defaultParallelism
    stream = landed_stream(spark, landing, REQUEST_SCHEMA, max_files).repartition(tasks, "request_id")
    metadata = (
        metadata_state(stream).writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: batches.write_batch(df, f"{out_root}/metadata_updates", batch_id))
        .option("checkpointLocation", f"{checkpoint}/metadata")
        .trigger(availableNow=True)
        .start()
    )
    # Metadata is merged before answers are computed, as the estimator merges before it checks segments.
    if wait:
        metadata.awaitTermination()
    answers = (
        stream.writeStream.foreachBatch(
            lambda df, batch_id: answer_batch(spark, df, batch_id, out_root, now, bucket)
        )
        .option("checkpointLocation", f"{checkpoint}/answers")
        .trigger(availableNow=True)
        .start()
    )
    if wait:
        answers.awaitTermination()
    return [metadata, answers]


def current_estimates(spark: SparkSession, out_root: str) -> DataFrame:
    """All estimate rows answered so far."""
    rows = batches.read_all(spark, f"{out_root}/estimates")
    if rows is None:
        raise ValueError("no batch has been answered yet")
    return rows


def current_metadata(spark: SparkSession, out_root: str, now: dt.datetime = E.DEFAULT_NOW) -> DataFrame:
    """The order metadata: the latest emitted version of every order and version."""
    updates = spark.read.parquet(f"{out_root}/metadata_updates")
    latest = updates.groupBy("orderId", "version").agg(
        F.max_by(F.struct("last", "n"), F.col("batch")).alias("_v")
    )
    return metadata_from_state(latest.select("orderId", "version", "_v.last", "_v.n"), now)


def current_files(spark: SparkSession, out_root: str) -> DataFrame:
    """The effective file of each path: the one written for its latest request."""
    manifest = batches.read_all(spark, f"{out_root}/manifest")
    latest = manifest.where("written").groupBy("path").agg(
        F.max_by(F.struct("request_id", "files_batch"), F.struct("received_at", "request_id")).alias("_w")
    )
    return latest.select("path", F.col("_w.request_id").alias("request_id"),
                         F.format_string(f"{out_root}/files/batch=%d", F.col("_w.files_batch")).alias("folder"))
