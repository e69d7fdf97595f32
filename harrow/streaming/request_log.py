"""The request log kept current from a stream of pushed envelopes.

Two streaming queries read the landed envelopes:

* one sets aside, batch by batch, every envelope that does not decode, with its
  reason, so the log never stops on bad input, and every message without a
  real key, which merges with no other and is a row of the log as it is;
* the other folds keyed messages with a streaming aggregation whose state lives
  in the state store: per key the first message by ``seq`` (the row) and the
  latest errors. In update mode each micro-batch emits only the keys it touched.

Every batch writes its own partition (overwritten if the batch is replayed), and
these are merged from time to time, so the number of files to read stays
small. The current log is the latest emitted version of every key, and the
unkeyed messages. The fold is by ``seq``, not by arrival, so batching, restarts
and late messages do not change it; there is no watermark, so a message merges
however late it is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from harrow.plans import request_log as L
from harrow.streaming import batches
from harrow.streaming.bronze import landed_stream

ENVELOPE_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("message_id", T.StringType()),
    T.StructField("publish_time", T.TimestampNTZType()),
    T.StructField("message", T.StructType([
        T.StructField("data", T.StringType()),
        T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
    ])),
])


def message_fields(envelopes: DataFrame, now: dt.datetime = L.DEFAULT_NOW) -> DataFrame:
    """The log fields of all envelopes that decode."""
    return L.log_fields_with_defaults(L.decode_log_envelopes(envelopes), now)


def set_aside(spark: SparkSession, envelopes: DataFrame, batch_id: int, out_root: str, now: dt.datetime) -> None:
    """Store one batch's undecodable envelopes, and its unkeyed messages as finished log rows."""
    envelopes.persist()
    unkeyed = L.fold_messages(message_fields(envelopes, now).where(~L.is_keyed(F.col("log_uuid"))))
    for name, rows in (("quarantine", L.quarantine_bad_envelopes(envelopes)), ("unkeyed", unkeyed)):
        batches.begin_span(spark, f"{out_root}/{name}", batch_id)
        rows.write.mode("overwrite").parquet(batches.span_path(f"{out_root}/{name}", batch_id))
    envelopes.unpersist()


def add_updates(spark: SparkSession, updates: DataFrame, batch_id: int, out_root: str) -> None:
    """Store the keys that one batch has changed."""
    batches.begin_span(spark, f"{out_root}/updates", batch_id, latest_versions)
    updates.write.mode("overwrite").parquet(batches.span_path(f"{out_root}/updates", batch_id))


def latest_versions(updates: DataFrame) -> DataFrame:
    """The last emitted version of every key."""
    return updates.groupBy("log_uuid").agg(
        F.max_by(F.struct("first", "last", "last_error"), "batch").alias("_v"), F.max("batch").alias("batch")
    ).select("log_uuid", "_v.*", "batch")


def stream_request_log(spark: SparkSession, landing: str, out_root: str, checkpoint: str, max_files: int = 1,
                       now: dt.datetime = L.DEFAULT_NOW, wait: bool = True) -> list[StreamingQuery]:
    """Run both queries over everything landed so far (and stop), resuming from ``checkpoint``."""
    # A landed file is read by one task; decoding its messages is the work, so they are spread first.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    envelopes = landed_stream(spark, landing, ENVELOPE_SCHEMA, max_files).repartition(tasks, "seq")
    aside = (
        envelopes.writeStream.foreachBatch(lambda df, batch_id: set_aside(spark, df, batch_id, out_root, now))
        .option("checkpointLocation", f"{checkpoint}/aside")
        .trigger(availableNow=True)
        .start()
    )
    keyed = message_fields(envelopes, now).where(L.is_keyed(F.col("log_uuid")))
    log = (
        L.fold_messages(keyed).writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: add_updates(spark, df, batch_id, out_root))
        .option("checkpointLocation", f"{checkpoint}/log")
        .trigger(availableNow=True)
        .start()
    )
    if wait:
        aside.awaitTermination()
        log.awaitTermination()
    return [aside, log]


def current_state(spark: SparkSession, out_root: str) -> DataFrame:
    """The latest emitted version of every key, and every unkeyed message."""
    keyed, unkeyed = (batches.read_spans(spark, f"{out_root}/{name}") for name in ("updates", "unkeyed"))
    return latest_versions(keyed).drop("batch").unionByName(unkeyed.drop("batch"))


def current_log(spark: SparkSession, out_root: str, keep_errors: bool = False) -> DataFrame:
    """The request log as of the last merged batch."""
    return L.log_from_state(current_state(spark, out_root), keep_errors)


def quarantined(spark: SparkSession, out_root: str) -> DataFrame | None:
    """Every envelope set aside so far, with its reason."""
    found = batches.read_spans(spark, f"{out_root}/quarantine")
    return None if found is None else found.drop("batch")
