"""Daily store revenue kept current from the stream of landed sale lines.

A sale line counts as it landed first, but files can be processed in another
order than they landed. So the stream stores the first copy that it knows of
every line. A micro-batch takes the receipts it mentions as stored, adds its
own rows, and writes by how much this changes the lines, receipts, units and
revenue of each store and day: a copy that landed earlier than the counted one
takes that one's place. The report is the sum of these changes, whatever the
order of the files.

Stored lines lie in buckets by receipt, and a batch reads the buckets that it
needs. Every batch writes its own partition, overwritten on replay, so batching
and restarts do not change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from harrow.plans.retail import LINE_KEY, silver_receipt_lines, store_revenue_by_day, sum_contributions
from harrow.streaming import batches
from harrow.streaming.bronze import landed_stream

RECEIPT_LINE_SCHEMA = T.StructType([
    T.StructField("receipt_id", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("store_code", T.StringType()),
    T.StructField("product_code", T.StringType()),
    T.StructField("shopper_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", T.DecimalType(10, 2)),
    T.StructField("discount_amount", T.DecimalType(10, 2)),
    T.StructField("sold_at", T.TimestampNTZType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

GROUP = ["store_code", "sale_date"]
MEASURES = ["line_count", "receipt_count", "units", "revenue"]
# A line's copies in the order in which they count: by landing time, then file, then values.
COPY = ["ingested_at", "source_file", "store_code", "product_code", "shopper_id", "quantity", "unit_price",
        "discount_amount", "sold_at"]
LINE_BUCKETS = 64


def add_batch(spark: SparkSession, landed: DataFrame, batch_id: int, out_root: str) -> None:
    """Add one micro-batch of landed lines: its change of the report, and the lines it adds or corrects."""
    landed = landed.select(*LINE_KEY, *COPY, F.pmod(F.xxhash64("receipt_id"), F.lit(LINE_BUCKETS)).alias("bucket"))
    batches.begin_span(spark, f"{out_root}/lines", batch_id, first_copies, ("bucket",))
    batches.begin_span(spark, f"{out_root}/deltas", batch_id, lambda deltas: sum_contributions(deltas).withColumn(
        "batch", F.lit(batch_id - 1)))
    stored = batches.read_spans(spark, f"{out_root}/lines", batch_id)
    if stored is None:
        stored = spark.createDataFrame([], landed.schema)
    # At most one value for each bucket; the batch's receipts lie in no other.
    buckets = [r[0] for r in landed.select("bucket").distinct().collect()]
    known = stored.where(F.col("bucket").isin(buckets)).join(
        landed.select("receipt_id").distinct(), "receipt_id", "left_semi").select(*landed.columns)
    copies = known.withColumn("new", F.lit(False)).unionByName(landed.withColumn("new", F.lit(True)))
    first = copies.groupBy(*LINE_KEY, "bucket").agg(
        F.min(F.struct(*COPY, "new")).alias("first"),
        F.min(F.when(~F.col("new"), F.struct(*COPY))).alias("counted")).persist()

    counts = [store_revenue_by_day(silver_receipt_lines(first.where(f"{copy} is not null").select(
        *LINE_KEY, f"{copy}.*"))) for copy in ("first", "counted")]
    taken = counts[1].select(*GROUP, *[(-F.col(c)).alias(c) for c in MEASURES])
    sum_contributions(counts[0].unionByName(taken)).write.mode("overwrite").parquet(
        batches.span_path(f"{out_root}/deltas", batch_id))
    first.where("first.new").select(*LINE_KEY, "first.*", "bucket").drop("new").repartitionByRange(
        "bucket", "receipt_id").write.mode("overwrite").partitionBy("bucket").parquet(
        batches.span_path(f"{out_root}/lines", batch_id))
    first.unpersist()


def first_copies(lines: DataFrame) -> DataFrame:
    """The copy of each stored line that counts."""
    return lines.groupBy(*LINE_KEY, "bucket").agg(F.min(F.struct(*COPY, "batch")).alias("first")).select(
        *LINE_KEY, "first.*", "bucket")


def stream_store_revenue(spark: SparkSession, landing: str, out_root: str, checkpoint: str, max_files: int = 1,
                         wait: bool = True) -> StreamingQuery:
    """Run the stream over everything landed so far (and stop), resuming from ``checkpoint``."""
    stream = landed_stream(spark, landing, RECEIPT_LINE_SCHEMA, max_files)
    query = (
        stream.writeStream.foreachBatch(lambda df, batch_id: add_batch(spark, df, batch_id, out_root))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    if wait:
        query.awaitTermination()
    return query


def current_revenue(spark: SparkSession, out_root: str) -> DataFrame:
    """The daily store report: the sum of all changes. Corrections can leave a store and day without lines."""
    deltas = batches.read_spans(spark, f"{out_root}/deltas")
    if deltas is None:
        raise ValueError("no batch has been added yet")
    return sum_contributions(deltas).where("line_count > 0")
