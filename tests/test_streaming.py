"""Streams equal their batch counterparts however the input is cut into files, stopped and restarted."""

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from harrow.plans import estimator as E
from harrow.streaming import batches, bronze, prospects, request_log, store_revenue


def land(df, col, landing, parts):
    df.repartitionByRange(parts, col).write.mode("append").parquet(landing)


def rows(df, cols=None):
    return Counter(map(tuple, df.select(*(cols or df.columns)).collect()))


def test_bronze_lands_each_file_once_across_restarts(spark, data_dir, scratch):
    table = spark.read.parquet(os.path.join(data_dir, "odd", "product_changes.parquet"))
    cutoff = table.agg(F.percentile_approx("ingested_at", 0.5)).first()[0]
    landing, target, ckpt = f"{scratch}/landing", f"{scratch}/bronze", f"{scratch}/ckpt"
    land(table.where(F.col("ingested_at") < cutoff), "ingested_at", landing, 3)
    bronze.ingest_bronze(spark, landing, table.schema, target, ckpt)
    land(table.where(F.col("ingested_at") >= cutoff), "ingested_at", landing, 3)
    bronze.ingest_bronze(spark, landing, table.schema, target, ckpt)
    before = spark.read.parquet(target).count()
    bronze.ingest_bronze(spark, landing, table.schema, target, ckpt)
    assert spark.read.parquet(target).count() == before
    assert rows(bronze.read_bronze(spark, target, table.columns)) == rows(table)


def test_messages_of_one_landed_file_are_decoded_by_several_tasks(spark, scratch):
    # Envelopes made up for the test; none of them decodes.
    broken = spark.range(200).selectExpr("id as seq", "string(id) as message_id", "timestamp_ntz'2026-01-01' as publish_time",
                                         "struct('?' as data, cast(null as map<string,string>) as attributes) as message")
    broken.coalesce(1).write.parquet(f"{scratch}/landing")
    request_log.stream_request_log(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt")
    found = request_log.quarantined(spark, f"{scratch}/out")
    assert found.count() == 200 and len(found.inputFiles()) > 1


@pytest.mark.parametrize("span", [1, 64])
def test_an_earlier_copy_replaces_the_counted_one(spark, scratch, monkeypatch, span):
    monkeypatch.setattr(batches, "SPAN", span)

    # Made-up sales for the test: the copy landed first names another store, day and quantity.
    def sale(receipt, line, store, quantity, day, landed):
        return (receipt, line, store, "P", None, quantity, Decimal("2.00"), Decimal("0.00"), dt.datetime(2026, 1, day), "f",
                dt.datetime(2026, 2, landed))

    waves = [[sale("r", 1, "B", 5, 2, 9), sale("r", 2, "B", 1, 2, 9), sale("s", 1, "B", 1, 3, 9)],
             [sale("r", 1, "A", 3, 1, 8), sale("s", 1, "C", 7, 3, 10)], [sale("s", 1, "A", 1, 1, 7)]]
    for number, wave in enumerate(waves):
        batch = spark.createDataFrame(wave, store_revenue.RECEIPT_LINE_SCHEMA)
        # A batch that runs again writes the same.
        for _ in range(2):
            store_revenue.add_batch(spark, batch, number, scratch)
    found = {tuple(r) for r in store_revenue.current_revenue(spark, scratch).collect()}
    assert found == {("A", dt.date(2026, 1, 1), 2, 2, 4, Decimal("8.00")), ("B", dt.date(2026, 1, 2), 1, 1, 1, Decimal("2.00"))}



def test_prospect_stream_equals_batch(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    table = spark.read.parquet(f"{root}/api_requests.parquet")
    pool = spark.read.parquet(f"{root}/prospect_pool.parquet")
    cutoff = table.agg(F.percentile_approx("received_at", 0.5)).first()[0]
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    land(table.where(F.col("received_at") < cutoff), "received_at", landing, 2)
    prospects.stream_prospect_estimates(spark, landing, pool, out, ckpt, max_files=1)
    land(table.where(F.col("received_at") >= cutoff), "received_at", landing, 2)
    prospects.stream_prospect_estimates(spark, landing, pool, out, ckpt, max_files=1)

    batch = E.run_estimator(spark, table, pool, f"{scratch}/batch")
    cols = ["request_id", "JobId", "store", "age_Group", "cnt", "CreatedDate"]
    assert rows(prospects.current_estimates(spark, out), cols) == rows(batch["estimates"], cols)
    meta_cols = ["orderId", "version", "segments", "dataset", "OrderQuantity", "status", "CreatedDate"]
    assert rows(prospects.current_metadata(spark, out), meta_cols) == rows(batch["metadata"], meta_cols)
    owners = {r.path: r.request_id for r in prospects.current_files(spark, out).collect()}
    batch_paths = E.export_paths(table, E.DEFAULT_BUCKET).groupBy("path").agg(
        F.max_by("request_id", F.struct("received_at", "request_id")).alias("request_id")).collect()
    assert owners == {r.path: r.request_id for r in batch_paths}
