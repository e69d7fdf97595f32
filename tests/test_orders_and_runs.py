"""Order ingestion on hand-made requests and files, and the run log of daily loads and restarts."""

import datetime as dt
import json
import os
from collections import Counter

from pyspark.sql import functions as F
from harrow.plans import person_feed as P

REQUESTS = "request_id bigint, function_name string, received_at timestamp_ntz, ip_address string, body string"
FILES = "file_url string, row_no int, StoreNumber string, SumOfTotalQty bigint, ExternalCode string"


def test_run_log_of_failed_and_restarted_load(spark, scratch, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    lines = spark.read.parquet(f"{root}/feed_lines.parquet")
    master = spark.read.parquet(f"{root}/person_master.parquet")
    day = P.default_export_date(lines)
    out = P.rerun_person_load(spark, lines, master, day, f"{scratch}/load", "run-a", "run-b")
    log = {r.RunId: r for r in out["run_log"].collect()}
    assert log["run-a"].FeedStatusDW == "Failed" and "typed" in log["run-a"].ErrorDescription
    assert log["run-b"].FeedStatusDW == "Completed" and log["run-b"].EndTimeDW is not None
    assert sorted(r.LogTaskID for r in log.values()) == [1, 2]
    once = P.upsert_person_master(lines, master, day)
    cols = [c for c in P.MASTER_COLUMNS if c != "P_ID"]
    assert Counter(map(tuple, out["master"].select(cols).collect())) == Counter(map(tuple, once.select(cols).collect()))
    counts = spark.read.parquet(f"{scratch}/load/run_events_counts").collect()
    assert [c.RunId for c in counts] == ["run-b"]
    assert counts[0].DTTotalRows == counts[0].DTTotalRowsPassed + counts[0].DTTotalRowsFailed
