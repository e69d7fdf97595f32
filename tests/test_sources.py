"""Sources and sinks: numbered lines from real files, order CSV round trip, schema alignment, keys, JDBC."""

import datetime as dt
import os
from collections import Counter

import duckdb
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harrow.operators.keys import assign_surrogate_keys
from harrow.plans import person_feed as P
from harrow.sources.feed import scan_feed_with_drift
from harrow.sources.text_files import read_numbered_lines


def test_numbered_lines_from_files_equal_the_line_table(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    con = duckdb.connect()
    rows = con.sql(f"SELECT file_name, line_no, line FROM read_parquet('{root}/feed_lines.parquet') "
                   "ORDER BY file_name, line_no").fetchall()
    for name, _, line in rows:
        path = os.path.join(scratch, "feed", os.path.basename(name))
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "a", encoding="utf-8") as out:
            out.write(line + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        got = read_numbered_lines(spark, f"{scratch}/feed", name_from="file_name").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = Counter((os.path.basename(n), no, line) for n, no, line in rows)
    assert Counter((r.file_name, r.line_no, r.line) for r in got) == want


def test_surrogate_keys_are_consecutive(spark):
    df = spark.range(0, 5000, numPartitions=7).withColumn("x", F.col("id") % 13)
    keyed = assign_surrogate_keys(df, "sk", start=100).collect()
    assert sorted(r.sk for r in keyed) == list(range(100, 5100))
    ordered = assign_surrogate_keys(df, "sk", start=1, order_by=["id"]).collect()
    assert all(r.sk == r.id + 1 for r in ordered)


def test_feed_files_read_like_the_line_table(spark, data_dir, scratch):
    from harrow.sources.feed import read_delimited_feed, scan_feed_with_drift

    root = os.path.join(data_dir, "odd")
    con = duckdb.connect()
    rows = con.sql(f"SELECT file_name, line_no, line FROM read_parquet('{root}/feed_lines.parquet') "
                   "ORDER BY file_name, line_no").fetchall()
    for name, _, line in rows:
        path = os.path.join(scratch, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "a", encoding="utf-8") as out:
            out.write(line + "\n")
    from_files = read_delimited_feed(spark, f"{scratch}/incoming/export")
    from_table = scan_feed_with_drift(spark.read.parquet(f"{root}/feed_lines.parquet"))
    cols = [c for c in from_table.columns if c != "file_name"]
    got = Counter(map(tuple, from_files.withColumn("file_name", F.regexp_extract("file_name", r"([^/]+)$", 1))
                      .select("file_name", *cols).collect()))
    want = Counter(map(tuple, from_table.withColumn("file_name", F.regexp_extract("file_name", r"([^/]+)$", 1))
                       .select("file_name", *cols).collect()))
    assert got == want and sum(got.values()) > 0


def test_text_behind_a_closing_quote_stays(spark):
    # Made-up, partly broken fields for the test.
    name = "x/Patient_20260105_1.txt"
    line = '"h"i|"a|b"c|"d|e"|""|"f""g"|"open|j'
    lines = spark.createDataFrame([(name, 1, "A|B|C|D|E|F|G"), (name, 2, line)], P.FEED_LINES)
    found = scan_feed_with_drift(lines, list("ABCDEFG")).first()
    assert [found[c] for c in "ABCDEFG"] == ['"h"i', '"a|b"c', "d|e", "", 'f"g', '"open', "j"]
