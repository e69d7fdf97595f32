"""Reports over feeds, masters and orders, with results worked out by hand."""

import datetime as dt

from harrow.plans import estimator
from harrow.plans import person_feed as P


def test_feed_reports(spark):
    # Made-up export lines for the test: a repeated line, a bad date, an overlong city and an id written in two ways.
    name, other = "x/Patient_20260105_1.txt", "x/Patient_20260106_1.txt"
    texts = ["Customer ID|First|Last|City|Date of Birth", "a7|Sam|Roe|Ulm|1950-01-02", "a7|Sam|Roe|Ulm|1950-01-02",
             "A7 |Ann|Neu|Ulm|1950-02-30", f"9|Eva|Alt|{'y' * 500}|", "|Ida|Ohm|Ulm|"]
    lines = spark.createDataFrame([(name, i + 1, text) for i, text in enumerate(texts)] + [(other, 1, texts[0])], P.FEED_LINES)
    # The typed table keeps birth dates as text, so only the overlong value fails its row.
    report = {r.file_name: tuple(r)[1:] for r in P.feed_quality_report(lines).collect()}
    assert report == {name: (dt.date(2026, 1, 5), 5, 4, 1, 2, 1), other: (dt.date(2026, 1, 6), 0, 0, 0, 0, 0)}
    assert [r.line_no for r in P.find_cast_failures(lines).collect()] == [4]
    assert [r.line_no for r in P.find_overlong_values(lines).collect()] == [5]


def test_master_keys_held_twice(spark):
    # Made-up persons for the test.
    master = spark.createDataFrame(
        [(1, "7", "Doe", "Sam"), (5, " 7", "DOE", "sam "), (2, "8", None, "Ann"), (3, "8", "", "Ann"), (4, "9", "Doe", "Sam")],
        "P_ID long, CustomerID string, LastName string, FirstName string")
    assert sorted(map(tuple, P.duplicate_master_keys(master).collect())) == [
        ("7", "doe", "sam", 2, [1, 5]), ("8", "", "ann", 2, [2, 3])]


def test_prospects_of_ordered_stores(spark):
    day = dt.date(2026, 1, 5)
    segments = spark.createDataFrame([(1, 0, "S1"), (1, 1, "S1"), (2, 0, "S3"), (2, 1, None)],
                                     "request_id long, seg_index int, StoreNumber string")
    pool = spark.createDataFrame([(1, "S1", 30, day), (1, "S1", 30, day), (2, "S2", 40, day), (3, None, 50, day), (4, "s1", 50, day)],
                                 "prospect_id long, location string, Age_B int, loaded_on date")
    # Rows of the pool stay as often as they are there, however many segments name their store.
    assert [r.prospect_id for r in estimator.ordered_store_prospects(segments, pool).collect()] == [1, 1]
    counts = spark.createDataFrame([("S1", "a", 2), ("S1", "b", 5), ("S2", "a", 1)], "store string, age_Group string, cnt long")
    assert sorted(map(tuple, estimator.segment_band_counts(segments, counts).collect())) == [
        (1, 0, "S1", "a", 2), (1, 0, "S1", "b", 5), (1, 1, "S1", "a", 2), (1, 1, "S1", "b", 5)]
