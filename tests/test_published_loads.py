"""Tables that daily loads replace together, and loads that fail on the way."""

import datetime as dt
import os

import pytest

from harrow.plans import person_feed as P


def test_all_days_are_validated_in_one_pass(spark, scratch, monkeypatch):
    # Made-up persons for the test, one for each of three days.
    lines = spark.createDataFrame([
        row for day in (5, 6, 7) for row in (
            (f"x/Patient_2026010{day}_1.txt", 1, "Customer ID|First|Last|City"),
            (f"x/Patient_2026010{day}_1.txt", 2, f"{day}|Sam|Roe|Ulm"))], P.FEED_LINES)
    clean = P.clean_person_rows(P.typed_person_rows(P.validate_person_feed(P.stage_person_feed(lines))))
    master = clean.select(P.F.lit(1).cast("long").alias("P_ID"), "*").limit(0)
    validate, passes = P.validate_person_feed, []
    monkeypatch.setattr(P, "validate_person_feed", lambda staged: passes.append(1) or validate(staged))
    found = {(r.export_date.day, r.table_name): r.row_count for r in P.publish_daily_person_loads(lines, master, scratch).collect()}
    assert found == {(day, name): count for day in (5, 6, 7)
                     for name, count in (("master", day - 4), ("typed", 1), ("quarantine", 0))}
    # One pass over the empty first tables and one over the feed, whatever the number of days.
    assert len(passes) == 2
    log = spark.read.parquet(f"{scratch}/run_log").collect()
    assert [(r.RunId, r.FeedStatusDW) for r in sorted(log, key=lambda r: r.LogTaskID)] == [
        (f"person-load-2026-01-0{day}", "Completed") for day in (5, 6, 7)]
