"""The person load: column rules, validation messages, upsert cases and a line-by-line check of the feed."""

import csv
import datetime as dt
import os
import re
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harrow.functions.dates import date_or_sentinel, is_bad_date
from harrow.functions.text import assemble_phone, display_name, grade_code
from harrow.operators.validate import string_field, validate_against_schema
from harrow.plans import person_feed as P


def test_phone_name_grade_and_dates(spark):
    # Made-up phone numbers, names, grades and dates for the test.
    df = spark.createDataFrame(
        [("555", "010-0199", " 7 ", "Doe ", " Sam", "Level 3 loss", "1950-03-15"),
         (None, "1-2", "7", "Doe", None, "Mild", "3/15/1950"),
         ("5-5", None, None, None, None, "Did Not Test", ""),
         (None, None, None, None, None, None, None),
         (None, None, None, None, None, None, "1950-02-30")],
        "a string, n string, i string, l string, f string, g string, d string",
    )
    out = df.select(
        assemble_phone(F.col("a"), F.col("n")).alias("phone"),
        display_name(F.col("i"), F.col("l"), F.col("f")).alias("name"),
        grade_code(F.col("g")).alias("grade"),
        date_or_sentinel(F.col("d")).alias("dob"),
    ).collect()
    assert [r.phone for r in out] == ["5550100199", "12", "5-5", "", ""]
    assert [r.name for r in out][:4] == ["7 Doe, Sam", "7 Doe,", ",", ","]
    assert [r.grade for r in out][:4] == ["3", "d", "", ""]
    sentinel = dt.date(1900, 1, 1)
    assert [r.dob for r in out] == [dt.date(1950, 3, 15), dt.date(1950, 3, 15), sentinel, sentinel, None]


def test_date_rule(spark):
    values = ["1950-03-15", "1950-03-15 10:11:12", "1950-03-15 10:11:12.123", "3/5/1950", "19500315", " 1950-03-15 ",
              "1950-02-30", "50-03-15", "03/15/50", "unknown", "1950-03-15 junk", "1950-3-15", ""]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    bad = {r.v: r.b for r in df.select("v", is_bad_date(F.col("v")).alias("b")).collect()}
    assert [v for v in values if bad[v]] == ["1950-02-30", "50-03-15", "03/15/50", "unknown", "1950-03-15 junk",
                                             "1950-3-15"]


def test_validation_messages(spark):
    schema = T.StructType([T.StructField("Born", T.DateType()), string_field("Zip", 5)])
    df = spark.createDataFrame(
        [("1950-03-15", "12345"), (None, "12345  "), ("", None), ("soon", "12345"), ("soon", " 12345")],
        "Born string, Zip string",
    )
    rows = validate_against_schema(df, schema).collect()
    assert [(r.GoodToImport, r.ErrorDescription) for r in rows] == [
        (1, ""), (1, ""), (1, ""),
        (0, "| Error Column Name is [Born] and value is : (soon)"),
        (0, "|Truncation Error Column Name is [Zip] and value is : ( 12345)"
            "| Error Column Name is [Born] and value is : (soon)"),
    ]


MASTER_SCHEMA = ", ".join(
    f"{c} {'bigint' if c == 'P_ID' else 'date' if c in P.MASTER_COLUMNS[-4:-1] or c == 'DateofBirth' else 'string'}"
    for c in P.MASTER_COLUMNS
)


def master_row(pid, cid, last, first, **kw):
    row = {c: "" for c in P.MASTER_COLUMNS}
    row.update(P_ID=pid, CustomerID=cid, LastName=last, FirstName=first, DateofBirth=dt.date(1950, 1, 1),
               LastHearingAidPurchase=dt.date(1900, 1, 1), LastHearingTest=dt.date(1900, 1, 1),
               LastModified=dt.date(2025, 1, 1), SycleExportDate=dt.date(2025, 1, 1), City="Old")
    row.update(kw)
    return tuple(row[c] for c in P.MASTER_COLUMNS)


def clean_row(line, cid, last, first, **kw):
    row = {c: "" for c in P.CLEAN_COLUMNS}
    row.update(CustomerID=cid, LastName=last, FirstName=first, DateofBirth=dt.date(1950, 1, 1),
               LastHearingAidPurchase=dt.date(1900, 1, 1), LastHearingTest=dt.date(1900, 1, 1),
               LastModified=dt.date(2026, 1, 2), SycleExportDate=dt.date(2026, 1, 2), City="Old")
    row.update(kw)
    return ("f", line, *[row[c] for c in P.CLEAN_COLUMNS])


def frames(spark, masters, cleans):
    master = spark.createDataFrame(masters, MASTER_SCHEMA)
    clean_schema = "file_name string, line_no int, " + ", ".join(
        f"{c} {'date' if c in ('DateofBirth', 'LastHearingAidPurchase', 'LastHearingTest', 'LastModified', 'SycleExportDate') else 'string'}"
        for c in P.CLEAN_COLUMNS
    )
    return master, spark.createDataFrame(cleans, clean_schema)


def test_upsert_cases(spark):
    # Made-up persons for the test, one per upsert rule.
    masters = [
        master_row(1, "7", "DOE ", "Sam"),                                  # padded key, new city
        master_row(2, "8", "Roe", "Ann", CallStatus="old"),                 # only CallStatus differs
        master_row(3, "9", "Poe", "Al", DateofBirth=None),                  # birth date NULL on one side
        master_row(4, "10", "Moe", "Bo"),                                   # junk birth date and new city
        master_row(5, "11", "Old", "Cy"),                                   # renamed person
        master_row(6, "12", "Gone", "Di"),                                  # absent from the feed
    ]
    cleans = [
        clean_row(2, "7", "Doe", "Sam", City="New"),
        clean_row(3, "8", "Roe", "Ann", CallStatus="new"),
        clean_row(4, "9", "Poe", "Al"),
        clean_row(5, "10", "Moe", "Bo", DateofBirth=None, City="Else"),
        clean_row(6, "11", "New", "Cy"),
        clean_row(7, "20", "Twin", "Ed", City="Same"),
        clean_row(8, "20", "Twin", "Ed", City="SAME "),
        clean_row(9, "21", "Pair", "Fay", City="One"),
        clean_row(10, "21", "Pair", "Fay", City="Two"),
    ]
    master, clean = frames(spark, masters, cleans)
    changed = P.detect_changed_persons(master, clean)
    got = {r.P_ID: r.changed_columns for r in changed.collect()}
    assert got == {1: ["City"], 4: ["City"]}
    assert {r.P_ID for r in P.detect_changed_persons(master, clean, null_safe=True).collect()} == {1, 3, 4}

    updated = {r.P_ID: r for r in P.update_master_persons(master, changed).collect()}
    assert len(updated) == 6
    assert updated[1].City == "New" and updated[1].LastModified == dt.date(2025, 1, 1)
    assert updated[2].CallStatus == "old"
    assert updated[4].City == "Else" and updated[4].DateofBirth is None
    assert updated[6].City == "Old"

    new = P.dedupe_new_persons(P.find_new_persons(master, clean))
    keys = Counter((r.CustomerID, r.LastName) for r in new.collect())
    assert keys == Counter({("11", "New"): 1, ("20", "Twin"): 1, ("21", "Pair"): 2})
    twin = [r for r in new.collect() if r.CustomerID == "20"][0]
    assert twin.City == "SAME "

    ids = P.assign_person_ids(new, 7).collect()
    assert sorted(r.P_ID for r in ids) == [7, 8, 9, 10]


# ---------------------------------------------------------------- line-by-line check


def parse_line(line):
    fields = next(csv.reader([line], delimiter="|", quotechar='"', doublequote=True))
    return [f if f != "" else None for f in fields]


LIMITS = {"CustomerID": 63, "Store": 511, "LastName": 255, "FirstName": 255, "DateofBirth": 200, "Street1": 511,
          "Street2": 511, "City": 127, "State": 63, "Zip": 63, "Email": 127, "CallStatus": 63,
          "HIPAAWaiverSigned": 255, "RefSource": 511, "SubRefSource": 511, "FranchiseOwner": 511}


def expected_validation(root):
    con = duckdb.connect()
    rows = con.sql(f"SELECT file_name, line_no, line FROM read_parquet('{root}/feed_lines.parquet')").fetchall()
    headers, data = {}, []
    for name, no, line in rows:
        if not re.search(r"(^|/)Patient_[0-9]{8}_[^/]*\.txt$", name):
            continue
        if no == 1:
            headers[name] = parse_line(line)
        else:
            data.append((name, no, line))
    out = {}
    for name, no, line in data:
        if name not in headers:
            continue
        values = dict(zip(headers[name], parse_line(line)))
        staged = {P.STAGING_RENAMES.get(c, c): values.get(c) for c in headers[name] if c is not None}
        parts = []
        for col in sorted(LIMITS, reverse=True):
            v = staged.get(col)
            if v is not None and len(v.rstrip(" ")) > LIMITS[col]:
                parts.append(f"|Truncation Error Column Name is [{col}] and value is : ({v})")
        out[(name, no)] = (0 if parts else 1, "".join(parts))
    return out


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_validation_matches_line_by_line(spark, data_dir, which):
    root = os.path.join(data_dir, which)
    got = {(r.file_name, r.line_no): (r.GoodToImport, r.ErrorDescription)
           for r in P.validate_person_feed_job(spark, root).collect()}
    assert got == expected_validation(root)


def test_typed_and_quarantine_partition_staged_rows(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    lines = spark.read.parquet(f"{root}/feed_lines.parquet")
    validated = P.validate_person_feed(P.stage_person_feed(lines))
    typed = {(r.file_name, r.line_no) for r in P.typed_person_rows(validated).collect()}
    quarantined = {(r.file_name, r.line_no) for r in P.quarantine_person_rows(validated).collect()}
    staged = {(r.file_name, r.line_no) for r in validated.collect()}
    assert typed.isdisjoint(quarantined) and typed | quarantined == staged


def test_upsert_twice_changes_nothing_when_keys_are_unique(spark, scratch):
    # Made-up persons for the test: every load key appears once.
    masters = [master_row(1, "7", "Doe", "Sam"), master_row(2, "8", "Roe", "Ann")]
    cleans = [clean_row(2, "7", "Doe", "Sam", City="New"), clean_row(3, "30", "Neu", "Ida", Zip="12345")]
    master, clean = frames(spark, masters, cleans)

    def upsert(m):
        changed = P.detect_changed_persons(m, clean)
        new = P.dedupe_new_persons(P.find_new_persons(m, clean))
        return P.update_master_persons(m, changed).unionByName(P.assign_person_ids(new, P.next_person_id(m)))

    upsert(master).write.parquet(f"{scratch}/once")
    once = spark.read.parquet(f"{scratch}/once")
    assert once.count() == 3
    assert P.detect_changed_persons(once, clean).count() == 0
    assert P.find_new_persons(once, clean).count() == 0
    upsert(once).write.parquet(f"{scratch}/twice")
    twice = spark.read.parquet(f"{scratch}/twice")
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_replay_of_all_loads_equals_one_load_after_the_other(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    lines = spark.read.parquet(f"{root}/feed_lines.parquet")
    start = spark.read.parquet(f"{root}/person_master.parquet").select(*P.MASTER_COLUMNS)
    replayed = P.backfill_person_master(spark, lines, start, f"{scratch}/replay")
    history = {(r.export_date, r.column_name): r.changed_persons
               for r in P.master_change_history(lines, start, f"{scratch}/history").collect()}
    master, counted = start, {}
    for day in P.export_dates(lines):
        P.upsert_person_master(lines, master, day).write.parquet(f"{scratch}/{day}")
        after = spark.read.parquet(f"{scratch}/{day}")
        old = {r.P_ID: r for r in master.collect()}
        pairs = [(old[r.P_ID], r) for r in after.collect() if r.P_ID in old]
        for column in P.TRACKED:
            loose = [[v.rstrip(" ").lower() if isinstance(v, str) else v for v in (a[column], b[column])] for a, b in pairs]
            counted[day, column] = sum(a != b and None not in (a, b) for a, b in loose)
        master = after
    columns = P.MASTER_COLUMNS[1:]
    assert Counter(map(tuple, replayed.select(columns).collect())) == Counter(map(tuple, master.select(columns).collect()))
    assert history == counted
    assert replayed.select("P_ID").distinct().count() == replayed.count()


@pytest.mark.parametrize("listed", [1, 4])
def test_replay_of_a_key_with_very_many_values(spark, scratch, listed):
    # Made-up persons for the test: one key holds most rows, and some of its master rows lack values.
    days = [dt.date(2026, 1, d) for d in (5, 6, 7)]
    masters = [master_row(1, "7", "Doe", "Sam"), master_row(2, "7", "Doe", "Sam", City=None),
               master_row(3, "7", "Doe", "Sam", City=None, Zip="99999"), master_row(4, "8", "Roe", "Ann")]
    cleans = [clean_row(i, "7", "doe", "Sam", City=f"Town {i % 40:02}", SycleExportDate=days[i % 2]) for i in range(200)]
    cleans += [clean_row(900, "7", "Doe", "Sam", City="Aa", Zip="00001", SycleExportDate=days[2]),
               clean_row(901, "9", "Neu", "Ida", SycleExportDate=days[0]),
               *[clean_row(910 + i, "9", "Neu", "Ida", City=f"Port {i}", SycleExportDate=days[1]) for i in range(9)]]
    master, clean = frames(spark, masters, cleans)
    found = P.replay_loads(master, clean, f"{scratch}/replay", listed).select(
        "P_ID", F.element_at("versions", -1)["values"].alias("values"))
    now = master.select(*P.MASTER_COLUMNS)
    for day in days:
        load = clean.where(F.col("SycleExportDate") == F.lit(day))
        new = P.assign_person_ids(P.dedupe_new_persons(P.find_new_persons(now, load)), P.next_person_id(now))
        P.update_master_persons(now, P.detect_changed_persons(now, load)).unionByName(
            new.select(*P.MASTER_COLUMNS)).write.parquet(f"{scratch}/{day}")
        now = spark.read.parquet(f"{scratch}/{day}")
    want = now.select(F.when(F.col("P_ID") < 5, F.col("P_ID")).alias("P_ID"), F.struct(*P.TRACKED).alias("values"))
    assert Counter(map(str, found.collect())) == Counter(map(str, want.collect()))


def test_persons_under_several_names(spark):
    # Made-up persons for the test: one renamed since the master, one only written differently.
    lines = spark.createDataFrame([
        ("incoming/export/Patient_20260105_1.txt", 1, "Customer ID|First|Last"),
        ("incoming/export/Patient_20260105_1.txt", 2, "7|Sam|Roe"),
        ("incoming/export/Patient_20260105_1.txt", 3, "8|ANN |Neu"),
    ], "file_name string, line_no int, line string")
    master = spark.createDataFrame([("7", "Doe", "Sam"), ("8", "neu", "Ann")], "CustomerID string, LastName string, FirstName string")
    found = {r.last_name: r for r in P.link_renamed_persons(lines, master).collect()}
    assert set(found) == {"doe", "roe"}
    assert found["doe"].in_master and found["doe"].last_export is None and not found["doe"].is_latest
    assert not found["roe"].in_master and found["roe"].is_latest


def test_history_carries_tracked_columns_only(spark, scratch):
    # Made-up persons for the test: one day brings more spellings of the same values than are listed, then a lower new one.
    day = dt.date(2026, 1, 5)
    towns = ["town", "Town", "tOwn", "toWn", "towN", "TOWN"]
    master, clean = frames(spark, [master_row(1, "7", "Doe", "Sam", City="Town")], [
        clean_row(i, "7", "Doe", "Sam", City=town, SycleExportDate=day) for i, town in enumerate([*towns, "Aa"])])
    found = P.replay_loads(master, clean, f"{scratch}/replay", columns=P.TRACKED)
    assert found.columns == [*P.TRACKED, "first_day", "versions"]
    assert [v["values"]["City"] for v in found.first().versions] == ["Town", "Aa"]
    exchanged = P.values_per_load(clean)._jdf.queryExecution().optimizedPlan().toString()
    assert "max(" not in exchanged
