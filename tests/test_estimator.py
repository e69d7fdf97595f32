"""The estimator against a direct, request-at-a-time Python version of the same rules."""

import datetime as dt
import json
import os
import re
from collections import Counter

import duckdb
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from harrow.plans import estimator as E

KEY_MESSAGES = E.REQUIRED_KEYS


def whole(q):
    if isinstance(q, bool):
        return None
    if isinstance(q, int):
        return q
    if isinstance(q, float):
        return int(q)
    if isinstance(q, str) and re.fullmatch(r"[+-]?[0-9]+", q):
        return int(q)
    return None


def check(body):
    """(valid, message) of one request body, the estimator's checks in order."""
    try:
        doc = json.loads(body)
    except (TypeError, ValueError):
        return False, "open"
    if not isinstance(doc, dict):
        return False, "open"
    for key, message in KEY_MESSAGES:
        if key not in doc:
            return False, message
    segs = doc["segments"]
    if not isinstance(segs, list):
        return False, "open"
    for s in segs:
        if not isinstance(s, dict):
            return False, "open"
        if "quantity" not in s:
            return False, E.QUANTITY_MISSING
        if whole(s["quantity"]) is None:
            return False, "open"
    if any("StoreNumber" not in s for s in segs):
        return False, "open"
    return True, None


def pool_counts(root):
    con = duckdb.connect()
    rows = con.sql(f"SELECT location, Age_B FROM read_parquet('{root}/prospect_pool.parquet')").fetchall()
    counts = Counter()
    for loc, age in rows:
        if loc is None or age is None:
            continue
        if 60 <= age <= 69:
            counts[(loc, "60-69")] += 1
        elif age >= 70:
            counts[(loc, "70+")] += 1
    return counts


def requests(root):
    con = duckdb.connect()
    return con.sql(
        f"SELECT request_id, received_at, body FROM read_parquet('{root}/api_requests.parquet') "
        "WHERE function_name = 'prospect_estimate'"
    ).fetchall()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_validation_matches(spark, root):
    got = {r.request_id: (r.valid, r.message) for r in E.validate_estimate_requests_job(spark, root).collect()}
    want = {rid: check(body) for rid, _, body in requests(root)}
    assert set(got) == set(want)
    for rid, (valid, message) in want.items():
        assert got[rid][0] == valid, rid
        if message != "open":
            assert got[rid][1] == message, rid
        else:
            assert got[rid][1] is not None


def test_estimate_rows_match(spark, root):
    counts = pool_counts(root)
    want = Counter()
    for rid, _, body in requests(root):
        ok, _ = check(body)
        if not ok:
            continue
        doc = json.loads(body)
        for s in doc["segments"]:
            if whole(s["quantity"]) >= 0:
                store = s["StoreNumber"]
                for band in ("60-69", "70+"):
                    if counts[(store, band)]:
                        want[(rid, doc["logKey"], store, band, counts[(store, band)])] += 1
    segments = E.explode_order_segments(spark.read.parquet(f"{root}/api_requests.parquet"))
    pool_df = E.prospects_by_store_band(spark.read.parquet(f"{root}/prospect_pool.parquet"))
    rows = E.estimate_rows(segments, pool_df, E.DEFAULT_NOW).collect()
    got = Counter((r.request_id, r.JobId, r.store, r.age_Group, r.cnt) for r in rows)
    assert got == want


def test_metadata_matches(spark, root):
    last, seen = {}, Counter()
    for rid, at, body in sorted(requests(root), key=lambda r: (r[1], r[0])):
        try:
            doc = json.loads(body)
        except ValueError:
            continue
        if not isinstance(doc, dict) or any(k not in doc for k, _ in KEY_MESSAGES):
            continue
        key = (whole(doc["orderId"]), whole(doc["version"]))
        last[key] = (doc["segments"], doc["orderQuantity"])
        seen[key] += 1
    snap = E.order_metadata_snapshot(spark.read.parquet(f"{root}/api_requests.parquet")).collect()
    got = {(r.orderId, r.version): r for r in snap}
    assert set(got) == set(last)
    for key, (segs, qty) in last.items():
        row = got[key]
        assert json.loads(row.segments) == segs
        assert json.loads(row.OrderQuantity) == qty
        assert row.status == ("in progress" if seen[key] > 1 else "Quantity Estimator")
        assert row.dataset == "B2C"


def test_sample_order_counts(spark):
    # Made-up sample: the three-line order and a pool built for the test.
    body = json.dumps({
        "orderId": 1, "version": 1, "logKey": "K1", "filePath": "June_2025", "orderQuantity": 14000,
        "segments": [
            {"StoreNumber": "CF011911", "ExternalCode": "OV551402", "quantity": 2000},
            {"StoreNumber": "CF011913", "ExternalCode": "XU548891", "quantity": 6000},
            {"StoreNumber": "CF011913", "ExternalCode": "XU548892", "quantity": 6000},
        ],
    })
    reqs = spark.createDataFrame(
        [(7, "prospect_estimate", dt.datetime(2026, 1, 1), None, body)],
        "request_id bigint, function_name string, received_at timestamp_ntz, ip_address string, body string",
    )
    pool = spark.createDataFrame(
        [(1, "CF011911", 59), (2, "CF011911", 60), (3, "CF011911", 69), (4, "CF011911", None),
         (5, "CF011913", 65), (6, "CF011913", 70), (7, "CF011913", 101), (8, "OTHER", 75)],
        "prospect_id bigint, location string, Age_B int",
    )
    counts = E.prospects_by_store_band(pool)
    segs = E.explode_order_segments(reqs)
    rows = Counter((r.store, r.age_Group, r.cnt) for r in E.estimate_rows(segs, counts, E.DEFAULT_NOW).collect())
    assert rows == Counter({("CF011911", "60-69", 2): 1, ("CF011913", "60-69", 1): 2, ("CF011913", "70+", 2): 2})
    distinct = Counter((r.store, r.age_Group, r.cnt)
                       for r in E.estimate_rows(segs, counts, E.DEFAULT_NOW, distinct_stores=True).collect())
    assert distinct == Counter({("CF011911", "60-69", 2): 1, ("CF011913", "60-69", 1): 1, ("CF011913", "70+", 2): 1})


def test_estimator_run_writes_files_and_outcomes(spark, sf001, scratch):
    reqs = spark.read.parquet(f"{sf001}/api_requests.parquet")
    pool = spark.read.parquet(f"{sf001}/prospect_pool.parquet")
    out = E.run_estimator(spark, reqs, pool, f"{scratch}/est")
    manifest = out["manifest"].collect()
    outcomes = {r.request_id: r for r in out["outcomes"].collect()}
    valid = {r.request_id for r in E.validate_estimate_requests(reqs).collect() if r.valid}
    assert {m.request_id for m in manifest} == valid
    assert len(outcomes) == reqs.where("function_name = 'prospect_estimate'").count()
    for rid, o in outcomes.items():
        assert (o.status == "Success") == (rid in valid)
        assert o.timeTaken.endswith(" sec")
    files = spark.read.text(out["files"]).collect()
    headers = [r.value for r in files if r.value.startswith("JobId,")]
    assert len(headers) == len({m.path for m in manifest})
    assert set(headers) == {"JobId,store,age_Group,cnt,CreatedDate"}
    rows_written = len(files) - len(headers)
    owners = {}
    for m in sorted(manifest, key=lambda m: m.request_id):
        owners[m.path] = m
    assert rows_written <= sum(m.row_count for m in manifest)


def test_many_small_files_are_shared_out_among_tasks(spark, scratch):
    at = dt.datetime(2026, 1, 1)
    paths = spark.createDataFrame([(i, at, f"folder/{i}.csv") for i in range(350)],
                                  "request_id long, received_at timestamp_ntz, path string")
    rows = spark.createDataFrame([(7, "job", "S1", "70+", 3, at)], "request_id long, JobId string, store string, "
                                 "age_Group string, cnt long, CreatedDate timestamp_ntz")
    E.write_estimate_files(paths, rows, f"{scratch}/files")
    files = [name for _, _, names in os.walk(f"{scratch}/files") for name in names if name.startswith("part-")]
    assert len(files) == 350 and len({name[:10] for name in files}) == 4


def test_each_path_gets_one_file_under_its_name(spark, scratch):
    at = dt.datetime(2026, 1, 1)
    names = ["a b/é%41=1.csv", "None/{x}:'y'?[#]^*\"\\.csv", "plain.csv"]
    paths = spark.createDataFrame([(i, at, name) for i, name in enumerate(names)],
                                  "request_id long, received_at timestamp_ntz, path string")
    rows = spark.createDataFrame([(0, "job,é", store, "70+", 3, at) for store in ("S2", "S1")],
                                 "request_id long, JobId string, store string, age_Group string, cnt long, "
                                 "CreatedDate timestamp_ntz")
    for target in (f"{scratch}/plain", f"file://{scratch}/named"):
        for mode in ("errorifexists", "overwrite"):
            E.write_estimate_files(paths, rows, target, mode)
        with pytest.raises(AnalysisException):
            E.write_estimate_files(paths, rows, target)
        found = {}
        for r in spark.read.text(target).select("path", "value").collect():
            found.setdefault(r.path, []).append(r.value)
        header, day = "JobId,store,age_Group,cnt,CreatedDate", "2026-01-01 00:00:00.000000"
        assert found == {names[0]: [header, f'"job,é",S1,70+,3,{day}', f'"job,é",S2,70+,3,{day}'],
                         names[1]: [header], names[2]: [header]}
    # Nothing lies beside the files but the mark that all are written.
    for name in ("plain", "named"):
        files = [file for _, _, found in os.walk(f"{scratch}/{name}") for file in found]
        assert len(files) == 4 and "_SUCCESS" in files


def test_requests_of_one_file_are_parsed_by_several_tasks(spark):
    # Made-up requests for the test.
    requests = spark.range(200).coalesce(1).selectExpr(
        "id AS request_id", f"'{E.ESTIMATE_FUNCTION}' AS function_name", "'{}' AS body")
    parsed = E.parsed_requests(requests).persist()
    assert parsed.select(F.spark_partition_id()).distinct().count() > 1
    parsed.unpersist()


def test_band_edges(spark):
    pool = spark.createDataFrame(
        [(1, "A", 59), (2, "A", 60), (3, "A", 69), (4, "A", 70), (5, "A", 150), (6, "A", None), (7, None, 65),
         (8, "a", 65), (9, "A ", 65), (10, "A", 60)],
        "prospect_id bigint, location string, Age_B int",
    )
    got = {(r.store, r.age_Group): r.cnt for r in E.prospects_by_store_band(pool).collect()}
    assert got == {("A", "60-69"): 3, ("A", "70+"): 2, ("a", "60-69"): 1, ("A ", "60-69"): 1}


def test_approx_counts_within_three_percent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    pool = spark.read.parquet(f"{root}/prospect_pool.parquet")
    exact = {(r.store, r.age_Group): r.cnt for r in E.prospects_by_store_band(pool).collect()}
    approx = {(r.store, r.age_Group): r.cnt for r in E.approx_prospects_by_store_band(pool).collect()}
    assert set(approx) <= set(exact)
    for key, n in exact.items():
        if n >= 1000:
            assert key in approx and abs(approx[key] - n) <= 0.03 * n, (key, n, approx.get(key))


def test_which_segments_need_a_store(spark):
    # Made-up requests for the test: one segment without a store each, and a body that repeats a key.
    def body(quantity, start=""):
        return '{%s"orderId": 1, "version": 1, "logKey": "k", "orderQuantity": 1, "segments": [{"quantity": %s}]}' % (
            start, quantity)

    bodies = [body("-3"), body('"-3"'), body("-1.5"), body("-0.5"), body("0"), body("2"), body("-3", '"orderId": 2, ')]
    reqs = spark.createDataFrame([(i, E.ESTIMATE_FUNCTION, b) for i, b in enumerate(bodies)],
                                 "request_id bigint, function_name string, body string")
    found = {r.request_id: r.valid for r in E.validate_estimate_requests(reqs).collect()}
    assert [found[i] for i in range(len(bodies))] == [True, True, True, False, False, False, True]
