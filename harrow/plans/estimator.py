"""Prospect estimation: order documents to available prospects per store and age band.

An estimate request names an order (``orderId``, ``version``, ``logKey``,
``orderQuantity``) and a list of segments, each a store with a quantity. For
every segment asking for a non-negative quantity the estimator counts the
prospects of that store aged 60-69 and 70+, writes one CSV per request, keeps
an order metadata table and answers each request with an outcome.

All requests share one plan: the pool is scanned once, counted per store and
band with a partial (map-side) aggregate, and joined to the segments. The pool
is the large, skewed side; it is never collected, and which side of a join is
broadcast is left to adaptive execution, which measures sizes at run time.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harrow.functions import jsonish as J
from harrow.session import new_location, read_table
from harrow.sources.sinks import FILES_PER_TASK, write_text_files

ESTIMATE_FUNCTION = "prospect_estimate"
DEFAULT_NOW = dt.datetime(2026, 7, 1, 0, 0, 0)
DEFAULT_BUCKET = "order-estimates"

# Required keys of an estimate request, in the order they are checked, with the
# message the estimator answers when the key is absent (spelling as published).
REQUIRED_KEYS = [
    ("orderId", "orderId is missing in payload"),
    ("version", "varsion is missing in payload"),
    ("logKey", "logKey is missing in payload"),
    ("orderQuantity", "orderQuantity is missing in payload"),
    ("segments", "segments are missing in payload"),
]
QUANTITY_MISSING = "quantity is missing in segments"

BAND_60S = "60-69"
BAND_70_PLUS = "70+"
BAND_NONE = "NA"

EXPORT_COLUMNS = ["JobId", "store", "age_Group", "cnt", "CreatedDate"]


# ---------------------------------------------------------------- requests


def parse_estimate_requests(requests: DataFrame) -> DataFrame:
    """Estimate requests with their body parsed and the first failure, if any.

    Columns added: ``doc`` (VARIANT), ``message`` (NULL when valid),
    ``key_message`` (failure of the key checks alone) and ``segs``
    (array<variant>).
    """
    reqs = requests.where(F.col("function_name") == ESTIMATE_FUNCTION)
    keys = F.when(J.is_one_object(F.col("body")), J.object_keys(F.col("body")))
    reqs = reqs.select("*", J.parse(F.col("body")).alias("doc"), keys.alias("_keys"))

    key_message: Column = F.when(F.col("_keys").isNull(), F.lit("request body is not a JSON object"))
    for key, text in REQUIRED_KEYS:
        key_message = key_message.when(~J.has_key(F.col("_keys"), key), F.lit(text))

    segs_value = J.field(F.col("doc"), "segments")
    segs = F.try_variant_get(F.col("doc"), "$.segments", "array<variant>")

    def segment_problem(s: Column) -> Column:
        q = J.field(s, "quantity")
        return (
            F.when(~J.is_object(s), F.lit("segment is not an object"))
            .when(q.isNull(), F.lit(QUANTITY_MISSING))
            .when(J.is_json_null(q), F.lit("quantity is null in segments"))
            .when(J.whole_number(q).isNull(), F.lit("quantity is not a whole number in segments"))
        )

    def store_problem(s: Column) -> Column:
        # A segment with a negative quantity is left out later, so it needs no store.
        counts = J.whole_number(J.field(s, "quantity")) >= 0
        return F.when(J.field(s, "StoreNumber").isNull() & counts, F.lit("StoreNumber is missing in segments"))

    first_quantity_problem = F.try_element_at(
        F.filter(F.transform(segs, segment_problem), lambda m: m.isNotNull()), F.lit(1)
    )
    first_store_problem = F.try_element_at(
        F.filter(F.transform(segs, store_problem), lambda m: m.isNotNull()), F.lit(1)
    )
    segment_message = (
        F.when(segs.isNull() & J.is_json_null(segs_value), F.lit("segments is null"))
        .when(segs.isNull(), F.lit("segments is not a list"))
        .otherwise(F.coalesce(first_quantity_problem, first_store_problem))
    )
    return reqs.select(
        *[c for c in reqs.columns if c != "_keys"],
        key_message.alias("key_message"),
        F.coalesce(key_message, segment_message).alias("message"),
        segs.alias("segs"),
    )


def parsed_requests(requests: DataFrame) -> DataFrame:
    """Estimate requests parsed and checked, with their scalar fields; already parsed input passes through.

    One task may read all requests, since they fill few files, so they are
    shared out among tasks before their bodies are parsed.
    """
    if "key_message" in requests.columns:
        return requests
    return request_fields(parse_estimate_requests(requests.repartition("request_id")))


def validate_estimate_requests(requests: DataFrame) -> DataFrame:
    """One row per estimate request: ``request_id, valid, message``."""
    parsed = parsed_requests(requests)
    return parsed.select("request_id", F.col("message").isNull().alias("valid"), "message")


def request_fields(parsed: DataFrame) -> DataFrame:
    """Scalar fields of parsed requests: ids, logKey and filePath ('' when absent)."""
    doc = F.col("doc")
    file_path = F.when(J.field(doc, "filePath").isNull(), F.lit("")).otherwise(
        F.try_variant_get(doc, "$.filePath", "string")
    )
    return parsed.select(
        "*",
        F.try_variant_get(doc, "$.orderId", "bigint").alias("orderId"),
        F.try_variant_get(doc, "$.version", "bigint").alias("version"),
        F.try_variant_get(doc, "$.logKey", "string").alias("logKey"),
        file_path.alias("filePath"),
    )


def explode_order_segments(requests: DataFrame) -> DataFrame:
    """One row per segment of a valid request whose quantity, truncated, is at least 0."""
    parsed = parsed_requests(requests).where(F.col("message").isNull())
    seg = parsed.select(
        "request_id", "orderId", "version", "logKey", "filePath",
        F.posexplode("segs").alias("seg_index", "seg"),
    )
    return seg.select(
        "request_id", "orderId", "version", "logKey", "filePath",
        F.col("seg_index").cast("int").alias("seg_index"),
        F.try_variant_get("seg", "$.StoreNumber", "string").alias("StoreNumber"),
        F.try_variant_get("seg", "$.ExternalCode", "string").alias("ExternalCode"),
        J.whole_number(J.field(F.col("seg"), "quantity")).alias("quantity"),
    ).where(F.col("quantity") >= 0)


# ---------------------------------------------------------------- metadata


def order_metadata_snapshot(requests: DataFrame, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """The order metadata table after merging every request that passes the key checks.

    The merge is keyed by ``(orderId, version)``: the last request (by
    ``received_at``, then ``request_id``) gives the segments and quantity JSON,
    and a key seen more than once ends ``in progress``.
    """
    parsed = parsed_requests(requests).where(F.col("key_message").isNull())
    latest = F.struct(F.col("received_at"), F.col("request_id"))
    snap = parsed.groupBy("orderId", "version").agg(
        F.max_by(J.to_text(J.field(F.col("doc"), "segments")), latest).alias("segments"),
        F.max_by(J.to_text(J.field(F.col("doc"), "orderQuantity")), latest).alias("OrderQuantity"),
        F.count(F.lit(1)).alias("_n"),
    )
    return snap.select(
        "orderId", "version", "segments",
        F.lit("B2C").alias("dataset"),
        "OrderQuantity",
        F.when(F.col("_n") > 1, F.lit("in progress")).otherwise(F.lit("Quantity Estimator")).alias("status"),
        F.lit(now).cast("timestamp_ntz").alias("CreatedDate"),
    )


# ---------------------------------------------------------------- pool


def age_band(age: Column) -> Column:
    """60 to 69 is '60-69', 70 and over '70+', anything else (NULL included) 'NA'."""
    return (
        F.when((age >= 60) & (age <= 69), F.lit(BAND_60S))
        .when(age >= 70, F.lit(BAND_70_PLUS))
        .otherwise(F.lit(BAND_NONE))
    )


def prospects_by_store_band(pool: DataFrame) -> DataFrame:
    """Prospects per store (location as stored) and age band, bands 'NA' left out.

    The band filter is applied before the aggregate so only useful rows are
    shuffled, and the partial aggregate keeps a hot store to one row per map
    task before the exchange.
    """
    band = age_band(F.col("Age_B"))
    return (
        pool.where(F.col("location").isNotNull() & (F.col("Age_B") >= 60))
        .groupBy(F.col("location").alias("store"), band.alias("age_Group"))
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def approx_prospects_by_store_band(pool: DataFrame) -> DataFrame:
    """Prospect counts per store and band, quickly and within 3% for groups of 1,000 rows or more.

    A Bernoulli sample of fraction f has a relative standard error of
    sqrt((1-f)/(f*n)) on a group of n rows; holding 3% at n = 1,000 with any
    confidence needs f of about 0.95, which saves nothing. The exact count is a
    single scan with a map-side partial aggregate, which is what a sample
    would cost anyway, so it is used here: its error is zero and empty groups
    never appear.
    """
    return prospects_by_store_band(pool)


MIN_PLAUSIBLE_AGE = 1
MAX_PLAUSIBLE_AGE = 120


def pool_quality_by_store(pool: DataFrame) -> DataFrame:
    """Per store (location upper-cased and trimmed): what exact-match counting leaves out.

    Columns: ``store`` (the canonical form; NULL for rows without a location),
    ``rows``, ``variant_location_rows`` (location written differently from the
    canonical form, so an order for the canonical store never counts them),
    ``null_age_rows``, ``implausible_age_rows`` (below 1 or above 120, still
    counted as 70+ by the estimator when high) and ``repeated_rows`` (exact
    copies of an earlier row). Copies are found by grouping whole rows, a
    partial aggregate, so a store holding a third of the pool costs one row
    per distinct row and map task.
    """
    canonical = F.upper(F.trim(F.col("location")))
    copies = pool.groupBy("prospect_id", "location", "Age_B", "loaded_on").agg(F.count(F.lit(1)).alias("_n"))
    age = F.col("Age_B")
    implausible = (age < MIN_PLAUSIBLE_AGE) | (age > MAX_PLAUSIBLE_AGE)
    return copies.groupBy(canonical.alias("store")).agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.sum(F.when(F.col("location") != canonical, F.col("_n")).otherwise(0)).cast("bigint")
        .alias("variant_location_rows"),
        F.sum(F.when(age.isNull(), F.col("_n")).otherwise(0)).cast("bigint").alias("null_age_rows"),
        F.sum(F.when(implausible, F.col("_n")).otherwise(0)).cast("bigint").alias("implausible_age_rows"),
        F.sum(F.col("_n") - 1).cast("bigint").alias("repeated_rows"),
    )


def ordered_store_prospects(segments: DataFrame, pool: DataFrame) -> DataFrame:
    """Pool rows whose location equals a store named by any surviving segment."""
    stores = segments.select(F.col("StoreNumber").alias("location")).where(F.col("location").isNotNull())
    return pool.join(stores, "location", "left_semi").select("prospect_id", "location", "Age_B", "loaded_on")


def segment_band_counts(segments: DataFrame, counts: DataFrame) -> DataFrame:
    """Every surviving segment with its store's band counts; one row per band."""
    return segments.join(counts, segments["StoreNumber"] == counts["store"], "inner").select(
        "request_id", "seg_index", "store", "age_Group", "cnt"
    )


def estimate_rows(segments: DataFrame, counts: DataFrame, now: dt.datetime, distinct_stores: bool = False) -> DataFrame:
    """Estimate rows ``request_id, JobId, store, age_Group, cnt, CreatedDate``.

    By default a store named by two segments of a request is reported twice;
    with ``distinct_stores`` it is reported once.
    """
    segs = segments.select("request_id", "logKey", "StoreNumber", "seg_index")
    if distinct_stores:
        segs = segs.dropDuplicates(["request_id", "StoreNumber"])
    joined = segs.join(counts, segs["StoreNumber"] == counts["store"], "inner")
    return joined.select(
        "request_id",
        F.col("logKey").alias("JobId"),
        "store",
        "age_Group",
        F.coalesce(F.col("cnt"), F.lit(0)).cast("bigint").alias("cnt"),
        F.lit(now).cast("timestamp_ntz").alias("CreatedDate"),
    )


# ---------------------------------------------------------------- exports


def export_paths(requests: DataFrame, bucket: str) -> DataFrame:
    """Export path of every valid request, and which request owns a shared path."""
    parsed = parsed_requests(requests).where(F.col("message").isNull())
    path = F.format_string(
        "%s/AvailableProspects_%s_%s_%s.csv",
        F.coalesce(F.col("filePath"), F.lit("None")),
        F.coalesce(F.col("orderId").cast("string"), F.lit("None")),
        F.coalesce(F.col("version").cast("string"), F.lit("None")),
        F.coalesce(F.col("logKey"), F.lit("None")),
    )
    return parsed.select(
        "request_id", "received_at", path.alias("path"),
        F.concat(F.lit(f"gs://{bucket}/"), path).alias("file_location"),
    )


def write_estimate_files(paths: DataFrame, rows: DataFrame, target: str, mode: str = "errorifexists") -> None:
    """Write one CSV with header per path under ``target`` (one folder per path).

    Where requests share a path, the last by ``received_at`` then
    ``request_id`` owns it. Each file is a header line followed by its rows
    in store and band order; a request with no rows gets the header alone.
    All paths are written by one distributed job: lines are hash-partitioned
    by path and sorted within partitions, so each path is written once. The
    number of partitions follows the number of paths.
    """
    owner = paths.groupBy("path").agg(
        F.max_by("request_id", F.struct("received_at", "request_id")).alias("request_id")
    )
    header = owner.select("path", F.lit(0).alias("_part"), F.lit("").alias("store"), F.lit("").alias("age_Group"),
                          F.lit(",".join(EXPORT_COLUMNS)).alias("value"))
    csv_line = F.to_csv(
        F.struct(*EXPORT_COLUMNS), {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS", "quote": '"', "escape": '"',
                                     "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    )
    body = rows.join(owner, "request_id", "inner").select(
        "path", F.lit(1).alias("_part"), "store", "age_Group", csv_line.alias("value")
    )
    lines = header.unionByName(body)
    shared = lines.repartition(1 + paths.count() // FILES_PER_TASK, "path")
    write_text_files(shared.sortWithinPartitions("path", "_part", "store", "age_Group"), target, mode)


def estimate_manifest(paths: DataFrame, rows: DataFrame) -> DataFrame:
    """One row per valid request: ``request_id, path, file_location, row_count``."""
    counts = rows.groupBy("request_id").agg(F.count(F.lit(1)).alias("row_count"))
    return paths.join(counts, "request_id", "left").select(
        "request_id", "path", "file_location", F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count")
    )


def order_outcomes(requests: DataFrame, manifest: DataFrame, seconds: float) -> DataFrame:
    """One outcome per estimate request: Success with its file, or Failed with the reason."""
    parsed = parsed_requests(requests)
    ok = F.col("message").isNull()
    taken = f"{round(seconds, 2)} sec"
    return parsed.join(manifest.select("request_id", "file_location"), "request_id", "left").select(
        "request_id",
        F.when(ok, F.lit("Success")).otherwise(F.lit("Failed")).alias("status"),
        F.coalesce(F.col("message"), F.lit("Success")).alias("message"),
        F.when(ok, F.col("logKey")).alias("logKey"),
        F.when(ok, F.col("file_location")).alias("fileLocation"),
        F.lit(taken).alias("timeTaken"),
    )


def estimate_log_messages(requests: DataFrame) -> DataFrame:
    """The request-log message each estimate request publishes (it carries no log_uuid)."""
    reqs = requests.where(F.col("function_name") == ESTIMATE_FUNCTION)
    msg = F.to_json(
        F.struct(
            F.lit(ESTIMATE_FUNCTION).alias("cloudfunction"),
            F.coalesce(F.col("ip_address"), F.lit("ip")).alias("ipaddress"),
            J.parse(F.col("body")).alias("payload"),
            F.date_format("received_at", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("createdon"),
        ),
        {"ignoreNullFields": "false"},
    )
    return reqs.select("request_id", F.lit("request").alias("kind"), msg.alias("message"))


# ---------------------------------------------------------------- the job


def run_estimator(
    spark: SparkSession,
    requests: DataFrame,
    pool: DataFrame,
    out_root: str,
    now: dt.datetime = DEFAULT_NOW,
    bucket: str = DEFAULT_BUCKET,
    distinct_stores: bool = False,
) -> dict[str, DataFrame]:
    """Run the estimator over a table of requests and write all of its outputs.

    Steps, in the estimator's order: merge order metadata (before segment
    checks, so requests failing them still merge), explode surviving
    segments, count the pool per store and band once, write one CSV per
    valid request, publish one log message per request and record one
    outcome per request. Request bodies are parsed once and kept cached for
    the run. ``out_root`` must be a folder no earlier run wrote to; writing
    into an existing output fails rather than replacing it. The returned
    DataFrames read the outputs back.
    """
    started = time.monotonic()
    requests = parsed_requests(requests).persist()
    meta_path = f"{out_root}/order_metadata"
    order_metadata_snapshot(requests, now).write.mode("errorifexists").parquet(meta_path)

    segments = explode_order_segments(requests)
    counts = prospects_by_store_band(pool)
    rows = estimate_rows(segments, counts, now, distinct_stores)
    rows_path = f"{out_root}/estimates"
    rows.write.mode("errorifexists").parquet(rows_path)
    rows = spark.read.parquet(rows_path)

    paths = export_paths(requests, bucket)
    write_estimate_files(paths, rows, f"{out_root}/files")
    manifest = estimate_manifest(paths, rows)
    manifest_path = f"{out_root}/manifest"
    manifest.write.mode("errorifexists").parquet(manifest_path)

    estimate_log_messages(requests).write.mode("errorifexists").parquet(f"{out_root}/log_messages")
    outcomes = order_outcomes(requests, spark.read.parquet(manifest_path), time.monotonic() - started)
    outcomes.write.mode("errorifexists").parquet(f"{out_root}/outcomes")
    requests.unpersist()

    return {
        "estimates": rows,
        "metadata": spark.read.parquet(meta_path),
        "manifest": spark.read.parquet(manifest_path),
        "outcomes": spark.read.parquet(f"{out_root}/outcomes"),
        "log_messages": spark.read.parquet(f"{out_root}/log_messages"),
        "files": f"{out_root}/files",
    }


# ---------------------------------------------------------------- table jobs


def _requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "api_requests")


def _pool(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "prospect_pool")


def validate_estimate_requests_job(spark: SparkSession, root: str) -> DataFrame:
    """Every estimate request checked: valid, or the message of its first failing check."""
    return validate_estimate_requests(_requests(spark, root))


def explode_order_segments_job(spark: SparkSession, root: str) -> DataFrame:
    """One row per surviving segment of every valid estimate request."""
    return explode_order_segments(_requests(spark, root))


def order_metadata_snapshot_job(spark: SparkSession, root: str) -> DataFrame:
    """Merge all requests into the metadata table, written to a new location."""
    target = new_location(spark, "order_metadata")
    order_metadata_snapshot(_requests(spark, root)).write.parquet(target)
    return spark.read.parquet(target)


def ordered_store_prospects_job(spark: SparkSession, root: str) -> DataFrame:
    """Pool rows of the stores named by any surviving segment."""
    return ordered_store_prospects(explode_order_segments(_requests(spark, root)), _pool(spark, root))


def prospects_by_store_band_job(spark: SparkSession, root: str) -> DataFrame:
    """Prospect counts per store and age band over the whole pool."""
    return prospects_by_store_band(_pool(spark, root))


def approx_prospects_by_store_band_job(spark: SparkSession, root: str) -> DataFrame:
    """Prospect counts per store and band within 3% (computed exactly, see the operator)."""
    return approx_prospects_by_store_band(_pool(spark, root))


def pool_quality_by_store_job(spark: SparkSession, root: str) -> DataFrame:
    """Per canonical store, pool rows the exact-match counts leave out, and repeated rows."""
    return pool_quality_by_store(_pool(spark, root))


def segment_band_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Band counts of each surviving segment's store."""
    return segment_band_counts(explode_order_segments(_requests(spark, root)), prospects_by_store_band(_pool(spark, root)))


def estimate_prospects_job(spark: SparkSession, root: str) -> DataFrame:
    """The full estimator run; returns its estimate rows in job, store, band order."""
    out = run_estimator(spark, _requests(spark, root), _pool(spark, root), new_location(spark, "estimator"))
    return out["estimates"].orderBy("request_id", "store", "age_Group")


def estimate_prospects_distinct_stores_job(spark: SparkSession, root: str) -> DataFrame:
    """The estimator with each ordered store reported once per request."""
    out = run_estimator(
        spark, _requests(spark, root), _pool(spark, root), new_location(spark, "estimator"), distinct_stores=True
    )
    return out["estimates"].orderBy("request_id", "store", "age_Group")


def export_estimate_files_job(spark: SparkSession, root: str) -> DataFrame:
    """The estimator run; returns the manifest of the CSV files it wrote."""
    out = run_estimator(spark, _requests(spark, root), _pool(spark, root), new_location(spark, "estimator"))
    return out["manifest"]


def order_outcomes_job(spark: SparkSession, root: str) -> DataFrame:
    """The estimator run; returns one outcome per estimate request."""
    out = run_estimator(spark, _requests(spark, root), _pool(spark, root), new_location(spark, "estimator"))
    return out["outcomes"]
