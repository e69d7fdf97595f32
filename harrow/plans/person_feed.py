"""The daily person load: export files to the person master.

Stages, as one narrow plan up to the master upsert:

1. scan the export lines, binding fields to columns by header name;
2. stage them: rename to the staging names and add the control columns;
3. validate every staged row against the typed table (lengths and dates),
   collecting every reason on the row;
4. route passing rows to the typed table and failing rows, unconverted, to
   quarantine;
5. clean the typed rows into the master's insert form;
6. update changed master persons and insert distinct new ones with
   consecutive identifiers; nothing is deleted.

A load is for one export date. Passing ``export_date=None`` stages every
person file with its own export date (and load date), which computes all
daily loads side by side against the same starting master: the export date
then travels with every row and joins and aggregates carry it as a key.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from harrow.functions.dates import SENTINEL_DATE, date_or_sentinel
from harrow.functions.text import assemble_phone, blank_if_null, display_name, grade_code, loose_key, trimmed_or_blank
from harrow.operators import merge
from harrow.operators.keys import assign_surrogate_keys, number_rows
from harrow.operators.validate import cast_failures, overlong_values, string_field, validate_against_schema
from harrow.plans import run_log
from harrow.session import new_location, read_table
from harrow.sources.feed import PERSON_COLUMNS, file_summaries, person_files, scan_feed_with_drift
from harrow.sources.published import publish, published, read_published
from harrow.sources.sinks import write_replacing

# Feed header names renamed on staging; the other header names are kept.
STAGING_RENAMES = {
    "Customer ID": "CustomerID",
    "First": "FirstName",
    "Last": "LastName",
    "Date of Birth": "DateofBirth",
    "Address1": "Street1",
    "Address2": "Street2",
    "E-mail address": "Email",
    "Original Referral Source": "RefSource",
    "Sub Referral Source": "SubRefSource",
    "Service Call": "CallStatus",
    "HIPAA Waiver Signed": "HIPAAWaiverSigned",
}

# Length limits of the typed table's string columns (characters).
TYPED_LIMITS = {
    "CustomerID": 63, "Store": 511, "LastName": 255, "FirstName": 255, "Gender": 63, "DateofBirth": 200,
    "Street1": 511, "Street2": 511, "City": 127, "State": 63, "Zip": 63, "Phone1": 127, "Phone2": 127,
    "Email": 127, "LeftLoss": 63, "RightLoss": 63, "MailStatus": 63, "CallStatus": 63, "MaritalStatus": 63,
    "HIPAAWaiverSigned": 255, "RefSource": 511, "SubRefSource": 511, "FranchiseOwner": 511,
}

# The typed table, in table order; its schema doubles as the validation rules.
TYPED_SCHEMA = T.StructType(
    [string_field(n, TYPED_LIMITS[n]) for n in [
        "CustomerID", "Store", "LastName", "FirstName", "Gender", "DateofBirth", "Street1", "Street2", "City",
        "State", "Zip", "Phone1", "Phone2", "Email", "LeftLoss", "RightLoss", "MailStatus", "CallStatus",
        "MaritalStatus", "HIPAAWaiverSigned", "RefSource", "SubRefSource",
    ]]
    + [T.StructField("LastHearingAidPurchase", T.DateType()), T.StructField("LastHearingTest", T.DateType()),
       T.StructField("LastModified", T.DateType()), T.StructField("SycleExportDate", T.DateType(), False),
       string_field("FranchiseOwner", 511)]
)

# Output column orders of the typed and quarantine tables.
TYPED_COLUMNS = [
    "CustomerID", "FirstName", "LastName", "Store", "DateofBirth", "Street1", "Street2", "City", "State", "Zip",
    "Phone1", "Phone2", "Email", "RefSource", "SubRefSource", "CallStatus", "HIPAAWaiverSigned",
    "LastHearingAidPurchase", "LastHearingTest", "LastModified", "SycleExportDate", "FranchiseOwner",
]
NEVER_LOADED = ["Gender", "LeftLoss", "RightLoss", "MailStatus", "MaritalStatus"]
CUT_COLUMNS = [
    "CustomerID", "FirstName", "LastName", "Store", "DateofBirth", "Street1", "Street2", "City", "State", "Zip",
    "Email", "RefSource", "SubRefSource", "CallStatus", "HIPAAWaiverSigned", "FranchiseOwner",
]

# Columns of the person master, in table order.
MASTER_COLUMNS = [
    "P_ID", "CustomerID", "CustomerIDName", "Store", "LastName", "FirstName", "Gender", "DateofBirth", "Street1",
    "Street2", "City", "State", "Zip", "Phone1", "Phone2", "Email", "LeftLoss", "RightLoss", "MailStatus",
    "CallStatus", "MaritalStatus", "HIPAAWaiverSigned", "RefSource", "SubRefSource", "LastHearingAidPurchase",
    "LastHearingTest", "LastModified", "SycleExportDate", "FranchiseOwner",
]
CLEAN_COLUMNS = MASTER_COLUMNS[1:]
BUSINESS_KEY = ["CustomerID", "LastName", "FirstName"]
TRACKED = [
    "DateofBirth", "Street1", "Street2", "City", "State", "Zip", "Phone1", "Phone2", "Gender", "Email",
    "RefSource", "SubRefSource", "Store",
]
TRIMMED = ["CustomerID", "Store", "LastName", "FirstName", "Street1", "Street2", "City", "State", "Zip", "Phone1",
           "Phone2", "Email"]
UNTRIMMED = ["Gender", "MailStatus", "CallStatus", "MaritalStatus", "HIPAAWaiverSigned", "RefSource",
             "SubRefSource", "FranchiseOwner"]

# Feed columns checked for dates under a strict schema.
STRICT_DATE_COLUMNS = {"Date of Birth": T.DateType(), "Purchase Date": T.DateType()}

ROW_KEYS = ["file_name", "line_no"]
PIPELINE_NAME = "person_feed_daily"
FEED_LINES = "file_name string, line_no int, line string"
# The tables that a load replaces.
LOAD_TABLES = ["master", "typed", "quarantine"]


# ---------------------------------------------------------------- staging


def stage_person_feed(lines: DataFrame, export_date: dt.date | None = None,
                      load_date: dt.date | None = None) -> DataFrame:
    """Staged rows: the feed's columns under staging names plus six control columns.

    With ``export_date`` only that date's person files are staged; without it
    every person file is staged with its own export date. ``load_date``
    defaults to the export date. ``SycleExportDate`` is the export date text.
    """
    scan = scan_feed_with_drift(lines)
    if export_date is not None:
        scan = scan.where(F.col("export_date") == F.lit(export_date))
        day = F.lit(export_date)
    else:
        day = F.col("export_date")
    loaded = F.lit(load_date) if load_date is not None else day
    renamed = [F.col(f"`{c}`").alias(STAGING_RENAMES.get(c, c)) for c in PERSON_COLUMNS]
    return scan.select(
        "file_name", "line_no", "export_date",
        *renamed,
        F.lit(None).cast("string").alias("LastHearingAidPurchase"),
        F.lit(None).cast("string").alias("LastHearingTest"),
        F.lit(1).alias("GoodToImport"),
        F.lit("").alias("ErrorDescription"),
        loaded.cast("date").alias("LastModified"),
        F.date_format(day, "yyyy-MM-dd").alias("SycleExportDate"),
    )


def validate_person_feed(staged: DataFrame) -> DataFrame:
    """Staged rows with ``GoodToImport`` and ``ErrorDescription`` set by the typed table's checks."""
    return validate_against_schema(staged, TYPED_SCHEMA)


def typed_person_rows(validated: DataFrame) -> DataFrame:
    """Passing rows in the typed table's shape: strings cut to limits, phones built, dates typed."""
    ok = validated.where(F.col("GoodToImport") == 1)
    cols: list[Column] = []
    for c in TYPED_COLUMNS:
        if c in CUT_COLUMNS:
            cols.append(F.left(F.col(c), F.lit(TYPED_LIMITS[c])).alias(c))
        elif c == "Phone1":
            cols.append(assemble_phone(F.col("Area Code"), F.col("Phone")).alias(c))
        elif c == "Phone2":
            cols.append(assemble_phone(F.col("Cell Area Code"), F.col("Cell Phone")).alias(c))
        elif c in ("LastHearingAidPurchase", "LastHearingTest"):
            cols.append(F.lit(None).cast("date").alias(c))
        elif c == "LastModified":
            cols.append(F.col(c))
        elif c == "SycleExportDate":
            cols.append(F.col("export_date").alias(c))
    cols += [F.lit(None).cast("string").alias(c) for c in NEVER_LOADED]
    return ok.select(*ROW_KEYS, *cols)


def quarantine_person_rows(validated: DataFrame) -> DataFrame:
    """Failing rows, unconverted, with their flag and every reason."""
    bad = validated.where(F.col("GoodToImport") == 0)
    cols: list[Column] = []
    for c in TYPED_COLUMNS:
        if c == "Phone1":
            cols.append(assemble_phone(F.col("Area Code"), F.col("Phone")).alias(c))
        elif c == "Phone2":
            cols.append(assemble_phone(F.col("Cell Area Code"), F.col("Cell Phone")).alias(c))
        else:
            cols.append(F.col(c))
    return bad.select(*ROW_KEYS, *cols, F.col("GoodToImport").cast("int"), "ErrorDescription")


def find_cast_failures(lines: DataFrame) -> DataFrame:
    """Every birth or purchase date in the feed that is not a date under the feed's rule."""
    scan = scan_feed_with_drift(lines)
    return cast_failures(scan, STRICT_DATE_COLUMNS, ROW_KEYS)


def find_overlong_values(lines: DataFrame) -> DataFrame:
    """Every staged value longer than the typed table allows for its column."""
    staged = stage_person_feed(lines)
    limits = {c: TYPED_LIMITS[c] for c in CUT_COLUMNS}
    ordered = {c: limits[c] for c in [
        "CustomerID", "Store", "LastName", "FirstName", "DateofBirth", "Street1", "Street2", "City", "State",
        "Zip", "Email", "CallStatus", "HIPAAWaiverSigned", "RefSource", "SubRefSource", "FranchiseOwner",
    ]}
    return overlong_values(staged, ordered, ROW_KEYS)


def feed_quality_report(lines: DataFrame) -> DataFrame:
    """Per person file: rows, passing and failing rows, distinct customers, repeated lines."""
    summary = file_summaries(lines)
    validated = validate_person_feed(stage_person_feed(lines))
    per_file = validated.groupBy("file_name").agg(
        F.count_if(F.col("GoodToImport") == 1).alias("_passed"),
        F.count_if(F.col("GoodToImport") == 0).alias("_failed"),
        F.count_distinct(
            F.when(F.trim(F.col("CustomerID")) != "", F.lower(F.trim(F.col("CustomerID"))))
        ).alias("_customers"),
    )
    return summary.join(per_file, "file_name", "left").select(
        "file_name", "export_date", "total_rows",
        F.coalesce("_passed", F.lit(0)).cast("bigint").alias("passed_rows"),
        F.coalesce("_failed", F.lit(0)).cast("bigint").alias("failed_rows"),
        F.coalesce("_customers", F.lit(0)).cast("bigint").alias("distinct_customers"),
        "repeated_lines",
    )


# ---------------------------------------------------------------- cleaning and upsert


def clean_person_rows(typed: DataFrame) -> DataFrame:
    """Typed rows in the master's insert form (28 columns plus row keys and export date)."""
    out: dict[str, Column] = {}
    for c in TRIMMED:
        out[c] = trimmed_or_blank(F.col(c))
    for c in UNTRIMMED:
        out[c] = blank_if_null(F.col(c))
    out["CustomerIDName"] = display_name(F.col("CustomerID"), F.col("LastName"), F.col("FirstName"))
    out["DateofBirth"] = date_or_sentinel(F.col("DateofBirth"))
    out["LeftLoss"] = grade_code(F.col("LeftLoss"))
    out["RightLoss"] = grade_code(F.col("RightLoss"))
    for c in ("LastHearingAidPurchase", "LastHearingTest"):
        out[c] = F.coalesce(F.col(c), F.lit(SENTINEL_DATE).cast("date"))
    out["LastModified"] = F.col("LastModified")
    out["SycleExportDate"] = F.col("SycleExportDate")
    return typed.select(*ROW_KEYS, *[out[c].alias(c) for c in CLEAN_COLUMNS])


def detect_changed_persons(master: DataFrame, clean: DataFrame, null_safe: bool = False) -> DataFrame:
    """Changed (master row, load row) pairs: ``P_ID, file_name, line_no, changed_columns`` and load values."""
    return merge.detect_changed_rows(
        master, clean, BUSINESS_KEY, TRACKED,
        target_cols=["P_ID"], source_cols=ROW_KEYS + ["SycleExportDate"] + TRACKED,
        loose=True, null_safe=null_safe,
    ).withColumnsRenamed({"s_file_name": "file_name", "s_line_no": "line_no"})


def update_master_persons(master: DataFrame, changed: DataFrame) -> DataFrame:
    """Every master row, with tracked columns overwritten where a pair changed."""
    return merge.update_changed_rows(master.select(*MASTER_COLUMNS), changed, "P_ID", TRACKED)


def find_new_persons(master: DataFrame, clean: DataFrame) -> DataFrame:
    """Load rows whose business key matches no master person."""
    return merge.find_new_rows(master, clean, BUSINESS_KEY, loose=True)


def dedupe_new_persons(new_rows: DataFrame) -> DataFrame:
    """Distinct new persons over the 28 cleaned columns, ignoring case and trailing spaces."""
    return merge.distinct_rows(new_rows, CLEAN_COLUMNS, loose=True)


def next_person_id(master: DataFrame) -> int:
    """The first identifier a new person can take: one above the master's largest."""
    top = master.agg(F.max("P_ID")).first()[0]
    return int(top or 0) + 1


def assign_person_ids(distinct_new: DataFrame, start: int) -> DataFrame:
    """Distinct new persons numbered from ``start``, in master column order."""
    return assign_surrogate_keys(distinct_new, "P_ID", start=start).select(*MASTER_COLUMNS)


def load_frames(lines: DataFrame, master: DataFrame, export_date: dt.date, load_date: dt.date | None = None,
                null_safe: bool = False) -> dict[str, DataFrame]:
    """All intermediate results of one load, lazily (nothing is written)."""
    validated = validate_person_feed(stage_person_feed(lines, export_date, load_date or export_date))
    typed = typed_person_rows(validated)
    clean = clean_person_rows(typed)
    changed = detect_changed_persons(master, clean, null_safe)
    new_rows = find_new_persons(master, clean)
    return {
        "validated": validated,
        "typed": typed,
        "quarantine": quarantine_person_rows(validated),
        "clean": clean,
        "changed": changed,
        "updated": update_master_persons(master, changed),
        "new": new_rows,
        "distinct_new": dedupe_new_persons(new_rows),
    }


def upsert_person_master(lines: DataFrame, master: DataFrame, export_date: dt.date,
                         load_date: dt.date | None = None) -> DataFrame:
    """The master after one load: updated rows plus distinct new rows with new IDs."""
    frames = load_frames(lines, master, export_date, load_date)
    return upsert_clean_rows(master, frames["clean"])[0]


def upsert_clean_rows(master: DataFrame, clean: DataFrame, start: int | None = None) -> tuple[DataFrame, int]:
    """Apply one load's cleaned rows to the master: update changed persons, insert distinct new ones.

    New persons are numbered from ``start`` (default: one above the master's
    largest identifier). Returns the new master and the next free identifier.
    """
    master = master.select(*MASTER_COLUMNS)
    first = next_person_id(master) if start is None else start
    updated = update_master_persons(master, detect_changed_persons(master, clean))
    inserted, n = number_rows(dedupe_new_persons(find_new_persons(master, clean)), "P_ID", start=first)
    return updated.unionByName(inserted.select(*MASTER_COLUMNS)), first + n


# ---------------------------------------------------------------- counts


def count_run_rows(lines: DataFrame, master: DataFrame) -> DataFrame:
    """Per export date, as if that date alone were loaded: staged, passed, failed, inserted, updated.

    All dates are computed in one plan: every staged row carries its export
    date, and the change and new-person steps group by it.
    """
    validated = validate_person_feed(stage_person_feed(lines))
    totals = validated.groupBy("export_date").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("GoodToImport") == 1).alias("passed_rows"),
        F.count_if(F.col("GoodToImport") == 0).alias("failed_rows"),
    )
    clean = clean_person_rows(typed_person_rows(validated))
    changed = detect_changed_persons(master, clean)
    updated = changed.groupBy(F.col("s_SycleExportDate").alias("export_date")).agg(
        F.count_distinct("P_ID").alias("updated_rows")
    )
    new_rows = find_new_persons(master, clean)
    # SycleExportDate is one of the cleaned columns, so distinct rows never mix dates.
    inserted = dedupe_new_persons(new_rows).groupBy(F.col("SycleExportDate").alias("export_date")).agg(
        F.count(F.lit(1)).alias("inserted_rows")
    )
    return totals.join(inserted, "export_date", "left").join(updated, "export_date", "left").select(
        "export_date",
        F.col("total_rows").cast("bigint"), F.col("passed_rows").cast("bigint"), F.col("failed_rows").cast("bigint"),
        F.coalesce("inserted_rows", F.lit(0)).cast("bigint").alias("inserted_rows"),
        F.coalesce("updated_rows", F.lit(0)).cast("bigint").alias("updated_rows"),
    )


def duplicate_master_keys(master: DataFrame) -> DataFrame:
    """Business keys (trimmed, lower-cased, NULL as '') held by more than one master row."""
    norm = [F.lower(F.coalesce(F.trim(F.col(c)), F.lit(""))) for c in BUSINESS_KEY]
    return (
        master.groupBy(norm[0].alias("customer_id"), norm[1].alias("last_name"), norm[2].alias("first_name"))
        .agg(F.count(F.lit(1)).alias("row_count"), F.sort_array(F.collect_list("P_ID")).alias("p_ids"))
        .where(F.col("row_count") > 1)
    )


# ---------------------------------------------------------------- the load job


class LoadFailed(RuntimeError):
    pass


def export_dates(lines: DataFrame) -> list[dt.date]:
    """Distinct export dates of the person files, ascending (one value per day)."""
    dates = person_files(lines).select("export_date").distinct().orderBy("export_date").collect()
    return [r[0] for r in dates]


def load_person_feed(
    spark: SparkSession,
    lines: DataFrame,
    master: DataFrame,
    export_date: dt.date,
    out_root: str,
    run_id: str,
    load_date: dt.date | None = None,
    now: dt.datetime | None = None,
    fail_after: str | None = None,
    publish_tables: Callable[[dict[str, str]], object] | None = None,
    fold_log: bool = True,
) -> dict[str, object]:
    """Run one daily load and write its outputs under ``out_root``.

    ``lines`` are feed lines, or the date's rows as ``validate_person_feed``
    returns them, which then need no second validation.

    The run log gets a ``start`` event first; the typed table, quarantine
    table and new master are written to fresh folders of this run; the row
    counts are taken as rows are written; ``publish_tables``, if given, gets
    the new folders; and only then the run gets ``complete``. Any failure
    records ``fail`` with its message and leaves the previous tables untouched,
    since nothing is written in place. ``fail_after`` names a step after which
    to stop with an error, which exercises the restart path. Without
    ``fold_log`` the result has no ``run_log``; the events are written all the
    same.
    """
    events = run_log.EventWriter(spark, f"{out_root}/run_events", run_id, PIPELINE_NAME, now)
    run_dir = f"{out_root}/runs/{run_id}-{uuid.uuid4().hex[:8]}"
    places = {name: f"{run_dir}/{name}" for name in LOAD_TABLES}
    events.start()
    try:
        validated = lines
        if "GoodToImport" not in lines.columns:
            validate_person_feed(stage_person_feed(lines, export_date, load_date or export_date)).write.parquet(
                f"{run_dir}/validated")
            validated = spark.read.parquet(f"{run_dir}/validated")
        total, passed = validated.agg(F.count("*"), F.count_if(F.col("GoodToImport") == 1)).first()
        _stop_if(fail_after, "validate")
        typed, quarantine = typed_person_rows(validated), quarantine_person_rows(validated)
        write_replacing(typed, places["typed"], typed.schema)
        _stop_if(fail_after, "typed")
        write_replacing(quarantine, places["quarantine"], quarantine.schema)
        _stop_if(fail_after, "quarantine")

        clean = clean_person_rows(spark.read.schema(typed.schema).parquet(places["typed"]))
        # Pairs that changed are few and needed twice, so the master is compared once.
        pairs = detect_changed_persons(master, clean)
        pairs.write.parquet(f"{run_dir}/changed")
        changed = spark.read.schema(pairs.schema).parquet(f"{run_dir}/changed")
        inserted, n_inserted = number_rows(dedupe_new_persons(find_new_persons(master, clean)), "P_ID",
                                           start=next_person_id(master))
        update_master_persons(master, changed).unionByName(inserted.select(*MASTER_COLUMNS)).write.parquet(places["master"])
        _stop_if(fail_after, "master")

        events.counts(total, passed, total - passed, n_inserted, changed.select("P_ID").distinct().count())
        if publish_tables is not None:
            publish_tables(places)
        events.complete()
    except LoadFailed as exc:
        events.fail(str(exc))
        raise
    except Exception as exc:
        events.fail(f"{type(exc).__name__}: {exc}")
        raise
    log = {"run_log": run_log.run_log_state(spark.read.parquet(f"{out_root}/run_events"))} if fold_log else {}
    return {
        **{name: spark.read.parquet(place) for name, place in places.items()},
        **log,
        "counts": spark.read.parquet(f"{out_root}/run_events_counts"),
        "master_path": places["master"],
    }


def start_published_loads(master: DataFrame, place: str) -> None:
    """Publishes ``master`` as the current one at ``place``, beside empty typed and quarantine tables."""
    spark = master.sparkSession
    start = f"{place}/start-{uuid.uuid4().hex[:8]}"
    validated = validate_person_feed(stage_person_feed(spark.createDataFrame([], FEED_LINES)))
    first = {"master": master.select(*MASTER_COLUMNS), "typed": typed_person_rows(validated),
             "quarantine": quarantine_person_rows(validated)}
    for name, rows in first.items():
        rows.write.parquet(f"{start}/{name}")
    publish(spark, place, {name: f"{start}/{name}" for name in LOAD_TABLES})


def load_published_persons(lines: DataFrame, place: str, export_date: dt.date, run_id: str,
                           load_date: dt.date | None = None, fail_after: str | None = None,
                           fold_log: bool = True) -> dict[str, object]:
    """One daily load on the master published at ``place``; its three tables replace the published ones in one step.

    A load that fails, at any step, leaves all three as they were and can be
    run again.
    """
    spark = lines.sparkSession

    def replace(places: dict[str, str]) -> None:
        _stop_if(fail_after, "counts")
        publish(spark, place, places)

    return load_person_feed(spark, lines, read_published(spark, place, "master"), export_date, place, run_id, load_date,
                            fail_after=fail_after, publish_tables=replace, fold_log=fold_log)


def publish_daily_person_loads(lines: DataFrame, master: DataFrame, place: str) -> DataFrame:
    """The loads of all export dates in turn; ``export_date, table_name, row_count`` of what each one published.

    No row's validation depends on another day, so all days are validated in
    one pass, and each load reads the rows of its own day. The run log of all
    loads is written to ``run_log`` under ``place``.
    """
    spark = lines.sparkSession
    start_published_loads(master, place)
    validated = validate_person_feed(stage_person_feed(lines))
    validated.write.partitionBy("export_date").parquet(f"{place}/validated")
    feed = spark.read.schema(validated.schema).parquet(f"{place}/validated")
    counts = []
    for day in export_dates(lines):
        own = feed.where(F.col("export_date") == F.lit(day))
        load_published_persons(own, place, day, f"person-load-{day.isoformat()}", fold_log=False)
        _, tables = published(spark, place)
        counts += [(day, name, spark.read.parquet(tables[name]).count()) for name in LOAD_TABLES]
    if counts:
        run_log.run_log_state(spark.read.parquet(f"{place}/run_events")).write.parquet(f"{place}/run_log")
    return spark.createDataFrame(counts, "export_date date, table_name string, row_count bigint")


def _stop_if(fail_after: str | None, step: str) -> None:
    if fail_after == step:
        raise LoadFailed(f"load stopped after step {step}")


def values_per_load(clean: DataFrame) -> DataFrame:
    """The distinct tracked ``values`` of each loose business key and ``day``."""
    return clean.select(*_person_key(), F.col("SycleExportDate").alias("day"), F.struct(*TRACKED).alias("values")).distinct()


def loads_per_person(values: DataFrame, listed: int) -> DataFrame:
    """Per loose business key, its ``loads``: the ``listed`` greatest values of each day, in ascending order.

    Where a day has more, the next one follows with ``more`` set. Spark cuts
    each day down before the shuffle, so a key with very many values is no
    larger here than any other.
    """
    greatest = Window.partitionBy(*KEY_NAMES, "day").orderBy(F.desc("values"))
    ranked = values.withColumn("place", F.row_number().over(greatest)).where(F.col("place") <= listed + 1)
    load = F.struct("day", "values", (F.col("place") > listed).alias("more"))
    return ranked.groupBy(*KEY_NAMES).agg(F.array_sort(F.collect_list(load)).alias("loads"))


KEY_NAMES = [f"_k_{c}" for c in BUSINESS_KEY]


def _person_key() -> list[Column]:
    return [loose_key(F.col(c)).alias(name) for c, name in zip(BUSINESS_KEY, KEY_NAMES, strict=True)]


def tracked_differences(old: Column, new: Column) -> list[Column]:
    """For each tracked column, whether two structs of tracked values differ as in a load's change check."""
    return [F.coalesce(old[c] != new[c] if c == "DateofBirth" else loose_key(old[c]) != loose_key(new[c]), F.lit(False))
            for c in TRACKED]


def replayed_versions(first_day: Column, loads: Column) -> Column:
    """The tracked values of a row after each load that changed it, from its own values on.

    ``loads`` come from ``loads_per_person``; those up to ``first_day`` (NULL:
    none) and those that only mark that a day has more are skipped. A load's row wins if it is the greatest of those that
    differ from the values before that load.
    """
    version = "array<struct<day:date,values:struct<" + ",".join(
        f"{c}:{'date' if c == 'DateofBirth' else 'string'}" for c in TRACKED) + ">>>"
    start = F.array(F.struct(first_day.alias("day"), F.struct(*TRACKED).alias("values"))).cast(version)

    def step(versions: Column, load: Column) -> Column:
        same_day = F.coalesce(F.element_at(versions, -1)["day"] == load["day"], F.lit(False))
        kept = F.when(same_day, F.slice(versions, 1, F.size(versions) - 1)).otherwise(versions)
        differs = F.array_contains(F.array(*tracked_differences(F.element_at(kept, -1)["values"], load["values"])), True)
        return F.when(differs, F.concat(kept, F.array(load))).otherwise(versions)

    later = F.transform(F.filter(loads, lambda load: _is_later(load, first_day) & ~load["more"]),
                        lambda load: F.struct(load["day"].alias("day"), load["values"].alias("values")))
    return F.when(loads.isNull(), start).otherwise(F.aggregate(later.cast(version), start, step))


def _is_later(load: Column, first_day: Column) -> Column:
    return first_day.isNull() | (load["day"] > first_day)


def _undecided_day(first_day: Column, loads: Column, versions: Column) -> Column:
    """The first day on which no listed value differs from the row's, though the day has more values."""
    def undecided(load: Column) -> Column:
        changed = F.exists(versions, lambda version: F.coalesce(version["day"] == load["day"], F.lit(False)))
        return load["more"] & _is_later(load, first_day) & ~changed

    return F.get(F.filter(loads, undecided), F.lit(0))["day"]


def _decide(rows: DataFrame, values: DataFrame) -> DataFrame:
    """``rows`` whose loads of their undecided day are replaced by the one value that the row takes, if any."""
    before = F.filter("versions", lambda version: version["day"].isNull() | (version["day"] < F.col("undecided")))
    asked = rows.select("row", *KEY_NAMES, F.col("undecided").alias("day"), F.element_at(before, -1)["values"].alias("before"))
    differs = F.array_contains(F.array(*tracked_differences(F.col("before"), F.col("values"))), True)
    taken = asked.join(values, [*KEY_NAMES, "day"]).where(differs).groupBy("row").agg(F.max("values").alias("taken"))
    answer = F.struct(F.col("undecided").alias("day"), F.col("taken").alias("values"), F.lit(False).alias("more"))
    others = F.filter("loads", lambda load: load["day"] != F.col("undecided"))
    return rows.join(taken, "row", "left").withColumn(
        "loads", F.when(F.col("taken").isNull(), others).otherwise(F.array_sort(F.concat(others, F.array(answer))))
    ).drop("taken", "versions", "undecided")


def replay_loads(master: DataFrame, clean: DataFrame, place: str, listed: int = 4,
                 columns: list[str] = MASTER_COLUMNS) -> DataFrame:
    """Master rows and persons inserted by any load, with ``first_day`` (NULL for the former) and ``versions``.

    A person's rows depend on loads of the same key alone, so all days are
    folded side by side: the master is read once, whatever the number of days.
    ``P_ID`` is NULL for inserted rows. A row takes the greatest value of a day
    that differs from its own, which is nearly always among the ``listed``
    greatest. Rows for which none of these differs, as NULLs never do, are
    compared with all values of that day and folded again. Tables are written
    under ``place``. ``columns`` are those of the master to carry along, the
    tracked ones at least.
    """
    values = values_per_load(clean)
    loads = loads_per_person(values, listed)
    known = master.select(*columns, *_person_key())
    old = known.join(loads, KEY_NAMES, "left").withColumn("first_day", F.lit(None).cast("date"))
    unknown = loads.withColumn("first_day", F.col("loads")[0]["day"]).join(known.select(*KEY_NAMES), KEY_NAMES, "left_anti")
    rows = clean.select(*CLEAN_COLUMNS, *_person_key()).join(unknown.select(*KEY_NAMES, "first_day"), KEY_NAMES).where(
        F.col("SycleExportDate") == F.col("first_day"))
    inserted = dedupe_new_persons(rows).withColumn("P_ID", F.lit(None).cast("bigint")).select(
        *columns, *_person_key()).join(unknown, KEY_NAMES)
    pending = old.unionByName(inserted).withColumn("row", F.monotonically_increasing_id())
    decided = []
    while True:
        path = f"{place}/fold_{len(decided)}"
        folded = pending.withColumn("versions", replayed_versions(F.col("first_day"), F.col("loads"))).withColumn(
            "undecided", _undecided_day(F.col("first_day"), F.col("loads"), F.col("versions")))
        folded.withColumn("loads", F.when(F.col("undecided").isNotNull(), F.col("loads"))).write.parquet(path)
        folded = master.sparkSession.read.parquet(path)
        decided.append(folded.where("undecided is null").select(*columns, "first_day", "versions"))
        rest = folded.where("undecided is not null")
        if rest.isEmpty():
            return reduce(DataFrame.unionByName, decided)
        pending = _decide(rest, values)


def _all_clean_rows(lines: DataFrame, out_root: str) -> DataFrame:
    """The cleaned rows of every export date, written once and read back."""
    path = f"{out_root}/clean"
    clean_person_rows(typed_person_rows(validate_person_feed(stage_person_feed(lines)))).write.mode(
        "errorifexists").parquet(path)
    return lines.sparkSession.read.parquet(path)


def backfill_person_master(spark: SparkSession, lines: DataFrame, master: DataFrame, out_root: str) -> DataFrame:
    """The master after the loads of all export dates in ascending order, each on the result of the one before.

    New persons are numbered by the day of their insertion.
    """
    path = f"{out_root}/replayed"
    replayed = replay_loads(master, _all_clean_rows(lines, out_root), out_root)
    replayed.withColumn("last", F.element_at("versions", -1)["values"]).select(
        *[F.col(f"last.{c}").alias(c) if c in TRACKED else F.col(c) for c in MASTER_COLUMNS], "first_day",
    ).write.mode("errorifexists").parquet(path)
    final = spark.read.parquet(path)
    inserted = assign_surrogate_keys(final.where("first_day is not null").drop("P_ID"), "P_ID", start=next_person_id(master),
                                     order_by=["first_day", *BUSINESS_KEY])
    return final.where("first_day is null").select(*MASTER_COLUMNS).unionByName(inserted.select(*MASTER_COLUMNS))


def master_change_history(lines: DataFrame, master: DataFrame, out_root: str) -> DataFrame:
    """Per export date and tracked column, the master rows whose value that date's load changed, zeros included.

    Rows are those present before the load. Case and trailing spaces do not
    count, nor does a NULL before or after.
    """
    versions = F.col("versions")
    pairs = F.zip_with(F.slice(versions, 1, F.size(versions) - 1), F.slice(versions, 2, F.size(versions)),
                       lambda old, new: F.struct(new["day"].alias("day"), old["values"].alias("old"),
                                                 new["values"].alias("new")))
    replayed = replay_loads(master, _all_clean_rows(lines, out_root), out_root, columns=TRACKED)
    steps = replayed.where(F.size("versions") > 1).select(F.explode(pairs).alias("step"))
    differs = tracked_differences(F.col("step.old"), F.col("step.new"))
    counts = steps.groupBy(F.col("step.day").alias("export_date")).agg(
        *[F.count_if(d).alias(c) for c, d in zip(TRACKED, differs, strict=True)])
    dates = person_files(lines).select("export_date").distinct()
    columns = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.coalesce(c, F.lit(0)).alias("n"))
                                  for c in TRACKED]))
    return dates.join(counts, "export_date", "left").select("export_date", columns.alias("of")).select(
        "export_date", "of.column_name", F.col("of.n").cast("bigint").alias("changed_persons"))


def link_renamed_persons(lines: DataFrame, master: DataFrame) -> DataFrame:
    """Every name of the customers that have several, with whether the master has it and when it was exported.

    Names compare trimmed and in lower case, a missing one as ''. ``is_latest``
    marks the names on the customer's last export.
    """
    clean = clean_person_rows(typed_person_rows(validate_person_feed(stage_person_feed(lines))))
    names = [F.lower(F.trim(F.coalesce(F.col(c), F.lit("")))).alias(n) for c, n in
             zip(BUSINESS_KEY, ["customer_id", "last_name", "first_name"], strict=True)]
    held = master.select(*names, F.lit(True).alias("held"), F.lit(None).cast("date").alias("day"))
    exported = clean.select(*names, F.lit(False).alias("held"), F.col("SycleExportDate").alias("day"))
    found = held.unionByName(exported).where("customer_id != ''").groupBy("customer_id", "last_name", "first_name").agg(
        F.max("held").alias("in_master"), F.min("day").alias("first_export"), F.max("day").alias("last_export"))
    # Totals per customer by an aggregate, so an id with very many names is not sorted in one task.
    customers = found.groupBy("customer_id").agg(F.count("*").alias("names"), F.max("last_export").alias("latest"))
    return found.join(customers.where("names > 1"), "customer_id").select(
        "customer_id", "last_name", "first_name", "in_master", "first_export", "last_export",
        F.coalesce(F.col("last_export") == F.col("latest"), F.lit(False)).alias("is_latest"))


def rerun_person_load(spark: SparkSession, lines: DataFrame, master: DataFrame, export_date: dt.date,
                      out_root: str, run_id: str, run_id2: str, fail_after: str = "typed") -> dict[str, object]:
    """A first attempt that stops after ``fail_after``, then a full second attempt."""
    try:
        load_person_feed(spark, lines, master, export_date, out_root, run_id, fail_after=fail_after)
    except LoadFailed:
        pass
    return load_person_feed(spark, lines, master, export_date, out_root, run_id2)


# ---------------------------------------------------------------- table jobs


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_lines")


def _master(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "person_master")


def default_export_date(lines: DataFrame) -> dt.date:
    """The latest export date among the person files: the load a daily run would do next."""
    day = person_files(lines).agg(F.max("export_date")).first()[0]
    if day is None:
        raise ValueError("no person export file found")
    return day


def _one_load(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    lines = _lines(spark, root)
    return load_frames(lines, _master(spark, root), default_export_date(lines))


def validate_person_feed_job(spark: SparkSession, root: str) -> DataFrame:
    """Every staged row of every person file, flagged and with all reasons listed."""
    return validate_person_feed(stage_person_feed(_lines(spark, root))).select(
        "file_name", "line_no", "CustomerID", "GoodToImport", "ErrorDescription"
    )


def find_cast_failures_job(spark: SparkSession, root: str) -> DataFrame:
    """Birth and purchase dates of the feed that are not dates."""
    return find_cast_failures(_lines(spark, root))


def find_overlong_values_job(spark: SparkSession, root: str) -> DataFrame:
    """Feed values longer than the typed table allows."""
    return find_overlong_values(_lines(spark, root))


def typed_person_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of every person file, written as a replacement of the typed table."""
    target = new_location(spark, "typed_person_rows")
    typed_person_rows(validate_person_feed(stage_person_feed(_lines(spark, root)))).write.parquet(target)
    return spark.read.parquet(target)


def quarantine_person_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Failing staged rows of every person file, written as the quarantine table."""
    target = new_location(spark, "quarantine_person_rows")
    quarantine_person_rows(validate_person_feed(stage_person_feed(_lines(spark, root)))).write.parquet(target)
    return spark.read.parquet(target)


def feed_quality_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Per person file: rows, passing and failing rows, distinct customers, repeated lines."""
    return feed_quality_report(_lines(spark, root))


def clean_person_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """The latest load's typed rows in the master's insert form."""
    return _one_load(spark, root)["clean"]


def detect_changed_persons_job(spark: SparkSession, root: str) -> DataFrame:
    """Master persons whose tracked attributes differ from a row of the latest load."""
    return _one_load(spark, root)["changed"].select("P_ID", "file_name", "line_no", "changed_columns")


def update_master_persons_job(spark: SparkSession, root: str) -> DataFrame:
    """The master with changed persons' tracked attributes overwritten by the latest load."""
    return _one_load(spark, root)["updated"]


def find_new_persons_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the latest load whose key matches no master person."""
    return _one_load(spark, root)["new"]


def dedupe_new_persons_job(spark: SparkSession, root: str) -> DataFrame:
    """The latest load's new persons reduced to distinct rows."""
    return _one_load(spark, root)["distinct_new"]


def assign_person_ids_job(spark: SparkSession, root: str) -> DataFrame:
    """The latest load's distinct new persons with identifiers continuing the master's."""
    master = _master(spark, root)
    return assign_person_ids(_one_load(spark, root)["distinct_new"], next_person_id(master))


def upsert_person_master_job(spark: SparkSession, root: str) -> DataFrame:
    """The master after the latest load: updates plus inserts, nothing deleted."""
    lines = _lines(spark, root)
    return upsert_person_master(lines, _master(spark, root), default_export_date(lines))


def count_run_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Per export date, the rows staged, passed, failed, inserted and updated by its load."""
    return count_run_rows(_lines(spark, root), _master(spark, root))


def duplicate_master_keys_job(spark: SparkSession, root: str) -> DataFrame:
    """Business keys held by more than one master row."""
    return duplicate_master_keys(_master(spark, root))


def load_person_feed_job(spark: SparkSession, root: str) -> DataFrame:
    """The full daily load of the latest export date, with run log; returns the new master."""
    lines = _lines(spark, root)
    day = default_export_date(lines)
    out = load_person_feed(spark, lines, _master(spark, root), day, new_location(spark, "person_load"),
                           run_id=f"person-load-{day.isoformat()}")
    return out["master"]


def publish_daily_person_loads_job(spark: SparkSession, root: str) -> DataFrame:
    """Every daily load in turn on the tables that the one before published; returns their row counts."""
    return publish_daily_person_loads(_lines(spark, root), _master(spark, root), new_location(spark, "published_persons"))


def backfill_person_master_job(spark: SparkSession, root: str) -> DataFrame:
    """Every export date loaded in order onto the starting master; returns the final master."""
    return backfill_person_master(spark, _lines(spark, root), _master(spark, root), new_location(spark, "backfill"))


def master_change_history_job(spark: SparkSession, root: str) -> DataFrame:
    """How many master persons each daily load changed, per tracked column."""
    return master_change_history(_lines(spark, root), _master(spark, root), new_location(spark, "change_history"))


def link_renamed_persons_job(spark: SparkSession, root: str) -> DataFrame:
    """Customers who appear under several names in the master and the exports."""
    return link_renamed_persons(_lines(spark, root), _master(spark, root))


def rerun_person_load_job(spark: SparkSession, root: str) -> DataFrame:
    """A load that fails after the typed table, then succeeds on restart; returns the master."""
    lines = _lines(spark, root)
    day = default_export_date(lines)
    out = rerun_person_load(spark, lines, _master(spark, root), day, new_location(spark, "person_rerun"),
                            run_id=f"person-load-{day.isoformat()}-1", run_id2=f"person-load-{day.isoformat()}-2")
    return out["master"]



MASTER_EXTRACT_COLUMNS = ["P_ID", "CustomerID", "LastName", "FirstName", "Store", "SycleExportDate"]
DEFAULT_SINCE = dt.date(2025, 1, 1)


def read_master_from_database(spark: SparkSession, conn, table: str, since: dt.date,
                              columns: list[str] = MASTER_EXTRACT_COLUMNS, partitions: int = 8) -> DataFrame:
    """Master rows exported since ``since``: the filter runs in the database, the read is split on P_ID."""
    from harrow.sources.database import read_table_query

    return read_table_query(
        spark, conn, table, columns,
        predicate=F.col("SycleExportDate") >= F.lit(since),
        split_column="P_ID", partitions=partitions,
    )


def read_master_from_database_job(spark: SparkSession, root: str) -> DataFrame:
    """Load the master into an in-process database, then read it back through the connection."""
    import uuid

    from harrow.sources.database import cast_like, embedded_connection, write_table

    master = _master(spark, root)
    conn = embedded_connection(f"master_{uuid.uuid4().hex[:12]}")
    write_table(master, conn, "PERSON_MASTER")
    out = read_master_from_database(spark, conn, "PERSON_MASTER", DEFAULT_SINCE)
    return cast_like(out, master)
