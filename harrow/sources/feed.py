"""Delimited person exports, read from a table of raw text lines.

Each export file arrives as rows ``(file_name, line_no, line)``; line 1 is the
file's header. Files may order their columns differently, lack a column or add
one, so fields are bound to columns by header name, never by position: the
header of each file is parsed once, each wanted column's position is looked up
per file, and every data line is split into its fields, however many, and
indexed by those positions. All of it stays in JVM
expressions, so a file of any size is parsed in parallel across its lines.
``read_delimited_feed`` does the same for export files read from storage.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harrow.sources.text_files import read_numbered_lines

# Columns of a person export, in the order of the usual header.
PERSON_COLUMNS = [
    "Customer ID", "First", "Last", "Preferred", "Store", "Date of Birth", "Purchase Date", "Address1",
    "Address2", "City", "State", "Zip", "E-mail address", "Area Code", "Phone", "Cell Enabled",
    "Cell Area Code", "Cell Phone", "Original Referral Source", "Sub Referral Source", "Do Not Mail",
    "Promotion Call", "Service Call", "National Do Not Call", "Internal Do Not Call", "Do Not Email",
    "HIPAA Waiver Signed", "Insurance Customer", "Ins 1 Source", "Ins 2 Source", "Ins 1 Company",
    "Ins 2 Company", "Created On", "Created By", "Updated On", "Updated By", "FranchiseOwner",
]

# Person export files: Patient_<yyyymmdd>_<n>.txt, in any folder.
PERSON_FILE_PATTERN = r"(^|/)Patient_([0-9]{8})_[^/]*\.txt$"

FEED_SEPARATOR = "|"
QUOTED = '"(?:[^"]+|"")*+"'


def _fields(line: Column, sep: str = FEED_SEPARATOR) -> Column:
    """The fields of one delimited line as an array of strings (empty field is NULL).

    ``"`` quotes a field holding the separator or a quote, and ``""`` inside
    quotes is one quote. A field with text behind its closing quote is not
    quoted and stays as it is.
    """
    mark = re.escape(sep)
    # With a separator in front, every field is a separator and a quoted or plain value.
    raw = F.regexp_extract_all(F.concat(F.lit(sep), line), F.lit(f'{mark}({QUOTED}[^{mark}]*|[^{mark}]*)'), 1)
    return F.transform(raw, lambda x: F.when(
        x.startswith('"') & x.rlike(f"^{QUOTED}$"),
        F.replace(F.substring(x, F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"'))).when(x != "", x))


def person_files(lines: DataFrame) -> DataFrame:
    """Lines of person export files only, with the export date read from the file name."""
    stamp = F.regexp_extract("file_name", PERSON_FILE_PATTERN, 2)
    return lines.where(F.col("file_name").rlike(PERSON_FILE_PATTERN)).withColumn(
        "export_date", F.to_date(stamp, "yyyyMMdd")
    )


def scan_feed_with_drift(lines: DataFrame, columns: list[str] = PERSON_COLUMNS, sep: str = FEED_SEPARATOR) -> DataFrame:
    """Person rows with their fields bound to ``columns`` by header name.

    One row per data line of every person file: ``file_name, line_no,
    export_date`` and one string column per wanted name, NULL where the file
    lacks that column. Extra columns in a file are ignored.
    """
    files = person_files(lines)
    header = files.where(F.col("line_no") == 1).select(
        "file_name", _fields(F.col("line"), sep).alias("_header")
    )
    positions = header.select(
        "file_name",
        *[F.array_position("_header", F.lit(name)).cast("int").alias(f"_p{i}") for i, name in enumerate(columns)],
    )
    data = files.where(F.col("line_no") > 1).select(
        "file_name", "line_no", "export_date", _fields(F.col("line"), sep).alias("_f")
    )
    bound = data.join(positions, "file_name", "inner")
    return bound.select(
        "file_name", "line_no", "export_date",
        *[
            F.when(F.col(f"_p{i}") > 0, F.element_at("_f", F.col(f"_p{i}"))).alias(name)
            for i, name in enumerate(columns)
        ],
    )


def read_delimited_feed(spark: SparkSession, path: str, columns: list[str] = PERSON_COLUMNS,
                        sep: str = FEED_SEPARATOR) -> DataFrame:
    """Person rows straight from export files under ``path`` (a folder or glob), bound by header name.

    A path matching no file is an error, as a feed run without its files
    must not pass for an empty day.
    """
    return scan_feed_with_drift(read_numbered_lines(spark, path), columns, sep)


def file_summaries(lines: DataFrame) -> DataFrame:
    """Per person file: export date, data lines and lines repeating an earlier line."""
    files = person_files(lines)
    data = files.where(F.col("line_no") > 1)
    per_file = files.groupBy("file_name", "export_date").agg(
        F.count_if(F.col("line_no") > 1).alias("total_rows")
    )
    distinct_lines = data.groupBy("file_name").agg(F.count_distinct("line").alias("_distinct_lines"))
    return per_file.join(distinct_lines, "file_name", "left").select(
        "file_name", "export_date", F.col("total_rows").cast("bigint").alias("total_rows"),
        (F.col("total_rows") - F.coalesce(F.col("_distinct_lines"), F.lit(0))).cast("bigint").alias("repeated_lines"),
    )
