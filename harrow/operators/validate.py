"""Validation of staged string rows against a typed table's schema.

The target schema is a ``StructType`` whose string fields may carry a
``max_length`` in their metadata. A staged value fails when it is present and
does not convert to its column's type, or when it is longer than the limit
(trailing spaces do not count). NULL always passes. All checks of all columns
are one projection: no shuffle, one pass over the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harrow.functions.dates import is_bad_date, parse_date
from harrow.functions.text import visible_length

CAST_MESSAGE = "| Error Column Name is [{column}] and value is : ("
LENGTH_MESSAGE = "|Truncation Error Column Name is [{column}] and value is : ("


def max_length(field: T.StructField) -> int | None:
    """Length limit of a field: metadata ``max_length``, or precision + 1 for decimals."""
    if "max_length" in field.metadata:
        return int(field.metadata["max_length"])
    if isinstance(field.dataType, T.DecimalType):
        return field.dataType.precision + 1
    return None


def string_field(name: str, length: int | None = None, nullable: bool = True) -> T.StructField:
    """A string field with an optional length limit in its metadata."""
    meta = {"max_length": length} if length is not None else {}
    return T.StructField(name, T.StringType(), nullable, metadata=meta)


def check_castable(value: Column, data_type: T.DataType) -> Column:
    """True when a present value does not convert to ``data_type``."""
    text = value.cast("string")
    if isinstance(data_type, T.StringType):
        return F.lit(False)
    if isinstance(data_type, T.DateType):
        return F.coalesce(is_bad_date(text), F.lit(False))
    if isinstance(data_type, T.IntegralType):
        # A blank converts to 0 in the source dialect, so only non-blank junk fails.
        blank = F.trim(text) == ""
        return text.isNotNull() & ~blank & F.trim(text).try_cast(data_type).isNull()
    return text.isNotNull() & F.trim(text).try_cast(data_type).isNull()


def check_length(value: Column, limit: int | None) -> Column:
    """True when a value is longer than ``limit`` characters, ignoring trailing spaces."""
    if limit is None:
        return F.lit(False)
    return F.coalesce(visible_length(value.cast("string")) > limit, F.lit(False))


def checked_fields(df: DataFrame, schema: T.StructType, skip: tuple[str, ...] = ()) -> list[T.StructField]:
    """Fields checked: in both tables by name, not skipped, not unbounded strings.

    Returned in visiting order: names descending (ordinal order).
    """
    present = set(df.columns)
    fields = [
        f for f in schema.fields
        if f.name in present and f.name not in skip
        and not (isinstance(f.dataType, T.StringType) and max_length(f) is None)
    ]
    return sorted(fields, key=lambda f: f.name, reverse=True)


def validate_against_schema(
    df: DataFrame,
    schema: T.StructType,
    skip: tuple[str, ...] = ("GoodToImport", "ErrorDescription"),
    flag: str = "GoodToImport",
    reasons: str = "ErrorDescription",
) -> DataFrame:
    """Flag every row and list every failing check in visiting order.

    ``flag`` becomes 0 when any check fails (else it keeps its value, default
    1) and ``reasons`` gets one message per failure appended to what it held.
    """
    parts: list[Column] = []
    bad_any: Column = F.lit(False)
    for field in checked_fields(df, schema, skip):
        value = F.col(field.name)
        text = value.cast("string")
        cast_bad = check_castable(value, field.dataType)
        length_bad = check_length(value, max_length(field))
        parts.append(F.when(cast_bad, F.concat(F.lit(CAST_MESSAGE.format(column=field.name)), text, F.lit(")"))))
        parts.append(F.when(length_bad, F.concat(F.lit(LENGTH_MESSAGE.format(column=field.name)), text, F.lit(")"))))
        bad_any = bad_any | cast_bad | length_bad
    prior = F.col(reasons) if reasons in df.columns else F.lit("")
    start = F.col(flag) if flag in df.columns else F.lit(1)
    return df.withColumns({
        flag: F.when(bad_any, F.lit(0)).otherwise(start).cast("int"),
        reasons: F.concat_ws("", F.coalesce(prior, F.lit("")), *parts),
    })


def overlong_values(df: DataFrame, limits: dict[str, int], keys: list[str]) -> DataFrame:
    """One row per value longer than its limit: keys, column_name, value_length, max_length."""
    entries = F.array(*[
        F.struct(F.lit(name).alias("column_name"), visible_length(F.col(name)).alias("value_length"),
                 F.lit(limit).alias("max_length"))
        for name, limit in limits.items()
    ])
    exploded = df.select(*keys, F.explode(entries).alias("_e"))
    return exploded.where(F.col("_e.value_length") > F.col("_e.max_length")).select(
        *keys, "_e.column_name", F.col("_e.value_length").cast("int").alias("value_length"),
        F.col("_e.max_length").cast("int").alias("max_length"),
    )


def cast_failures(df: DataFrame, types: dict[str, T.DataType], keys: list[str]) -> DataFrame:
    """One row per value that does not convert: keys, column_name, value (as read)."""
    entries = F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.col(name).cast("string").alias("value"),
                 check_castable(F.col(name), dtype).alias("bad"))
        for name, dtype in types.items()
    ])
    exploded = df.select(*keys, F.explode(entries).alias("_e"))
    return exploded.where(F.col("_e.bad")).select(*keys, "_e.column_name", "_e.value")


def conform_to_schema(df: DataFrame, schema: T.StructType, truncate: bool = True) -> DataFrame:
    """Rows in the shape of ``schema``: matched by name, converted, cut to limits; missing columns NULL.

    Dates follow the feed's date rule (junk gives NULL), strings longer than
    their ``max_length`` are cut when ``truncate`` is set, other types are
    converted with ``try_cast``.
    """
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        value = F.col(field.name)
        if isinstance(field.dataType, T.DateType):
            value = parse_date(value.cast("string"))
        elif isinstance(field.dataType, T.StringType):
            limit = max_length(field)
            value = value.cast("string")
            if truncate and limit is not None:
                value = F.left(value, F.lit(limit))
        else:
            value = value.try_cast(field.dataType)
        cols.append(value.alias(field.name))
    return df.select(*cols)
