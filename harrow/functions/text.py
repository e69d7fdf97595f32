"""String transforms of the person load, as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def assemble_phone(area: Column, number: Column) -> Column:
    """Area code followed by the number with its hyphens removed; NULL parts are ''."""
    return F.concat_ws("", area, F.replace(number, F.lit("-"), F.lit("")))


def display_name(customer_id: Column, last: Column, first: Column) -> Column:
    """``<id> <last>, <first>`` with each part and the whole trimmed; all NULL gives ','."""
    return F.trim(F.concat_ws("", F.trim(customer_id), F.lit(" "), F.trim(last), F.lit(", "), F.trim(first)))


def grade_code(value: Column) -> Column:
    """Hearing-loss grade: drop 'Did Not Test', then character 7 or the last one if shorter."""
    cleaned = F.replace(F.trim(value), F.lit("Did Not Test"), F.lit(""))
    return F.coalesce(F.right(F.left(cleaned, F.lit(7)), F.lit(1)), F.lit(""))


def trimmed_or_blank(value: Column) -> Column:
    """Trimmed of spaces, NULL as ''."""
    return F.coalesce(F.trim(value), F.lit(""))


def blank_if_null(value: Column) -> Column:
    """NULL as '', anything else unchanged."""
    return F.coalesce(value, F.lit(""))


def visible_length(value: Column) -> Column:
    """Characters without trailing spaces, the way the typed table measures a value."""
    return F.length(F.rtrim(value))


def loose_key(value: Column) -> Column:
    """Comparison form that ignores case and trailing spaces."""
    return F.lower(F.rtrim(value))
