"""Date parsing shared by validation, typing and cleaning.

One rule decides whether a text is a date everywhere in the person feed:
the trimmed value must be a real calendar date written as ``yyyy-MM-dd``
(optionally followed by `` HH:mm:ss`` and ``.SSS``), ``M/d/yyyy`` or
``yyyyMMdd``, always with a four-digit year. A shape test comes first so that
a lenient parser can never accept trailing junk or two-digit years.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted date layouts, as (shape regex, Spark pattern) pairs, tried in order.
DATE_LAYOUTS = [
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$", "yyyy-MM-dd HH:mm:ss"),
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}$", "yyyy-MM-dd HH:mm:ss.SSS"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "M/d/yyyy"),
    (r"^[0-9]{8}$", "yyyyMMdd"),
]

SENTINEL_DATE = "1900-01-01"


def parse_date(value: Column) -> Column:
    """The date a text denotes under the feed's rule, else NULL (blank included)."""
    text = F.trim(value)
    expr = F.lit(None).cast("date")
    for shape, pattern in reversed(DATE_LAYOUTS):
        parsed = F.to_date(F.try_to_timestamp(text, F.lit(pattern)))
        expr = F.when(text.rlike(shape), parsed).otherwise(expr)
    return expr


def is_blank(value: Column) -> Column:
    """NULL or only spaces."""
    return value.isNull() | (F.trim(value) == "")


def is_bad_date(value: Column) -> Column:
    """True when a text is present, not blank and not a date under the rule."""
    return ~is_blank(value) & parse_date(value).isNull()


def date_or_sentinel(value: Column) -> Column:
    """NULL or blank gives 1900-01-01, a valid date gives itself, junk gives NULL."""
    return F.when(is_blank(value), F.lit(SENTINEL_DATE).cast("date")).otherwise(parse_date(value))
