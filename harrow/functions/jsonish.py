"""Helpers for JSON request bodies kept as text.

Bodies are parsed once into a VARIANT so that a key that is absent can be told
apart from a key present with JSON null, and a JSON number from a string.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

INTEGER_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT"]
FLOAT_TYPES = ["DOUBLE", "FLOAT"]


def parse(text: Column) -> Column:
    """VARIANT of a JSON text, NULL when it does not parse.

    Where an object repeats a key, the last value counts. Spark takes that rule
    from the session, so it is set there.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return F.try_parse_json(text)


def object_keys(text: Column) -> Column:
    """Top-level keys of a JSON object text; NULL when the text is not an object."""
    return F.json_object_keys(text)


def has_key(keys: Column, name: str) -> Column:
    """True when ``keys`` (an array of key names) holds ``name``."""
    return F.coalesce(F.array_contains(keys, F.lit(name)), F.lit(False))


def field(v: Column, name: str) -> Column:
    """The VARIANT under a key: SQL NULL when absent, a variant null when JSON null."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def kind(v: Column) -> Column:
    """Type name of a variant value, e.g. OBJECT<...>, ARRAY<...>, BIGINT, STRING, VOID."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    """True for a JSON object."""
    return F.coalesce(kind(v).startswith("OBJECT"), F.lit(False))


def is_json_null(v: Column) -> Column:
    """True for a JSON null (a present key with null value)."""
    return F.coalesce(kind(v) == "VOID", F.lit(False))


def is_number(v: Column) -> Column:
    """True for a JSON number."""
    t = kind(v)
    return F.coalesce(t.isin(INTEGER_TYPES + FLOAT_TYPES) | t.startswith("DECIMAL"), F.lit(False))


def as_text(v: Column) -> Column:
    """A JSON string as its content, any other scalar as its JSON text."""
    return F.try_variant_get(v, "$", "string")


def whole_number(v: Column) -> Column:
    """Integer value of a JSON number (truncated toward zero) or of a string of digits.

    NULL for anything else, including out-of-range values.
    """
    t = kind(v)
    text = as_text(v)
    return (
        F.when(t.isin(INTEGER_TYPES), F.try_variant_get(v, "$", "bigint"))
        .when(t.startswith("DECIMAL"), F.regexp_extract(text, r"^([+-]?[0-9]+)", 1).try_cast("bigint"))
        .when(t.isin(FLOAT_TYPES), F.try_variant_get(v, "$", "double").try_cast("bigint"))
        .when((t == "STRING") & text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("bigint"))
    )


def to_text(v: Column) -> Column:
    """JSON text of a variant; JSON null gives the text 'null'."""
    return F.to_json(v)


def is_one_object(text: Column) -> Column:
    """Whether the text is exactly one JSON object.

    Text after an object, or a second one, would pass a plain parse. It fails
    here, as the text must also parse as the item of a list and of an object.
    """
    trimmed = F.trim(text, F.lit(" \t\r\n"))
    return F.coalesce(
        trimmed.startswith("{") & parse(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
        & parse(F.concat(F.lit('{"d":'), text, F.lit("}"))).isNotNull(), F.lit(False))
