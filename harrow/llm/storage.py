"""Intermediate tables that survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from harrow.session import new_location


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a Parquet table in a new folder of the session's shared work folder, read back.

    Later steps then start from files that every executor sees, not from a
    plan that would run again.
    """
    place = new_location(df.sparkSession, name)
    df.write.parquet(place)
    return df.sparkSession.read.schema(df.schema).parquet(place)
