"""Joining the state-code lookup table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def add_state_code(df: DataFrame, lookup: DataFrame, source: str = "state", out: str = "state_code") -> DataFrame:
    """Add ``out``: the code whose ``state_name`` equals ``upper(source)``, untrimmed.

    ``lookup`` has one row per name (``state_name``, ``state_code``); unknown
    or null names give null. Spark broadcasts the lookup if its files are small.
    """
    lk = lookup.select(F.col("state_name").alias("_lookup_name"), F.col("state_code").alias(out))
    return df.join(lk, F.upper(df[source]) == lk["_lookup_name"], "left").drop("_lookup_name")


def state_code_column(storms: DataFrame, lookup: DataFrame) -> DataFrame:
    """Each storm row's raw state with its postal code (null when unknown)."""
    return add_state_code(storms.select("state"), lookup).select("state", "state_code")
