"""Service territory: counties per utility and state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridrisk.functions import entity_key


def county_counts_by_key(territory: DataFrame) -> DataFrame:
    """:func:`county_count` with the key as one column, ready to be joined."""
    return territory.select(entity_key(), "county").groupBy("key").agg(F.count("county").alias("county_count"))


def county_count(territory: DataFrame) -> DataFrame:
    """Rows with a non-null county per clean (utility_number, state).

    Repeated counties count again; a key whose counties are all null gets 0.
    """
    return county_counts_by_key(territory).select("key.*", "county_count")


def county_profile_by_key(territory: DataFrame) -> DataFrame:
    """:func:`county_profile` with the key as one column, ready to be joined."""
    # First one row per clean key and county (null county included), so repeated
    # counties and hot keys are combined map-side before the key shuffle.
    per_county = territory.select(entity_key(), "county").groupBy("key", "county").agg(F.count(F.lit(1)).alias("_n"))
    listed = F.array_sort(
        F.collect_list(F.when(F.col("county").isNotNull(), F.struct("county", "_n")))
    )
    expanded = F.flatten(F.transform(listed, lambda x: F.array_repeat(x["county"], x["_n"].cast("int"))))
    return per_county.groupBy("key").agg(
        F.coalesce(F.sum(F.when(F.col("county").isNotNull(), F.col("_n"))), F.lit(0)).alias("county_count"),
        F.array_join(expanded, "; ").alias("counties_served"),
    )


def county_profile(territory: DataFrame) -> DataFrame:
    """County count and the sorted county list per clean key.

    ``counties_served`` joins the non-null counties, sorted by code point with
    repeats kept, with ``"; "``; a key with no county gets empty text.
    """
    return county_profile_by_key(territory).select("key.*", "county_count", "counties_served")
