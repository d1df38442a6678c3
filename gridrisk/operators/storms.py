"""Storm events rolled up by state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridrisk.functions.numbers import dollars, money_sum, money_total
from gridrisk.functions import parse_amount, state_code_from_map
from gridrisk.operators.states import add_state_code
from gridrisk.schemas import UNKNOWN


def coded_storms(storms: DataFrame, lookup: DataFrame | dict) -> DataFrame:
    """Storm rows whose state text maps to a code, as (state code, id, type, amounts).

    ``lookup`` is the state-code table, or a fixed ``{NAME: code}`` map. Rows
    whose upper-cased, untrimmed state maps to nothing are dropped. The sums of
    :func:`storm_sums` get their codes likewise and stay sums.
    """
    if isinstance(lookup, dict):
        coded = storms.withColumn("_code", state_code_from_map("state", lookup))
    else:
        coded = add_state_code(storms, lookup, "state", "_code")
    coded = coded.where(F.col("_code").isNotNull()).withColumn("state", F.col("_code")).drop("_code")
    return coded if _are_sums(storms) else _parsed(coded)


def _are_sums(storms: DataFrame) -> bool:
    return "_rows" in storms.columns


def _parsed(storms: DataFrame) -> DataFrame:
    return storms.select(
        "state",
        "event_id",
        "event_type",
        parse_amount("damage_property").alias("property_usd"),
        parse_amount("damage_crops").alias("crops_usd"),
    )


def _sums_of_rows(parsed: DataFrame) -> DataFrame:
    return parsed.groupBy("state", "event_type").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count("event_id").alias("_ids"),
        money_sum("property_usd").alias("_property"),
        money_sum("crops_usd").alias("_crops"),
    )


def _sums_of_sums(sums: DataFrame) -> DataFrame:
    return sums.groupBy("state", "event_type").agg(
        F.sum("_rows").alias("_rows"),
        F.sum("_ids").alias("_ids"),
        money_total("_property").alias("_property"),
        money_total("_crops").alias("_crops"),
    )


def storm_sums(storms: DataFrame) -> DataFrame:
    """Storm rows added up per state text and event type.

    :func:`storm_rollup` takes these in place of the rows. Stored once, they give
    rollups by several lookups without another pass over the rows.
    """
    return _sums_of_rows(_parsed(storms))


def _smallest_mode(value: str, count: str) -> F.Column:
    # Highest count first, then the smallest value; null values never win.
    return F.min_by(value, F.when(F.col(value).isNotNull(), F.struct((-F.col(count)).alias("c"), F.col(value).alias("v"))))


def storm_rollup(storms: DataFrame, lookup: DataFrame | dict) -> DataFrame:
    """One row per state code with at least one mapped storm row, from storm rows or their :func:`storm_sums`.

    ``storm_event_count`` counts rows with an event id, repeats included;
    damages sum the parsed amounts of all rows; ``primary_storm_type`` is the
    commonest untrimmed type, a tie going to the smallest, else ``Unknown``.

    Two aggregation levels: (state, type) first, which combines map-side even
    for a state holding most rows, then state over at most a few hundred rows.
    """
    coded = coded_storms(storms, lookup)
    per_type = _sums_of_sums(coded) if _are_sums(storms) else _sums_of_rows(coded)
    return per_type.groupBy("state").agg(
        F.sum("_ids").alias("storm_event_count"),
        F.coalesce(_smallest_mode("event_type", "_rows"), F.lit(UNKNOWN)).alias("primary_storm_type"),
        dollars(money_total("_property")).alias("total_property_damage_usd"),
        dollars(money_total("_crops")).alias("total_crop_damage_usd"),
    )


def mode_smallest(storms: DataFrame, lookup: DataFrame | dict) -> DataFrame:
    """Commonest event type per state code and how many rows carry it.

    Types compare as exact text; a tie goes to the smallest by code point; a
    state whose types are all null gets ``Unknown`` with 0 rows.
    """
    per_type = coded_storms(storms, lookup).groupBy("state", "event_type").agg(F.count(F.lit(1)).alias("_rows"))
    best = F.min_by(
        F.struct("event_type", "_rows"),
        F.when(F.col("event_type").isNotNull(), F.struct((-F.col("_rows")).alias("c"), F.col("event_type").alias("v"))),
    )
    return (
        per_type.groupBy("state")
        .agg(best.alias("_best"))
        .select(
            "state",
            F.coalesce(F.col("_best.event_type"), F.lit(UNKNOWN)).alias("primary_storm_type"),
            F.coalesce(F.col("_best._rows"), F.lit(0)).cast("bigint").alias("type_rows"),
        )
    )


def storm_state_rejects(storms: DataFrame, lookup: DataFrame) -> DataFrame:
    """Storm rows whose state maps to no code, per distinct raw state text.

    These are the rows :func:`storm_rollup` drops; null is its own row.
    """
    coded = add_state_code(storms.select("state", "damage_property"), lookup, "state", "_code")
    return (
        coded.where(F.col("_code").isNull())
        .select("state", parse_amount("damage_property").alias("_property"))
        .groupBy("state")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            dollars(money_sum("_property")).alias("property_damage_usd"),
        )
    )
