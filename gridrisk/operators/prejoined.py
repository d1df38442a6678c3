"""Collapsing the pre-joined utility-by-storm table to one row per utility and state.

"First" means the smallest ``row_seq`` (file order). Source rows give three tables of
partial results, each with only its own fields: numbers per key, texts per key with how often and where
first they stand, and events per key with their first amounts. All three merge with those of
other rows, and every key is in each. Text is only ever grouped by, never an aggregated value, so all
groupings are hash aggregates, and a key that holds a large share of the rows is spread by its texts and events.
"""

from __future__ import annotations

import math
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridrisk.functions import entity_key, prefer_non_zero, strip, to_number
from gridrisk.functions.numbers import dollars, money_sum
from gridrisk.schemas import UNKNOWN

ORDER = "row_seq"

# Reliability metric of each (IEEE, other-standard) column pair.
METRIC_PAIRS = {
    "saidi_minutes": ("ieee_saidi", "other_saidi"),
    "saifi_interruptions": ("ieee_saifi", "other_saifi"),
    "caidi_minutes": ("ieee_caidi", "other_caidi"),
}
MAXIMA = ("county_count", *METRIC_PAIRS)


# Texts of which one is chosen per key, in the order of their columns.
TEXTS = ("utility_name", "ownership", "primary_storm_type")


def _present(c: str) -> Column:
    # A stripped, non-empty text, else null.
    return F.nullif(strip(c), F.lit(""))


class Parts(NamedTuple):
    """Partial results per key: ``numbers`` (greatest values), ``texts`` (each with its rows and
    the first of them) and ``events`` (each with its first row and the amounts there)."""

    numbers: DataFrame
    texts: DataFrame
    events: DataFrame


def _numbers(merged: DataFrame) -> DataFrame:
    parsed = merged.select(entity_key(), *[to_number(c).alias(c) for c in ("county_count", *sum(METRIC_PAIRS.values(), ()))])
    return parsed.select("key", "county_count", *[prefer_non_zero(a, b).alias(m) for m, (a, b) in METRIC_PAIRS.items()])


def _texts(merged: DataFrame, names: tuple[str, ...] = TEXTS) -> DataFrame:
    value = {"primary_storm_type": _present("event_type")}
    told = [F.struct(F.lit(TEXTS.index(n)).alias("kind"), value.get(n, F.col(n)).alias("text")) for n in names]
    rows = merged.select(entity_key(), F.lit(1).cast("long").alias("rows"), F.col(ORDER).alias("first"), F.array(*told).alias("told"))
    return rows.select("key", "rows", "first", F.inline("told"))


def _events(merged: DataFrame) -> DataFrame:
    amounts = [F.coalesce(to_number(f"damage_{c}_usd"), F.lit(0.0)).alias(c) for c in ("property", "crops")]
    return merged.select(entity_key(), _present("event_id").alias("event"), F.col(ORDER).alias("first"), *amounts)


def _merged_numbers(rows: DataFrame) -> DataFrame:
    return rows.groupBy("key").agg(*[F.max(c).alias(c) for c in MAXIMA])


def _merged_texts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("key", "kind", "text").agg(F.sum("rows").alias("rows"), F.min("first").alias("first"))


def _merged_events(rows: DataFrame) -> DataFrame:
    amounts = [F.min_by(c, "first").alias(c) for c in ("property", "crops")]
    return rows.groupBy("key", "event").agg(*amounts, F.min("first").alias("first"))


def parts_of(merged: DataFrame) -> Parts:
    """The partial results of source rows."""
    return Parts(_merged_numbers(_numbers(merged)), _merged_texts(_texts(merged)), _merged_events(_events(merged)))


def merge_parts(*parts: Parts) -> Parts:
    """The partial results of all source rows that ``parts`` come from, each row being in one of them."""
    numbers, texts, events = (reduce(DataFrame.unionByName, tables) for tables in zip(*parts))
    return Parts(_merged_numbers(numbers), _merged_texts(texts), _merged_events(events))


def _floored(numbers: DataFrame) -> DataFrame:
    return numbers.select("key", *[F.greatest(F.coalesce(c, F.lit(0.0)), F.lit(0.0)).alias(c) for c in MAXIMA])


def _chosen(texts: DataFrame, names: tuple[str, ...] = TEXTS) -> DataFrame:
    """One row per key with its text of each kind in ``names``, all of which ``texts`` must hold."""
    is_type = F.col("kind") == TEXTS.index("primary_storm_type")
    worth = F.when(F.coalesce("text", F.lit("")) == "", 2).when(~is_type & (F.col("text") == "."), 1).otherwise(0)
    order = Window.partitionBy("key", "kind").orderBy("worth", F.desc(F.when(is_type, F.col("rows"))), "first")
    best = texts.withColumn("worth", worth).withColumn("place", F.row_number().over(order)).where("place = 1")
    best = best.select("key", "kind", F.when(F.col("worth") < 2, F.col("text")).alias("text"))
    # Each key has one row of every kind now, so the next rows hold its other texts.
    in_key = Window.partitionBy("key").orderBy("kind")
    wide = best.select("key", F.row_number().over(in_key).alias("place"), *[F.lead("text", i).over(in_key).alias(n) for i, n in enumerate(names)])
    return wide.where("place = 1").drop("place").fillna(UNKNOWN, [n for n in names if n == "primary_storm_type"])


def _damages(events: DataFrame) -> DataFrame:
    amount = lambda c: dollars(money_sum(F.when(F.col("event").isNotNull(), F.col(c))))
    return events.groupBy("key").agg(
        F.count("event").alias("storm_event_count"),
        amount("property").alias("total_property_damage_usd"),
        amount("crops").alias("total_crop_damage_usd"),
    )


def _keyed(df: DataFrame, *cols) -> DataFrame:
    return df.select("key.*", *(cols or [c for c in df.columns if c != "key"]))


def first_non_empty(merged: DataFrame) -> DataFrame:
    """Per clean key, the first utility name and ownership that are not null, empty or ``.``;
    else ``.`` if some row has it; else null. Both stay as written."""
    names = TEXTS[:2]
    return _keyed(_chosen(_merged_texts(_texts(merged, names)), names))


def floored_max(merged: DataFrame) -> DataFrame:
    """Per clean key, the greatest county count and greatest preferred metric
    (IEEE unless missing or 0, then other, then 0), each floored at 0."""
    return _keyed(_floored(_merged_numbers(_numbers(merged))))


def sum_first_per_event(merged: DataFrame) -> DataFrame:
    """Damage totals per clean key, each stripped non-empty event id counted once
    by its first row; 0 and 0 for a key without events."""
    return _keyed(_damages(_merged_events(_events(merged))), "total_property_damage_usd", "total_crop_damage_usd")


def mode_first_seen(merged: DataFrame) -> DataFrame:
    """Per clean key, the commonest stripped non-empty event type over all rows,
    a tie going to the type seen first; ``Unknown`` when there is none."""
    names = TEXTS[2:]
    return _keyed(_chosen(_merged_texts(_texts(merged, names)), names))


def event_repeat_audit(merged: DataFrame) -> DataFrame:
    """Per clean key: all rows, rows with an event, distinct events, and the
    event rows that repeat an earlier event."""
    per_event = (
        merged.select(entity_key(), _present("event_id").alias("event")).groupBy("key", "event").agg(F.count(F.lit(1)).alias("_n"))
    )
    return _keyed(
        per_event.groupBy("key")
        .agg(
            F.sum("_n").alias("rows"),
            F.coalesce(F.sum(F.when(F.col("event").isNotNull(), F.col("_n"))), F.lit(0)).alias("event_rows"),
            F.count("event").alias("distinct_events"),
        )
        .withColumn("repeated_event_rows", F.col("event_rows") - F.col("distinct_events"))
    )


def distinct_events(merged: DataFrame) -> DataFrame:
    """Exact distinct stripped non-empty event ids per clean key; every key
    appears, with 0 when it has none."""
    return event_repeat_audit(merged).select("utility_number", "state", F.col("distinct_events").alias("storm_event_count"))


def distinct_events_approx(merged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct events per clean key from one HyperLogLog sketch per key, merged map-side: a
    single shuffle of sketches, not of event ids. ``rsd`` bounds the standard error. A sketch
    grows with its key's events, so many keys with few events each need little memory."""
    size = math.ceil(2 * math.log2(1.04 / rsd))  # a sketch of 2**size registers errs by 1.04 / sqrt(2**size)
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("event", size)).alias("storm_event_count_est")
    return _keyed(merged.select(entity_key(), _present("event_id").alias("event")).groupBy("key").agg(estimate))


def collapse(merged: DataFrame) -> DataFrame:
    """One unlabelled training row per clean key of the pre-joined table."""
    return collapse_parts(parts_of(merged))


def collapse_parts(parts: Parts) -> DataFrame:
    """One unlabelled training row per clean key of partial results.

    ``population_served`` is 0 (the table carries no customer count) and
    ownership may stay null.
    """
    rows = _floored(parts.numbers).join(_chosen(parts.texts), "key").join(_damages(parts.events), "key")
    return _keyed(rows).select(
        "utility_number",
        "utility_name",
        "state",
        "ownership",
        "county_count",
        "saidi_minutes",
        "saifi_interruptions",
        "caidi_minutes",
        F.lit(0.0).alias("population_served"),
        F.col("storm_event_count").cast("double").alias("storm_event_count"),
        "primary_storm_type",
        "total_property_damage_usd",
        "total_crop_damage_usd",
    )
