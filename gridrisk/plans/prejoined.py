"""Jobs over the pre-joined utility-by-storm table.

The table has one row per source line with ``row_seq`` giving file order. It
is collapsed to one labelled row per clean (utility, state) key, sorted by
state and utility name, and written as CSV.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridrisk.functions import prefer_non_zero, to_number
from gridrisk.operators import prejoined as ops
from gridrisk.operators.ordering import number_rows
from gridrisk.operators.labels import class_distribution, risk_cutoffs, risk_label, sort_entities
from gridrisk.schemas import TARGET, TRAINING_COLUMNS
from gridrisk.session import materialize, run_folder
from gridrisk.sources.csv import csv_scan, csv_sink, read_back
from gridrisk.sources.tables import read_table
from gridrisk.plans.training import TRAINING_SCHEMA

LOG = logging.getLogger(__name__)

# Source header of each column the collapse reads from a pre-joined CSV file.
MERGED_SOURCE_COLUMNS = {
    "Utility Number": "utility_number",
    "Utility Name": "utility_name",
    "State": "state",
    "Ownership": "ownership",
    "County_Count": "county_count",
    "IEEE_AllEvents_SAIDI_min_per_yr": "ieee_saidi",
    "IEEE_AllEvents_SAIFI_times_per_yr": "ieee_saifi",
    "IEEE_AllEvents_CAIDI_min_per_interruption": "ieee_caidi",
    "Other_AllEvents_SAIDI_min_per_yr": "other_saidi",
    "Other_AllEvents_SAIFI_times_per_yr": "other_saifi",
    "Other_AllEvents_CAIDI_min_per_interruption": "other_caidi",
    "EVENT_ID": "event_id",
    "EVENT_TYPE": "event_type",
    "DAMAGE_PROPERTY_USD": "damage_property_usd",
    "DAMAGE_CROPS_USD": "damage_crops_usd",
}


def read_prejoined_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read pre-joined CSV files by header name, only the columns the collapse needs.

    ``row_seq`` orders the rows by file name, then line.
    """
    return csv_scan(spark, path, MERGED_SOURCE_COLUMNS, line_order="row_seq")


def write_collapsed(df: DataFrame, path: str) -> dict:
    """Write the sorted table as a headed CSV folder and report rows per label."""
    csv_sink(df, path)
    written = read_back(df.sparkSession, path, TRAINING_SCHEMA)
    per_label = {r[TARGET]: r["rows"] for r in class_distribution(written).collect()}
    report = {"path": path, "rows": sum(per_label.values()), "rows_per_label": per_label}
    LOG.info("collapsed pre-joined table: %s", report)
    return report


def _merged(spark, data_dir):
    return read_table(spark, data_dir, "merged_outages")


# ---------------------------------------------------------------- queries


def labelled(merged: DataFrame) -> DataFrame:
    """The collapsed rows with their labels.

    They are written to the shared folder first, so the cutoffs don't repeat the collapse.
    """
    return risk_label(materialize(ops.collapse(merged), "collapsed_rows"))


def collapse_to_csv(merged: DataFrame, path: str) -> DataFrame:
    """Collapse, label and sort a pre-joined table, write it to ``path`` and return the written rows in order."""
    write_collapsed(sort_entities(labelled(merged)).select(*TRAINING_COLUMNS), path)
    return sort_entities(read_back(merged.sparkSession, path, TRAINING_SCHEMA))


def collapse_prejoined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse, label, sort and write the pre-joined table; return the written rows in order."""
    return collapse_to_csv(_merged(spark, data_dir), run_folder(spark, "collapse_prejoined"))


def prejoined_from_csv(spark: SparkSession, source: str, path: str) -> DataFrame:
    """:func:`collapse_to_csv` for the pre-joined CSV file or folder ``source``, which is parsed once."""
    return collapse_to_csv(materialize(read_prejoined_csv(spark, source), "prejoined_rows"), path)


def first_non_empty_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """First usable utility name and ownership per clean key."""
    return ops.first_non_empty(_merged(spark, data_dir))


def floored_max_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greatest county count and reliability values per clean key, floored at 0."""
    return ops.floored_max(_merged(spark, data_dir))


def sum_first_per_event_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Damage totals per clean key, each event counted once by its first row."""
    return ops.sum_first_per_event(_merged(spark, data_dir))


def distinct_events_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct events per clean key."""
    return ops.distinct_events(_merged(spark, data_dir))


def distinct_events_approx_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct events per clean key."""
    return ops.distinct_events_approx(_merged(spark, data_dir))


def mode_first_seen_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commonest storm type per clean key, ties to the first seen."""
    return ops.mode_first_seen(_merged(spark, data_dir))


def event_repeat_audit_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, event rows, distinct events and repeats per clean key."""
    return ops.event_repeat_audit(_merged(spark, data_dir))


def prefer_non_zero_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pre-joined row, each metric from IEEE unless missing or 0, then other, then 0."""
    return _merged(spark, data_dir).select(
        "row_seq",
        *[prefer_non_zero(to_number(a), to_number(b)).alias(m) for m, (a, b) in ops.METRIC_PAIRS.items()],
    )


def risk_label_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels of the collapsed rows against cutoffs over those rows."""
    return labelled(_merged(spark, data_dir)).select("utility_number", "state", TARGET)


def sort_entities_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collapsed, labelled rows in sorted order, numbered from 1."""
    rows = labelled(_merged(spark, data_dir)).select("utility_number", "utility_name", "state", TARGET)
    order = [F.asc_nulls_last(c) for c in ("state", "utility_name", "utility_number")]
    return number_rows(rows, order).select("position", "utility_number", "utility_name", "state", TARGET)


def risk_cutoffs_approx_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate cutoffs over the collapsed rows."""
    return risk_cutoffs(ops.collapse(_merged(spark, data_dir)), approximate=True)
