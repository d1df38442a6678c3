"""The labelled training table built from the four raw sources.

Roster rows with a data year are joined, on the clean (utility, state) key
with nulls matching, to territory county counts and to reliability metrics;
then every row gets its state's whole storm totals; gaps are filled and each
row is labelled against cutoffs taken over the whole table.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridrisk.functions import (
    STORM_STATE_NAMES,
    clean_key,
    parse_amount,
    state_code_or_original,
    to_number,
)
from gridrisk.functions.numbers import dollars, money_sum, money_total
from gridrisk.operators.joins import join_entity, join_on_key, join_state
from gridrisk.operators.labels import (
    class_distribution,
    fill_defaults,
    risk_by_state,
    risk_cutoffs,
    risk_label,
)
from gridrisk.operators.reliability import (
    ieee_metrics,
    positional_columns,
    preferred_metrics,
    reliability_metrics,
)
from gridrisk.operators.roster import conform_columns, drop_missing
from gridrisk.operators.states import state_code_column
from gridrisk.operators.storms import coded_storms, mode_smallest, storm_rollup, storm_state_rejects, storm_sums
from gridrisk.operators.territory import county_count, county_counts_by_key, county_profile, county_profile_by_key
from gridrisk.schemas import TARGET, TRAINING_COLUMNS
from gridrisk.session import materialize, run_folder
from gridrisk.sources.csv import csv_scan, csv_sink, read_back
from gridrisk.sources.tables import read_table
from gridrisk.sources.workbook import ROSTER_COLUMNS, TERRITORY_COLUMNS, reliability_sheet, workbook_scan

LOG = logging.getLogger(__name__)

TRAINING_SCHEMA = (
    "utility_number string, utility_name string, state string, ownership string, county_count double, "
    "saidi_minutes double, saifi_interruptions double, caidi_minutes double, population_served double, "
    "storm_event_count double, primary_storm_type string, total_property_damage_usd double, "
    "total_crop_damage_usd double, outage_risk int"
)
PROFILE_SCHEMA = (
    "data_year string, utility_number string, utility_name string, state string, ownership string, "
    "county_count bigint, counties_served string, saidi_minutes double, saifi_interruptions double, "
    "caidi_minutes double, storm_event_count bigint, primary_storm_type string, "
    "total_property_damage_usd double, total_crop_damage_usd double"
)

# Source header of each column the jobs read from a storm CSV file.
STORM_COLUMNS = {
    "EVENT_ID": "event_id",
    "STATE": "state",
    "EVENT_TYPE": "event_type",
    "DAMAGE_PROPERTY": "damage_property",
    "DAMAGE_CROPS": "damage_crops",
}


def _t(spark, data_dir, name):
    return read_table(spark, data_dir, name)


# ---------------------------------------------------------------- builders


def entity_rows(roster: DataFrame, territory: DataFrame, cells: DataFrame) -> DataFrame:
    """Conformed roster joined to county counts, then to reliability metrics."""
    return join_entity(conform_columns(roster), county_counts_by_key(territory), reliability_metrics(cells)).select(
        "utility_number",
        "utility_name",
        "state",
        "ownership",
        "county_count",
        "saidi_minutes",
        "saifi_interruptions",
        "caidi_minutes",
        "population_served",
    )


def unlabelled_rows(
    roster: DataFrame, territory: DataFrame, cells: DataFrame, storms: DataFrame, codes: DataFrame
) -> DataFrame:
    """:func:`entity_rows` with state storm totals and filled gaps."""
    joined = join_state(entity_rows(roster, territory, cells), storm_rollup(storms, codes))
    return fill_defaults(joined).select(*TRAINING_COLUMNS[:-1])


def build_training_table(
    roster: DataFrame, territory: DataFrame, cells: DataFrame, storms: DataFrame, codes: DataFrame
) -> DataFrame:
    """The labelled training table, one row per dated roster row (unsorted)."""
    return risk_label(unlabelled_rows(roster, territory, cells, storms, codes)).select(*TRAINING_COLUMNS)


def build_wide_profile(
    roster: DataFrame, territory: DataFrame, cells: DataFrame, storms: DataFrame, names: dict = STORM_STATE_NAMES
) -> DataFrame:
    """Every dated roster row with its county list, IEEE reliability and the
    storm totals of its state through the short ``names`` map. Nothing filled."""
    left = drop_missing(roster).select(
        "data_year",
        clean_key("utility_number").alias("utility_number"),
        "utility_name",
        clean_key("state").alias("state"),
        "ownership",
    )
    out = join_on_key(left, county_profile_by_key(territory), ieee_metrics(cells))
    out = join_state(out, storm_rollup(storms, names))
    return out.select(
        "data_year",
        "utility_number",
        "utility_name",
        "state",
        "ownership",
        "county_count",
        "counties_served",
        "saidi_minutes",
        "saifi_interruptions",
        "caidi_minutes",
        "storm_event_count",
        "primary_storm_type",
        "total_property_damage_usd",
        "total_crop_damage_usd",
    )


def _sources(spark: SparkSession, data_dir: str):
    return (
        _t(spark, data_dir, "utility_roster"),
        _t(spark, data_dir, "service_territory"),
        _t(spark, data_dir, "reliability_cells"),
        _t(spark, data_dir, "storm_events"),
        _t(spark, data_dir, "state_codes"),
    )


# ---------------------------------------------------------------- jobs


def write_training_table(df: DataFrame, path: str) -> dict:
    """Write the table as a headed CSV folder (overwriting) and report its row
    count and rows per label, counted on the written files."""
    spark = df.sparkSession
    csv_sink(df, path)
    written = read_back(spark, path, TRAINING_SCHEMA)
    per_label = {r[TARGET]: r["rows"] for r in class_distribution(written).collect()}
    report = {"path": path, "rows": sum(per_label.values()), "rows_per_label": per_label}
    LOG.info("training table: %s", report)
    return report


def store_training_table(unlabelled: DataFrame, path: str) -> DataFrame:
    """Label the joined, filled rows, write them to ``path`` and return the written table.

    The rows are written to the shared folder first, so the cutoffs and the
    labelled output read them instead of repeating the joins, and a lost
    executor does not send the job back to the sources.
    """
    write_training_table(labelled(unlabelled), path)
    return read_back(unlabelled.sparkSession, path, TRAINING_SCHEMA)


def labelled(unlabelled: DataFrame) -> DataFrame:
    """The labelled training rows, with the joined, filled rows written to the
    shared folder first so the cutoffs and the labels read them once each."""
    return risk_label(materialize(unlabelled, "training_rows")).select(*TRAINING_COLUMNS)


def labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled training rows of the tables in ``data_dir``."""
    return labelled(unlabelled_rows(*_sources(spark, data_dir)))


def training_table(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Build the labelled training table, write it as CSV to ``path`` (by default a
    new folder), report its label counts, and return the written table."""
    return store_training_table(unlabelled_rows(*_sources(spark, data_dir)), path or run_folder(spark, "training_table"))


def store_wide_profile(profile: DataFrame, path: str) -> DataFrame:
    """Write a wide profile as CSV, report its row count and return the written table."""
    csv_sink(profile, path)
    out = read_back(profile.sparkSession, path, PROFILE_SCHEMA)
    LOG.info("wide profile: %d rows at %s", out.count(), path)
    return out


def wide_profile(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Build the wide utility profile, write it as CSV to ``path`` (by default a
    new folder), report its row count, and return the written table."""
    roster, territory, cells, storms, _ = _sources(spark, data_dir)
    return store_wide_profile(build_wide_profile(roster, territory, cells, storms), path or run_folder(spark, "wide_profile"))


def training_from_files(
    spark: SparkSession,
    roster_books: str,
    territory_books: str,
    reliability_books: str,
    storm_csv: str,
    codes: DataFrame,
    table_path: str,
    profile_path: str,
) -> DataFrame:
    """Build the training table and the wide profile from raw workbooks and storm CSV files.

    Each source is a file or a folder of files. A missing source, sheet or
    named column is an error. The files are decoded once: both tables read the rows from the
    shared folder, and of the storms only their sums. Writes both as CSV to the given paths, replacing what
    is there, and returns the written training table.
    """
    roster = materialize(workbook_scan(spark, roster_books, "States", 1, ROSTER_COLUMNS), "roster")
    territory = materialize(workbook_scan(spark, territory_books, "Counties_States", 0, TERRITORY_COLUMNS), "territory")
    cells = materialize(reliability_sheet(spark, reliability_books), "reliability")
    storms = materialize(storm_sums(csv_scan(spark, storm_csv, STORM_COLUMNS)), "storm_sums")
    store_wide_profile(build_wide_profile(roster, territory, cells, storms), profile_path)
    return store_training_table(unlabelled_rows(roster, territory, cells, storms, codes), table_path)


# ---------------------------------------------------------------- queries


def county_count_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counties per clean utility and state of the service territory."""
    return county_count(_t(spark, data_dir, "service_territory"))


def counties_served_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sorted county list per clean utility and state."""
    return county_profile(_t(spark, data_dir, "service_territory")).select(
        "utility_number", "state", "counties_served"
    )


def storm_rollup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Storm totals per state code."""
    return storm_rollup(_t(spark, data_dir, "storm_events"), _t(spark, data_dir, "state_codes"))


def mode_smallest_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commonest storm type per state code."""
    return mode_smallest(_t(spark, data_dir, "storm_events"), _t(spark, data_dir, "state_codes"))


def storm_state_rejects_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Storm rows whose state maps to no code, per raw state text."""
    return storm_state_rejects(_t(spark, data_dir, "storm_events"), _t(spark, data_dir, "state_codes"))


def clean_key_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster keys beside their cleaned form."""
    return _t(spark, data_dir, "utility_roster").select(
        "utility_number",
        "state",
        clean_key("utility_number").alias("utility_number_clean"),
        clean_key("state").alias("state_clean"),
    )


def state_code_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Storm state names beside their postal codes."""
    return state_code_column(_t(spark, data_dir, "storm_events"), _t(spark, data_dir, "state_codes"))


def state_code_or_original_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Storm state names through the six-name map, unknown names unchanged."""
    return _t(spark, data_dir, "storm_events").select("state", state_code_or_original("state").alias("state_out"))


def parse_amount_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Storm damage texts beside their dollar amounts."""
    return _t(spark, data_dir, "storm_events").select(
        "damage_property",
        "damage_crops",
        parse_amount("damage_property").alias("damage_property_usd"),
        parse_amount("damage_crops").alias("damage_crops_usd"),
    )


def to_number_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lenient numbers of the pre-joined table's numeric text columns."""
    cols = ("county_count", "ieee_saidi", "other_saidi", "damage_property_usd", "damage_crops_usd")
    return _t(spark, data_dir, "merged_outages").select("row_seq", *[to_number(c).alias(c) for c in cols])


def prefer_non_null_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reliability metrics per sheet row, IEEE unless missing."""
    return preferred_metrics(_t(spark, data_dir, "reliability_cells"))


def workbook_scan_positional_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reliability sheet data rows as named raw text columns."""
    return positional_columns(_t(spark, data_dir, "reliability_cells"))


def drop_missing_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster rows that carry a data year."""
    return drop_missing(_t(spark, data_dir, "utility_roster"))


def conform_columns_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The roster in canonical shape."""
    return conform_columns(_t(spark, data_dir, "utility_roster"))


def join_entity_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster joined to county counts and reliability metrics."""
    roster, territory, cells, _, _ = _sources(spark, data_dir)
    return entity_rows(roster, territory, cells).withColumn("county_count", F.col("county_count").cast("bigint"))


def join_state_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster rows with their state's whole storm totals."""
    roster, _, _, storms, codes = _sources(spark, data_dir)
    return join_state(conform_columns(roster), storm_rollup(storms, codes)).select(
        "utility_number",
        "utility_name",
        "state",
        "ownership",
        "storm_event_count",
        "primary_storm_type",
        "total_property_damage_usd",
        "total_crop_damage_usd",
    )


def fill_defaults_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training table before labelling."""
    return unlabelled_rows(*_sources(spark, data_dir))


def risk_cutoffs_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three risk cutoffs over the unlabelled training rows."""
    return risk_cutoffs(materialize(unlabelled_rows(*_sources(spark, data_dir)), "training_rows"))


def class_distribution_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows per label, with the total."""
    return class_distribution(labelled_rows(spark, data_dir))


def high_risk_utilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows labelled high risk (cutoffs over the whole table)."""
    return (
        labelled_rows(spark, data_dir)
        .where(F.col(TARGET) == 1)
        .select(
            "utility_number",
            "utility_name",
            "state",
            "saidi_minutes",
            "storm_event_count",
            "total_property_damage_usd",
        )
    )


def risk_by_state_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and high-risk share per state of the training table."""
    return risk_by_state(labelled_rows(spark, data_dir))


def storm_type_profile(storms: DataFrame, codes: DataFrame) -> DataFrame:
    """Per state code and exact event type: storm rows, rows with an id,
    distinct ids, and parsed property and crop damage.

    Shows which storm types drive each state's totals in the rollup: summed
    over types, rows with an id and damages equal the state's rollup values.
    """
    coded = coded_storms(storms, codes)
    per_id = coded.groupBy("state", "event_type", "event_id").agg(
        F.count(F.lit(1)).alias("_n"), money_sum("property_usd").alias("_p"), money_sum("crops_usd").alias("_c")
    )
    return per_id.groupBy("state", "event_type").agg(
        F.sum("_n").alias("storm_rows"),
        F.coalesce(F.sum(F.when(F.col("event_id").isNotNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("id_rows"),
        F.count("event_id").alias("distinct_ids"),
        dollars(money_total("_p")).alias("property_damage_usd"),
        dollars(money_total("_c")).alias("crop_damage_usd"),
    )


def storm_type_profile_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Storm rows, ids and damages per state code and event type."""
    return storm_type_profile(_t(spark, data_dir, "storm_events"), _t(spark, data_dir, "state_codes"))
