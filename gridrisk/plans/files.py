"""Writing tables as CSV folders that read back exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridrisk.session import run_folder
from gridrisk.sources.csv import csv_sink, read_back
from gridrisk.sources.tables import read_table

STORM_TEXT_COLUMNS = ("event_id", "state", "event_type", "damage_property", "damage_crops", "event_narrative")


def csv_sink_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the storm events (text columns) as a headed CSV folder in a new
    nested folder, write again over it, and return the rows read back."""
    storms = read_table(spark, data_dir, "storm_events").select(*STORM_TEXT_COLUMNS)
    path = f"{run_folder(spark, 'csv_sink')}/nested/storm_events"
    csv_sink(storms, path)
    csv_sink(storms, path)
    return read_back(spark, path)
