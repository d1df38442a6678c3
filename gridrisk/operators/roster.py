"""The utility roster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridrisk.functions import clean_key


def drop_missing(df: DataFrame, column: str = "data_year") -> DataFrame:
    """Keep rows whose ``column`` is not null (empty text is not missing)."""
    return df.where(F.col(column).isNotNull())


def conform_columns(roster: DataFrame) -> DataFrame:
    """Dated roster rows with clean keys, in join order.

    Keys lose surrounding whitespace only; name and ownership stay as given;
    ``data_year`` is dropped; repeated rows stay repeated.
    """
    return drop_missing(roster).select(
        clean_key("utility_number").alias("utility_number"),
        "utility_name",
        clean_key("state").alias("state"),
        "ownership",
    )
