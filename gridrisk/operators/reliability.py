"""The reliability sheet, addressed by cell position."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridrisk.functions import clean_key, prefer_non_null, to_number

# Rows 0-2 of the sheet are a title and two header rows.
HEADER_ROWS = 3

# 0-based cell positions of the columns the jobs read.
RELIABILITY_POSITIONS = {
    "utility_number": 1,
    "state": 3,
    "ieee_saidi": 5,
    "ieee_saifi": 6,
    "ieee_caidi": 7,
    "ieee_customers": 14,
    "other_saidi": 17,
    "other_saifi": 18,
    "other_caidi": 19,
    "other_customers": 23,
}

# Which metric each (IEEE, other-standard) pair of cells gives.
METRIC_PAIRS = {
    "saidi_minutes": ("ieee_saidi", "other_saidi"),
    "saifi_interruptions": ("ieee_saifi", "other_saifi"),
    "caidi_minutes": ("ieee_caidi", "other_caidi"),
    "population_served": ("ieee_customers", "other_customers"),
}


def positional_columns(
    cells: DataFrame, positions: dict[str, int] = RELIABILITY_POSITIONS, skip: int = HEADER_ROWS
) -> DataFrame:
    """Data rows (``row_no >= skip``) as named raw text columns.

    A null cell or a position past the end of the row gives null.
    """
    return cells.where(F.col("row_no") >= skip).select(
        "row_no", *[F.get("cells", i).alias(name) for name, i in positions.items()]
    )


def preferred_metrics(cells: DataFrame) -> DataFrame:
    """Per data row: each metric from IEEE unless missing, else other-standard."""
    raw = positional_columns(cells)
    return raw.select(
        "row_no",
        *[prefer_non_null(to_number(a), to_number(b)).alias(name) for name, (a, b) in METRIC_PAIRS.items()],
    )


def reliability_metrics(cells: DataFrame) -> DataFrame:
    """Clean key plus the four preferred metrics, one row per data row."""
    raw = positional_columns(cells)
    return raw.select(
        clean_key("utility_number").alias("utility_number"),
        clean_key("state").alias("state"),
        *[prefer_non_null(to_number(a), to_number(b)).alias(name) for name, (a, b) in METRIC_PAIRS.items()],
    )


def ieee_metrics(cells: DataFrame) -> DataFrame:
    """Clean key plus the IEEE SAIDI, SAIFI and CAIDI numbers (no fallback)."""
    raw = positional_columns(cells)
    return raw.select(
        clean_key("utility_number").alias("utility_number"),
        clean_key("state").alias("state"),
        to_number("ieee_saidi").alias("saidi_minutes"),
        to_number("ieee_saifi").alias("saifi_interruptions"),
        to_number("ieee_caidi").alias("caidi_minutes"),
    )
