"""Column names shared by the jobs.

Identifiers stay text everywhere: a leading zero makes a different utility.
"""

from __future__ import annotations

# The entity key: one utility in one state.
KEY = ("utility_number", "state")

# Model inputs, in model order.
NUMERIC_FEATURES = (
    "storm_event_count",
    "total_property_damage_usd",
    "total_crop_damage_usd",
    "county_count",
    "saidi_minutes",
    "saifi_interruptions",
    "caidi_minutes",
    "population_served",
)
CATEGORICAL_FEATURES = ("state", "ownership", "primary_storm_type")
MODEL_INPUTS = CATEGORICAL_FEATURES + NUMERIC_FEATURES
TARGET = "outage_risk"
SEED = 42

# Columns of a labelled training table, in output order.
TRAINING_COLUMNS = (
    "utility_number",
    "utility_name",
    "state",
    "ownership",
    "county_count",
    "saidi_minutes",
    "saifi_interruptions",
    "caidi_minutes",
    "population_served",
    "storm_event_count",
    "primary_storm_type",
    "total_property_damage_usd",
    "total_crop_damage_usd",
    TARGET,
)

# Text a result row carries for each predicted class.
HIGH_RISK_TEXT = "High outage risk"
LOW_RISK_TEXT = "Lower outage risk"

UNKNOWN = "Unknown"
