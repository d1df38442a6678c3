"""The training-table queries against DuckDB statements of the same rules."""

import pytest

from gridrisk.plans import training as plans
from gridrisk.plans import training_sql as sql
from tests.conftest import assert_same_rows, duck

CASES = [
    (plans.county_count_query, sql.COUNTY_COUNT_SQL),
    (plans.counties_served_query, sql.COUNTIES_SERVED_SQL),
    (plans.storm_rollup_query, sql.STORM_ROLLUP_SQL),
    (plans.mode_smallest_query, sql.MODE_SMALLEST_SQL),
    (plans.storm_state_rejects_query, sql.STORM_STATE_REJECTS_SQL),
    (plans.clean_key_query, sql.CLEAN_KEY_SQL),
    (plans.state_code_query, sql.STATE_CODE_SQL),
    (plans.state_code_or_original_query, sql.STATE_CODE_OR_ORIGINAL_SQL),
    (plans.parse_amount_query, sql.PARSE_AMOUNT_SQL),
    (plans.to_number_query, sql.TO_NUMBER_SQL),
    (plans.prefer_non_null_query, sql.PREFER_NON_NULL_SQL),
    (plans.workbook_scan_positional_query, sql.WORKBOOK_SCAN_POSITIONAL_SQL),
    (plans.drop_missing_query, sql.DROP_MISSING_SQL),
    (plans.conform_columns_query, sql.CONFORM_COLUMNS_SQL),
    (plans.join_entity_query, sql.JOIN_ENTITY_SQL),
    (plans.join_state_query, sql.JOIN_STATE_SQL),
    (plans.fill_defaults_query, sql.FILL_DEFAULTS_SQL),
    (plans.risk_cutoffs_query, sql.RISK_CUTOFFS_SQL),
    (plans.class_distribution_query, sql.CLASS_DISTRIBUTION_SQL),
    (plans.high_risk_utilities, sql.HIGH_RISK_UTILITIES_SQL),
    (plans.risk_by_state_query, sql.RISK_BY_STATE_SQL),
    (plans.training_table, sql.TRAINING_TABLE_SQL),
    (plans.wide_profile, sql.WIDE_PROFILE_SQL),
    (plans.storm_type_profile_query, sql.STORM_TYPE_PROFILE_SQL),
]


@pytest.mark.parametrize("query,statement", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, query, statement, scale):
    from tests.conftest import data_dir

    d = data_dir(scale)
    assert_same_rows(query(spark, d), duck(d), statement)
