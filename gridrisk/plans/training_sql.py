"""DuckDB statements stating what the training-table queries return.

They read the raw tables by name and restate each rule independently of the
Spark code; tests run both and compare.
"""

from __future__ import annotations

from gridrisk.plans.sqltext import amount, number, strip

COUNTY_COUNT_SQL = f"""
SELECT {strip('utility_number')} AS utility_number, {strip('state')} AS state, count(county) AS county_count
FROM service_territory GROUP BY ALL
"""

COUNTIES_SERVED_SQL = f"""
SELECT {strip('utility_number')} AS utility_number, {strip('state')} AS state,
       coalesce(string_agg(county, '; ' ORDER BY county), '') AS counties_served
FROM service_territory GROUP BY ALL
"""

_CODED_STORMS = f"""
SELECT c.state_code AS state, e.event_id, e.event_type,
       {amount('e.damage_property')} AS p, {amount('e.damage_crops')} AS c
FROM storm_events e JOIN state_codes c ON upper(e.state) = c.state_name
"""

_MODE_SMALLEST = """
SELECT state, event_type, n FROM (
  SELECT state, event_type, n, row_number() OVER (PARTITION BY state ORDER BY n DESC, event_type) AS rn
  FROM (SELECT state, event_type, count(*) AS n FROM coded WHERE event_type IS NOT NULL GROUP BY ALL)
) WHERE rn = 1
"""

_ROLLUP = """
SELECT a.state, a.storm_event_count, coalesce(m.event_type, 'Unknown') AS primary_storm_type,
       a.p AS total_property_damage_usd, a.c AS total_crop_damage_usd
FROM (SELECT state, count(event_id) AS storm_event_count, CAST(sum(CAST(p AS DECIMAL(38,6))) AS DOUBLE) AS p, CAST(sum(CAST(c AS DECIMAL(38,6))) AS DOUBLE) AS c FROM coded GROUP BY ALL) a
LEFT JOIN mode_smallest m USING (state)
"""

STORM_ROLLUP_SQL = f"""
WITH coded AS ({_CODED_STORMS}), mode_smallest AS ({_MODE_SMALLEST})
{_ROLLUP}
"""

MODE_SMALLEST_SQL = f"""
WITH coded AS ({_CODED_STORMS}), mode_smallest AS ({_MODE_SMALLEST})
SELECT s.state, coalesce(m.event_type, 'Unknown') AS primary_storm_type, coalesce(m.n, 0) AS type_rows
FROM (SELECT DISTINCT state FROM coded) s LEFT JOIN mode_smallest m USING (state)
"""

STORM_STATE_REJECTS_SQL = f"""
SELECT e.state, count(*) AS "rows", CAST(sum(CAST({amount('e.damage_property')} AS DECIMAL(38,6))) AS DOUBLE) AS property_damage_usd
FROM storm_events e LEFT JOIN state_codes c ON upper(e.state) = c.state_name
WHERE c.state_code IS NULL GROUP BY e.state
"""

CLEAN_KEY_SQL = f"""
SELECT utility_number, state, {strip('utility_number')} AS utility_number_clean, {strip('state')} AS state_clean
FROM utility_roster
"""

STATE_CODE_SQL = """
SELECT e.state, c.state_code FROM storm_events e LEFT JOIN state_codes c ON upper(e.state) = c.state_name
"""

STATE_CODE_OR_ORIGINAL_SQL = """
SELECT state, CASE upper(state) WHEN 'ALABAMA' THEN 'AL' WHEN 'CALIFORNIA' THEN 'CA' WHEN 'FLORIDA' THEN 'FL'
  WHEN 'ILLINOIS' THEN 'IL' WHEN 'NEW YORK' THEN 'NY' WHEN 'TEXAS' THEN 'TX' ELSE state END AS state_out
FROM storm_events
"""

PARSE_AMOUNT_SQL = f"""
SELECT damage_property, damage_crops, {amount('damage_property')} AS damage_property_usd,
       {amount('damage_crops')} AS damage_crops_usd
FROM storm_events
"""

TO_NUMBER_SQL = f"""
SELECT row_seq, {number('county_count')} AS county_count, {number('ieee_saidi')} AS ieee_saidi,
       {number('other_saidi')} AS other_saidi, {number('damage_property_usd')} AS damage_property_usd,
       {number('damage_crops_usd')} AS damage_crops_usd
FROM merged_outages
"""

# Cells are 1-based lists in DuckDB: position p of the sheet is cells[p + 1].
_RELIABILITY = f"""
SELECT row_no, {strip('cells[2]')} AS utility_number, {strip('cells[4]')} AS state,
       coalesce({number('cells[6]')}, {number('cells[18]')}) AS saidi_minutes,
       coalesce({number('cells[7]')}, {number('cells[19]')}) AS saifi_interruptions,
       coalesce({number('cells[8]')}, {number('cells[20]')}) AS caidi_minutes,
       coalesce({number('cells[15]')}, {number('cells[24]')}) AS population_served
FROM reliability_cells WHERE row_no >= 3
"""

PREFER_NON_NULL_SQL = f"""
SELECT row_no, saidi_minutes, saifi_interruptions, caidi_minutes, population_served FROM ({_RELIABILITY})
"""

WORKBOOK_SCAN_POSITIONAL_SQL = """
SELECT row_no, cells[2] AS utility_number, cells[4] AS state, cells[6] AS ieee_saidi, cells[7] AS ieee_saifi,
       cells[8] AS ieee_caidi, cells[15] AS ieee_customers, cells[18] AS other_saidi, cells[19] AS other_saifi,
       cells[20] AS other_caidi, cells[24] AS other_customers
FROM reliability_cells WHERE row_no >= 3
"""

DROP_MISSING_SQL = "SELECT * FROM utility_roster WHERE data_year IS NOT NULL"

_CONFORMED = f"""
SELECT {strip('utility_number')} AS utility_number, utility_name, {strip('state')} AS state, ownership
FROM utility_roster WHERE data_year IS NOT NULL
"""

CONFORM_COLUMNS_SQL = _CONFORMED

_ENTITY = f"""
SELECT r.utility_number, r.utility_name, r.state, r.ownership, cc.county_count,
       rel.saidi_minutes, rel.saifi_interruptions, rel.caidi_minutes, rel.population_served
FROM ({_CONFORMED}) r
LEFT JOIN ({COUNTY_COUNT_SQL}) cc
  ON r.utility_number IS NOT DISTINCT FROM cc.utility_number AND r.state IS NOT DISTINCT FROM cc.state
LEFT JOIN ({_RELIABILITY}) rel
  ON r.utility_number IS NOT DISTINCT FROM rel.utility_number AND r.state IS NOT DISTINCT FROM rel.state
"""

JOIN_ENTITY_SQL = _ENTITY

JOIN_STATE_SQL = f"""
WITH coded AS ({_CODED_STORMS}), mode_smallest AS ({_MODE_SMALLEST}), rollup AS ({_ROLLUP})
SELECT r.utility_number, r.utility_name, r.state, r.ownership, s.storm_event_count, s.primary_storm_type,
       s.total_property_damage_usd, s.total_crop_damage_usd
FROM ({_CONFORMED}) r LEFT JOIN rollup s ON r.state = s.state
"""

_FILLED = f"""
SELECT e.utility_number, e.utility_name, e.state, coalesce(e.ownership, 'Unknown') AS ownership,
       coalesce(CAST(e.county_count AS DOUBLE), 0.0) AS county_count,
       coalesce(e.saidi_minutes, 0.0) AS saidi_minutes,
       coalesce(e.saifi_interruptions, 0.0) AS saifi_interruptions,
       coalesce(e.caidi_minutes, 0.0) AS caidi_minutes,
       coalesce(e.population_served, 0.0) AS population_served,
       coalesce(CAST(s.storm_event_count AS DOUBLE), 0.0) AS storm_event_count,
       coalesce(s.primary_storm_type, 'Unknown') AS primary_storm_type,
       coalesce(s.total_property_damage_usd, 0.0) AS total_property_damage_usd,
       coalesce(s.total_crop_damage_usd, 0.0) AS total_crop_damage_usd
FROM ({_ENTITY}) e LEFT JOIN rollup s ON e.state = s.state
"""

_WITH_FILLED = f"""
WITH coded AS ({_CODED_STORMS}), mode_smallest AS ({_MODE_SMALLEST}), rollup AS ({_ROLLUP}),
filled AS ({_FILLED}),
cutoffs AS (
  SELECT quantile_cont(saidi_minutes, 0.5) FILTER (WHERE saidi_minutes > 0) AS saidi_cutoff,
         quantile_cont(storm_event_count, 0.75) AS storm_cutoff,
         quantile_cont(total_property_damage_usd, 0.75) AS damage_cutoff
  FROM filled
),
labelled AS (
  SELECT f.*, CASE WHEN f.saidi_minutes >= c.saidi_cutoff OR f.storm_event_count >= c.storm_cutoff
                     OR f.total_property_damage_usd >= c.damage_cutoff THEN 1 ELSE 0 END AS outage_risk
  FROM filled f, cutoffs c
)
"""

FILL_DEFAULTS_SQL = _WITH_FILLED + "SELECT * FROM filled"

RISK_CUTOFFS_SQL = _WITH_FILLED + "SELECT * FROM cutoffs"

TRAINING_TABLE_SQL = _WITH_FILLED + "SELECT * FROM labelled"

CLASS_DISTRIBUTION_SQL = (
    _WITH_FILLED
    + """
SELECT outage_risk, count(*) AS "rows", sum(count(*)) OVER () AS total
FROM labelled GROUP BY outage_risk ORDER BY outage_risk
"""
)

HIGH_RISK_UTILITIES_SQL = (
    _WITH_FILLED
    + """
SELECT utility_number, utility_name, state, saidi_minutes, storm_event_count, total_property_damage_usd
FROM labelled WHERE outage_risk = 1
"""
)

RISK_BY_STATE_SQL = (
    _WITH_FILLED
    + """
SELECT state, count(*) AS "rows", count(*) FILTER (WHERE outage_risk = 1) AS high_risk,
       count(*) FILTER (WHERE outage_risk = 1) / count(*) AS high_risk_share
FROM labelled GROUP BY state
"""
)

_WIDE_CODED = f"""
SELECT CASE upper(state) WHEN 'ALABAMA' THEN 'AL' WHEN 'ALASKA' THEN 'AK' WHEN 'ARIZONA' THEN 'AZ'
         WHEN 'ARKANSAS' THEN 'AR' WHEN 'CALIFORNIA' THEN 'CA' WHEN 'COLORADO' THEN 'CO'
         WHEN 'CONNECTICUT' THEN 'CT' WHEN 'DELAWARE' THEN 'DE' WHEN 'FLORIDA' THEN 'FL'
         WHEN 'GEORGIA' THEN 'GA' WHEN 'ILLINOIS' THEN 'IL' WHEN 'NEW YORK' THEN 'NY' WHEN 'TEXAS' THEN 'TX'
       END AS state,
       event_id, event_type, {amount('damage_property')} AS p, {amount('damage_crops')} AS c
FROM storm_events
"""

WIDE_PROFILE_SQL = f"""
WITH coded AS (SELECT * FROM ({_WIDE_CODED}) WHERE state IS NOT NULL),
mode_smallest AS ({_MODE_SMALLEST}), rollup AS ({_ROLLUP}),
territory AS (
  SELECT {strip('utility_number')} AS utility_number, {strip('state')} AS state, count(county) AS county_count,
         coalesce(string_agg(county, '; ' ORDER BY county), '') AS counties_served
  FROM service_territory GROUP BY ALL
),
ieee AS (
  SELECT {strip('cells[2]')} AS utility_number, {strip('cells[4]')} AS state,
         {number('cells[6]')} AS saidi_minutes, {number('cells[7]')} AS saifi_interruptions,
         {number('cells[8]')} AS caidi_minutes
  FROM reliability_cells WHERE row_no >= 3
),
roster AS (
  SELECT data_year, {strip('utility_number')} AS utility_number, utility_name, {strip('state')} AS state, ownership
  FROM utility_roster WHERE data_year IS NOT NULL
)
SELECT r.data_year, r.utility_number, r.utility_name, r.state, r.ownership, t.county_count, t.counties_served,
       i.saidi_minutes, i.saifi_interruptions, i.caidi_minutes, s.storm_event_count, s.primary_storm_type,
       s.total_property_damage_usd, s.total_crop_damage_usd
FROM roster r
LEFT JOIN territory t ON r.utility_number IS NOT DISTINCT FROM t.utility_number AND r.state IS NOT DISTINCT FROM t.state
LEFT JOIN ieee i ON r.utility_number IS NOT DISTINCT FROM i.utility_number AND r.state IS NOT DISTINCT FROM i.state
LEFT JOIN rollup s ON r.state = s.state
"""

STORM_TYPE_PROFILE_SQL = f"""
WITH coded AS ({_CODED_STORMS})
SELECT state, event_type, count(*) AS storm_rows, count(event_id) AS id_rows,
       count(DISTINCT event_id) AS distinct_ids, CAST(sum(CAST(p AS DECIMAL(38,6))) AS DOUBLE) AS property_damage_usd, CAST(sum(CAST(c AS DECIMAL(38,6))) AS DOUBLE) AS crop_damage_usd
FROM coded GROUP BY state, event_type
"""
