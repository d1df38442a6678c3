"""DuckDB statements stating what the pre-joined-table queries return."""

from __future__ import annotations

from gridrisk.plans.sqltext import number, present, strip


def _prefer_non_zero(a: str, b: str) -> str:
    return f"coalesce(CASE WHEN {number(a)} <> 0 THEN {number(a)} END, {number(b)}, 0.0)"


_ROWS = f"""
SELECT {strip('utility_number')} AS un, {strip('state')} AS st, row_seq, utility_name, ownership,
       {number('county_count')} AS county_count,
       {_prefer_non_zero('ieee_saidi', 'other_saidi')} AS saidi,
       {_prefer_non_zero('ieee_saifi', 'other_saifi')} AS saifi,
       {_prefer_non_zero('ieee_caidi', 'other_caidi')} AS caidi,
       {present('event_id')} AS ev, {present('event_type')} AS ty,
       coalesce({number('damage_property_usd')}, 0.0) AS p, coalesce({number('damage_crops_usd')}, 0.0) AS c
FROM merged_outages
"""


def _first_usable(c: str) -> str:
    return (
        f"coalesce(first({c} ORDER BY row_seq) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN ('', '.')), "
        f"max(CASE WHEN {c} = '.' THEN '.' END))"
    )


_PARTS = f"""
m AS ({_ROWS}),
entity AS (
  SELECT un, st, {_first_usable('utility_name')} AS utility_name, {_first_usable('ownership')} AS ownership,
         greatest(coalesce(max(county_count), 0.0), 0.0) AS county_count,
         greatest(coalesce(max(saidi), 0.0), 0.0) AS saidi_minutes,
         greatest(coalesce(max(saifi), 0.0), 0.0) AS saifi_interruptions,
         greatest(coalesce(max(caidi), 0.0), 0.0) AS caidi_minutes,
         count(*) AS n_rows, count(ev) AS event_rows, count(DISTINCT ev) AS distinct_events
  FROM m GROUP BY un, st
),
firsts AS (
  SELECT un, st, ev, first(p ORDER BY row_seq) AS p, first(c ORDER BY row_seq) AS c
  FROM m WHERE ev IS NOT NULL GROUP BY un, st, ev
),
totals AS (SELECT un, st, CAST(sum(CAST(p AS DECIMAL(38,6))) AS DOUBLE) AS p, CAST(sum(CAST(c AS DECIMAL(38,6))) AS DOUBLE) AS c FROM firsts GROUP BY un, st),
types AS (
  SELECT un, st, ty FROM (
    SELECT un, st, ty, row_number() OVER (PARTITION BY un, st ORDER BY n DESC, f) AS rn
    FROM (SELECT un, st, ty, count(*) AS n, min(row_seq) AS f FROM m WHERE ty IS NOT NULL GROUP BY un, st, ty)
  ) WHERE rn = 1
),
collapsed AS (
  SELECT e.un AS utility_number, e.utility_name, e.st AS state, e.ownership, e.county_count, e.saidi_minutes,
         e.saifi_interruptions, e.caidi_minutes, CAST(0.0 AS DOUBLE) AS population_served,
         CAST(e.distinct_events AS DOUBLE) AS storm_event_count, coalesce(t.ty, 'Unknown') AS primary_storm_type,
         coalesce(s.p, 0.0) AS total_property_damage_usd, coalesce(s.c, 0.0) AS total_crop_damage_usd
  FROM entity e
  LEFT JOIN totals s ON e.un IS NOT DISTINCT FROM s.un AND e.st IS NOT DISTINCT FROM s.st
  LEFT JOIN types t ON e.un IS NOT DISTINCT FROM t.un AND e.st IS NOT DISTINCT FROM t.st
),
cutoffs AS (
  SELECT quantile_cont(saidi_minutes, 0.5) FILTER (WHERE saidi_minutes > 0) AS saidi_cutoff,
         quantile_cont(storm_event_count, 0.75) AS storm_cutoff,
         quantile_cont(total_property_damage_usd, 0.75) AS damage_cutoff
  FROM collapsed
),
labelled AS (
  SELECT k.*, CASE WHEN k.saidi_minutes >= c.saidi_cutoff OR k.storm_event_count >= c.storm_cutoff
                     OR k.total_property_damage_usd >= c.damage_cutoff THEN 1 ELSE 0 END AS outage_risk
  FROM collapsed k, cutoffs c
)
"""

FIRST_NON_EMPTY_SQL = f"WITH {_PARTS} SELECT un AS utility_number, st AS state, utility_name, ownership FROM entity"

FLOORED_MAX_SQL = f"""WITH {_PARTS}
SELECT un AS utility_number, st AS state, county_count, saidi_minutes, saifi_interruptions, caidi_minutes FROM entity
"""

SUM_FIRST_PER_EVENT_SQL = f"""WITH {_PARTS}
SELECT utility_number, state, total_property_damage_usd, total_crop_damage_usd FROM collapsed
"""

DISTINCT_EVENTS_SQL = f"WITH {_PARTS} SELECT un AS utility_number, st AS state, distinct_events AS storm_event_count FROM entity"

MODE_FIRST_SEEN_SQL = f"WITH {_PARTS} SELECT utility_number, state, primary_storm_type FROM collapsed"

EVENT_REPEAT_AUDIT_SQL = f"""WITH {_PARTS}
SELECT un AS utility_number, st AS state, n_rows AS "rows", event_rows, distinct_events,
       event_rows - distinct_events AS repeated_event_rows
FROM entity
"""

PREFER_NON_ZERO_SQL = f"SELECT row_seq, saidi AS saidi_minutes, saifi AS saifi_interruptions, caidi AS caidi_minutes FROM ({_ROWS})"

COLLAPSE_PREJOINED_SQL = f"""WITH {_PARTS}
SELECT * FROM labelled
ORDER BY state ASC NULLS LAST, utility_name ASC NULLS LAST, utility_number ASC NULLS LAST
"""

RISK_LABEL_SQL = f"WITH {_PARTS} SELECT utility_number, state, outage_risk FROM labelled"

SORT_ENTITIES_SQL = f"""WITH {_PARTS}
SELECT row_number() OVER (ORDER BY state ASC NULLS LAST, utility_name ASC NULLS LAST,
                                   utility_number ASC NULLS LAST) AS position,
       utility_number, utility_name, state, outage_risk
FROM labelled
"""
