"""Source checks, the comparison of both tables and input drift, against plain Python over whole tables."""

import bisect
import json
import math
from collections import Counter, defaultdict

import pytest

from gridrisk.operators.requests import accepted, coerce_requests
from gridrisk.plans import checks, prejoined, training
from gridrisk.schemas import CATEGORICAL_FEATURES, MODEL_INPUTS
from gridrisk.sources.tables import read_table
from tests.conftest import data_dir

SOURCES = ("utility_roster", "service_territory", "reliability_cells", "storm_events", "state_codes")


def _is_number(text):
    try:
        return math.isfinite(float(text)) and "_" not in text
    except (TypeError, ValueError):
        return False


def _bad_amount(text):
    text = (text or "").strip().upper()
    return text not in ("", ".") and not _is_number(text[:-1] if text[-1] in "KMB" else text)


def _key(number, state):
    return number and number.strip(), state and state.strip()


def _problems(rows):
    """(source, problem) to the rows that have it."""
    roster, territory, cells, storms, codes = (rows[s] for s in SOURCES)
    cells = [r for r in cells if r.row_no >= 3]
    cell = lambda r, i: r.cells[i] if r.cells and i < len(r.cells) else None
    dated = Counter(_key(r.utility_number, r.state) for r in roster if r.data_year is not None)
    counties = Counter((_key(r.utility_number, r.state), r.county) for r in territory)
    sheet = Counter(_key(cell(r, 1), cell(r, 3)) for r in cells)
    events, names = Counter(r.event_id for r in storms), {r.state_name for r in codes}
    return {
        ("utility_roster", "no year"): [r for r in roster if r.data_year is None],
        ("utility_roster", "repeated key"): [r for r in roster if r.data_year is not None and dated[_key(r.utility_number, r.state)] > 1],
        ("service_territory", "no county"): [r for r in territory if r.county is None],
        ("service_territory", "repeated county"): [r for r in territory if r.county is not None and counties[_key(r.utility_number, r.state), r.county] > 1],
        ("reliability_cells", "repeated key"): [r for r in cells if sheet[_key(cell(r, 1), cell(r, 3))] > 1],
        ("reliability_cells", "no metrics"): [r for r in cells if not any(_is_number(cell(r, i)) for i in (5, 6, 7, 14, 17, 18, 19, 23))],
        ("storm_events", "unknown state"): [r for r in storms if (r.state or "").upper() not in names],
        ("storm_events", "no event id"): [r for r in storms if r.event_id is None],
        ("storm_events", "repeated event id"): [r for r in storms if r.event_id is not None and events[r.event_id] > 1],
        ("storm_events", "bad amount"): [r for r in storms if _bad_amount(r.damage_property) or _bad_amount(r.damage_crops)],
    }


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_source_problems(spark, tmp_path, scale):
    tables = {s: read_table(spark, data_dir(scale), s) for s in SOURCES}
    rows = {s: t.collect() for s, t in tables.items()}
    totals = {s: len(r) for s, r in rows.items()} | {"reliability_cells": sum(r.row_no >= 3 for r in rows["reliability_cells"])}
    want = _problems(rows)
    found = checks.check_sources(*tables.values(), str(tmp_path / "quarantine"))
    assert {(r.source, r.problem): (r.rows, r.total) for r in found.collect()} == {k: (len(v), totals[k[0]]) for k, v in want.items()}

    aside = defaultdict(Counter)
    for r in spark.read.parquet(str(tmp_path / "quarantine")).collect():
        aside[r.source, r.problem][json.dumps(json.loads(r.row), sort_keys=True)] += 1
    plain = lambda v: v.isoformat(timespec="microseconds") if hasattr(v, "isoformat") else v
    for key, bad in want.items():
        assert aside[key] == Counter(json.dumps({k: plain(v) for k, v in r.asDict().items()}, sort_keys=True) for r in bad), key


def test_empty_sources_have_no_problems(spark, small_dir, tmp_path):
    tables = [read_table(spark, small_dir, s).limit(0) for s in SOURCES]
    found = checks.check_sources(*tables, str(tmp_path / "quarantine")).collect()
    assert len(found) == 10 and {(r.rows, r.total) for r in found} == {(0, 0)}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_both_tables_compared(spark, scale):
    original, collapsed = defaultdict(list), {}
    for r in training.labelled_rows(spark, data_dir(scale)).collect():
        original[r.utility_number, r.state].append(r.outage_risk)
    for r in prejoined.labelled(read_table(spark, data_dir(scale), "merged_outages")).collect():
        collapsed[r.utility_number, r.state] = r.outage_risk
    want = set()
    for key in original.keys() | collapsed.keys():
        a, b = max(original.get(key, []), default=None), collapsed.get(key)
        outcome = "original only" if b is None else "prejoined only" if a is None else "same" if a == b else "different"
        want.add((*key, len(original.get(key, [])), a, b, outcome))
    got = [tuple(r) for r in checks.compare_routes_query(spark, data_dir(scale)).collect()]
    assert len(got) == len(want) and set(got) == want


def _drift(requests, rows, name):
    there = lambda v: v is not None and v == v
    known, asked = ([r[name] for r in side if there(r[name])] for side in (rows, requests))
    missing = 1 - len(asked) / len(requests)
    if not known or not asked:
        return len(requests), missing, None, None
    if name in CATEGORICAL_FEATURES:
        a, b = Counter(known), Counter(asked)
        apart = sum(abs(a[x] / len(known) - b[x] / len(asked)) for x in a | b) / 2
        return len(requests), missing, sum(x not in a for x in asked) / len(asked), apart
    known, asked = sorted(known), sorted(asked)
    steps = (abs(bisect.bisect(known, x) / len(known) - bisect.bisect(asked, x) / len(asked)) for x in {*known, *asked})
    return len(requests), missing, sum(not known[0] <= x <= known[-1] for x in asked) / len(asked), max(steps)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_input_drift(spark, scale):
    rows = read_table(spark, data_dir(scale), "risk_training")
    requests = accepted(coerce_requests(read_table(spark, data_dir(scale), "score_requests"), keep=("received_at",)))
    per_day, known = defaultdict(list), rows.collect()
    for r in requests.collect():
        per_day[r.received_at.date()].append(r)
    want = {(day, name): _drift(of_day, known, name) for day, of_day in per_day.items() for name in MODEL_INPUTS}
    for source in (rows, rows.union(rows)):
        got = {tuple(r)[:2]: tuple(r)[2:] for r in checks.input_drift(requests, source).collect()}
        assert got.keys() == want.keys()
        for key in want:
            assert got[key] == pytest.approx(want[key], abs=1e-12), key


def test_drift_of_values_in_many_parts(spark):
    def table(values):
        cells = ", ".join(f"{c} {'string' if c in CATEGORICAL_FEATURES else 'double'}" for c in MODEL_INPUTS)
        made = [tuple(None if c in CATEGORICAL_FEATURES else v for c in MODEL_INPUTS) for v in values]
        return spark.createDataFrame(made, cells)

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        requests = table([3.0, 4.0, None, float("nan")]).withColumn("received_at", checks.F.lit("2026-03-01 10:00:00").cast("timestamp"))
        got = {r.input: tuple(r)[2:] for r in checks.input_drift(requests, table([1.0, 2.0, 3.0, 4.0])).collect()}
        far = {r.input: tuple(r)[2:] for r in checks.input_drift(requests, table([9.0])).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert got["saidi_minutes"] == (4, 0.5, 0.0, 0.5) and got["state"] == (4, 1.0, None, None)
    assert far["saidi_minutes"] == (4, 0.5, 1.0, 1.0)
