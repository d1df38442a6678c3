"""Aggregations and labels on small tables built here."""

from gridrisk.operators import prejoined as pj
from gridrisk.operators.labels import risk_cutoffs, risk_label
from gridrisk.operators.storms import mode_smallest, storm_rollup, storm_sums
from gridrisk.operators.territory import county_count, county_profile

MERGED = (
    "row_seq bigint, utility_number string, utility_name string, state string, ownership string, "
    "county_count string, ieee_saidi string, ieee_saifi string, ieee_caidi string, other_saidi string, "
    "other_saifi string, other_caidi string, event_id string, event_type string, damage_property_usd string, "
    "damage_crops_usd string"
)


def merged_rows(spark, rows):
    full = []
    for i, r in enumerate(rows):
        base = {"row_seq": i, "utility_number": "1", "state": "TX"}
        base.update(r)
        full.append(tuple(base.get(c.split()[0]) for c in MERGED.split(", ")))
    return spark.createDataFrame(full, MERGED)


def test_counties(spark):
    t = spark.createDataFrame(
        [("1", "TX", "b"), ("1 ", "TX", "a"), ("1", "TX", None), ("1", " TX", "a"), ("2", "NY", None)],
        "utility_number string, state string, county string",
    )
    got = {(r[0], r[1]): (r[2], r[3]) for r in county_profile(t).collect()}
    assert got == {("1", "TX"): (3, "a; a; b"), ("2", "NY"): (0, "")}
    assert {(r[0], r[1]): r[2] for r in county_count(t).collect()} == {("1", "TX"): 3, ("2", "NY"): 0}


def test_mode_smallest_and_rollup(spark):
    storms = spark.createDataFrame(
        [
            ("1", "Texas", "Wind", "1K", "0"),
            ("2", "TEXAS", "Hail", "2K", None),
            ("2", "texas", "Hail", ".", "1M"),
            (None, "Texas", "Wind", "3K", "x"),
            ("5", " Texas", "Wind", "9K", "9K"),
            ("6", "Iowa", None, None, None),
        ],
        "event_id string, state string, event_type string, damage_property string, damage_crops string",
    )
    codes = spark.createDataFrame([("TEXAS", "TX"), ("IOWA", "IA")], "state_name string, state_code string")
    modes = {r[0]: (r[1], r[2]) for r in mode_smallest(storms, codes).collect()}
    assert modes == {"TX": ("Hail", 2), "IA": ("Unknown", 0)}
    roll = {r[0]: tuple(r[1:]) for r in storm_rollup(storms, codes).collect()}
    assert roll["TX"] == (3, "Hail", 6000.0, 1e6)
    assert roll["IA"] == (1, "Unknown", 0.0, 0.0)


def test_stored_sums_give_every_rollup(spark):
    storms = spark.createDataFrame(
        [
            ("1", "Texas", "Wind", "1K", "0"),
            ("1", "TEXAS", "Hail", "0.0000001", None),
            ("2", "Tejas", "Hail", "7e15B", "1M"),
            (None, "Texas", "Wind", "3K", "x"),
            ("3", "TEXAS", "Hail", "", "2"),
            ("4", "Iowa", None, None, None),
            ("5", " Texas", "Wind", "9K", "9K"),
            ("6", None, "Wind", "9K", "9K"),
            ("7", "Texas", None, "1", None),
        ]
        + [("8", "texas", "", "1", "1")] * 2,
        "event_id string, state string, event_type string, damage_property string, damage_crops string",
    )
    codes = spark.createDataFrame([("TEXAS", "TX"), ("TEJAS", "TX"), ("IOWA", "IA")], "state_name string, state_code string")
    sums = storm_sums(storms)
    assert {(r.state, r.event_type): r._rows for r in sums.where("state in ('Texas', 'texas')").collect()} == {
        ("Texas", "Wind"): 2,
        ("Texas", None): 1,
        ("texas", ""): 2,
    }
    for lookup in (codes, {"TEXAS": "TX"}):
        assert sorted(storm_rollup(sums, lookup).collect()) == sorted(storm_rollup(storms, lookup).collect())
    assert storm_rollup(sums, codes).where("state = 'TX'").first()[1:3] == (7, "Hail")
    assert storm_rollup(storm_sums(storms.limit(0)), codes).isEmpty()


def test_first_non_empty(spark):
    m = merged_rows(
        spark,
        [
            {"utility_name": None, "ownership": "."},
            {"utility_name": ".", "ownership": None},
            {"utility_name": "X", "ownership": None},
            {"utility_name": "Y", "ownership": None},
            {"utility_number": "2", "utility_name": None},
        ],
    )
    got = {r[0]: (r[2], r[3]) for r in pj.first_non_empty(m).collect()}
    assert got == {"1": ("X", "."), "2": (None, None)}


def test_floored_max(spark):
    m = merged_rows(spark, [{"county_count": "-5", "ieee_saidi": "0", "other_saidi": "-2"}, {"county_count": "-2"}])
    r = pj.floored_max(m).first()
    assert (r["county_count"], r["saidi_minutes"]) == (0.0, 0.0)


def test_first_row_per_event(spark):
    m = merged_rows(
        spark,
        [
            {"event_id": "1", "damage_property_usd": None},
            {"event_id": " 1 ", "damage_property_usd": "50"},
            {"event_id": "2", "damage_property_usd": "7"},
            {"event_id": " ", "damage_property_usd": "99"},
            {"utility_number": "9", "event_id": None},
        ],
    )
    totals = {r[0]: r[2] for r in pj.sum_first_per_event(m).collect()}
    counts = {r[0]: r[2] for r in pj.distinct_events(m).collect()}
    assert totals == {"1": 7.0, "9": 0.0}
    assert counts == {"1": 2, "9": 0}
    # Appending a copy of a row changes neither.
    again = m.unionByName(m.limit(1).withColumn("row_seq", m.row_seq + 100))
    assert {r[0]: r[2] for r in pj.distinct_events(again).collect()} == counts


def test_mode_first_seen(spark):
    m = merged_rows(spark, [{"event_type": t} for t in ("Wind", "Hail", " Hail", "Wind ", None, "")])
    assert pj.mode_first_seen(m).first()["primary_storm_type"] == "Wind"


def test_cutoffs_and_labels(spark):
    df = spark.createDataFrame(
        [(0.0, 1.0, 0.0), (1.0, 2.0, 0.0), (2.0, 3.0, 0.0), (3.0, 10.0, 0.0), (10.0, 0.0, 0.0)],
        "saidi_minutes double, storm_event_count double, total_property_damage_usd double",
    )
    c = risk_cutoffs(df).first()
    assert c["saidi_cutoff"] == 2.5
    assert c["storm_cutoff"] == 3.0
    zero = spark.createDataFrame([(0.0, 0.0, 0.0)] * 3, df.schema)
    assert [r["outage_risk"] for r in risk_label(zero).collect()] == [1, 1, 1]
    assert risk_cutoffs(zero).first()["saidi_cutoff"] is None


def test_percentile_example(spark):
    df = spark.createDataFrame([(float(x),) for x in (1, 2, 3, 10)], "storm_event_count double")
    df = df.selectExpr("0.0 AS saidi_minutes", "storm_event_count", "0.0 AS total_property_damage_usd")
    assert risk_cutoffs(df).first()["storm_cutoff"] == 4.75
