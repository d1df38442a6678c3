"""Parsing raw scoring requests. Bodies here are made up for the test."""

from gridrisk.operators.requests import coerce_requests

FULL = (
    '{"state": "TX", "ownership": "Municipal", "primary_storm_type": "Hail", "storm_event_count": "12", '
    '"total_property_damage_usd": 100, "total_crop_damage_usd": 5, "county_count": 3, "saidi_minutes": "105.5", '
    '"saifi_interruptions": 1.2, "caidi_minutes": " 80 ", "population_served": "nan"}'
)


def run(spark, rows):
    df = spark.createDataFrame(rows, "request_id bigint, content_type string, body string")
    return {r["request_id"]: r for r in coerce_requests(df).collect()}


def test_json_and_form(spark):
    form = (
        "state=New+York&ownership=Investor%20Owned&primary_storm_type=Flood&storm_event_count=1e2"
        "&total_property_damage_usd=-5&total_crop_damage_usd=0&county_count=7&saidi_minutes=.5"
        "&saifi_interruptions=2&caidi_minutes=3&population_served=4&extra=1&state=XX"
    )
    got = run(
        spark,
        [
            (1, "application/json", FULL),
            (2, "application/x-www-form-urlencoded", form),
        ],
    )
    a = got[1]
    assert (a["state"], a["storm_event_count"], a["saidi_minutes"], a["caidi_minutes"]) == ("TX", 12.0, 105.5, 80.0)
    assert a["population_served"] is None and a["errors"] == []
    b = got[2]
    assert (b["state"], b["ownership"], b["storm_event_count"], b["saidi_minutes"]) == ("New York", "Investor Owned", 100.0, 0.5)
    assert b["errors"] == []


def test_rejects(spark):
    bad_number = FULL.replace('"county_count": 3', '"county_count": "abc"')
    null_number = FULL.replace('"county_count": 3', '"county_count": null')
    empty_number = FULL.replace('"county_count": 3', '"county_count": ""')
    missing = FULL.replace('"state": "TX", ', "")
    suffixed = FULL.replace('"county_count": 3', '"county_count": "1.5M"')
    got = run(
        spark,
        [
            (1, "application/json", bad_number),
            (2, "application/json", null_number),
            (3, "application/json", empty_number),
            (4, "application/json", missing),
            (5, "application/json", FULL[:40]),
            (6, "application/json", ""),
            (7, "application/json", None),
            (8, "application/x-www-form-urlencoded", ""),
            (9, "application/json", suffixed),
            (10, "application/json", FULL.replace('"state": "TX"', '"state": null')),
        ],
    )
    for i in range(1, 10):
        assert got[i]["errors"], i
    assert got[5]["state"] is None
    assert got[10]["errors"] == [] and got[10]["state"] is None


def test_strict_bodies(spark):
    # Made-up request bodies.
    bodies = ['{"state": "TX"} junk', '{"state": "TX"}{"state": "NY"}', "{'state': 'TX'}", '{"state": "TX"}]', ' {"state": "TX"} ']
    rows = [(i, "application/json", b) for i, b in enumerate(bodies)]
    rows.append((9, "application/x-www-form-urlencoded", "ownership=100%&state=a%20b"))
    got = {r.request_id: r for r in coerce_requests(spark.createDataFrame(rows, "request_id long, content_type string, body string")).collect()}
    assert [got[i].state for i in range(5)] == [None, None, None, None, "TX"]
    assert (got[9].ownership, got[9].state) == ("100%", "a b")
