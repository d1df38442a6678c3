"""Reports about utilities, on small tables with expected rows written by hand."""

from gridrisk.plans import training

ROSTER = "data_year string, utility_number string, utility_name string, state string, ownership string"
STORMS = "event_id string, state string, event_type string, damage_property string, damage_crops string"


def cells_of(spark, *rows):
    """Sheet rows from (year, utility, state, IEEE SAIDI, other SAIDI)."""
    made = []
    for i, (year, utility, state, ieee, other) in enumerate(rows):
        cells = [None] * 24
        cells[0], cells[1], cells[3], cells[5], cells[17] = year, utility, state, ieee, other
        made.append((i + 3, cells))
    return spark.createDataFrame([(0, ["title"]), *made], "row_no bigint, cells array<string>")


def test_amounts_of_any_size_count_in_storm_totals(spark):
    storms = spark.createDataFrame(
        [("1", "Texas", "Hail", "1e33", "0.0000001"), ("2", "Texas", "Hail", "1K", "0.0000001"), ("3", "Iowa", "Hail", "0.1", "0.2")], STORMS
    )
    codes = spark.createDataFrame([("TEXAS", "TX"), ("IOWA", "IA")], "state_name string, state_code string")
    got = {r.state: (r.total_property_damage_usd, r.total_crop_damage_usd) for r in training.storm_rollup(storms, codes).collect()}
    assert got == {"TX": (1e33, 2e-7), "IA": (0.1, 0.2)}
