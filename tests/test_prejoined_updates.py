"""The updated pre-joined table equals one collapse of all its rows."""

from collections import Counter

import pytest

from gridrisk.operators.prejoined import collapse, collapse_parts, merge_parts, parts_of
from gridrisk.plans.prejoined import labelled
from gridrisk.schemas import TRAINING_COLUMNS
from gridrisk.sources.tables import read_table
from gridrisk.streaming import prejoined as updates
from tests.conftest import data_dir, rows_of_spark


@pytest.fixture(scope="module")
def merged(spark):
    return read_table(spark, data_dir("odd"), "merged_outages").limit(3000).cache()


def _rows(df):
    return Counter(rows_of_spark(df))


def _want(rows):
    return _rows(labelled(rows).select(*TRAINING_COLUMNS))


def test_merged_halves_equal_one_run(spark, merged):
    halves = [parts_of(merged.where(f"row_seq % 2 = {k}")) for k in (1, 0)]
    assert _rows(collapse_parts(merge_parts(*halves))) == _rows(collapse(merged))


def test_batches_in_any_order(spark, merged, tmp_path, monkeypatch):
    monkeypatch.setattr(updates, "MERGED_AT_ONCE", 2)
    home = str(tmp_path / "table")
    with pytest.raises(FileNotFoundError):
        updates.current_table(spark, home)
    seen = []
    for batch, part in enumerate((4, 1, 3, 0, 2)):
        seen.append(part)
        updates.add_rows(home, merged.where(f"row_seq % 5 = {part}"), batch)
        if batch in (1, 4):
            assert _rows(updates.current_table(spark, home)) == _want(merged.where(f"row_seq % 5 in ({', '.join(map(str, seen))})"))
    updates.add_rows(home, merged.where("row_seq % 5 = 2"), 4)  # repeated after a failure
    assert _rows(updates.current_table(spark, home)) == _want(merged)


def test_stream_goes_on_after_a_stop(spark, merged, tmp_path):
    inbox, home = str(tmp_path / "inbox"), str(tmp_path / "table")
    for part in (1, 0):
        merged.where(f"row_seq % 2 = {part}").coalesce(1).write.mode("append").parquet(inbox)
        updates.start_update_stream(spark, inbox, home, trigger={"availableNow": True}).awaitTermination()
    updates.start_update_stream(spark, inbox, home, trigger={"availableNow": True}).awaitTermination()
    assert _rows(updates.current_table(spark, home)) == _want(merged)


def test_late_row_replaces_the_amounts_of_an_event(spark, merged, tmp_path):
    row = merged.where("event_id is not null").limit(1).drop("row_seq", "damage_property_usd")
    make = lambda seq, usd: row.selectExpr(f"{seq}L as row_seq", "*", f"'{usd}' as damage_property_usd")
    home = str(tmp_path / "table")
    for batch, args in enumerate(((9, 50), (4, 20))):
        updates.add_rows(home, make(*args), batch)
    (got,) = updates.current_table(spark, home).collect()
    assert (got.storm_event_count, got.total_property_damage_usd) == (1, 20)


def test_whole_table_as_a_stream(spark, small_dir):
    assert _rows(updates.update_prejoined(spark, small_dir)) == _want(read_table(spark, small_dir, "merged_outages"))
