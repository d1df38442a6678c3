"""The pre-joined-table queries against DuckDB statements of the same rules."""

import pytest

from gridrisk.plans import prejoined as plans
from gridrisk.plans import prejoined_sql as sql
from tests.conftest import assert_same_rows, data_dir, duck, rows_of_spark

CASES = [
    (plans.first_non_empty_query, sql.FIRST_NON_EMPTY_SQL),
    (plans.floored_max_query, sql.FLOORED_MAX_SQL),
    (plans.sum_first_per_event_query, sql.SUM_FIRST_PER_EVENT_SQL),
    (plans.distinct_events_query, sql.DISTINCT_EVENTS_SQL),
    (plans.mode_first_seen_query, sql.MODE_FIRST_SEEN_SQL),
    (plans.event_repeat_audit_query, sql.EVENT_REPEAT_AUDIT_SQL),
    (plans.prefer_non_zero_query, sql.PREFER_NON_ZERO_SQL),
    (plans.collapse_prejoined, sql.COLLAPSE_PREJOINED_SQL),
    (plans.risk_label_query, sql.RISK_LABEL_SQL),
    (plans.sort_entities_query, sql.SORT_ENTITIES_SQL),
]


@pytest.mark.parametrize("query,statement", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, query, statement, scale):
    d = data_dir(scale)
    assert_same_rows(query(spark, d), duck(d), statement)


def test_collapse_is_sorted(spark):
    d = data_dir("sf0.01")
    got = rows_of_spark(plans.collapse_prejoined(spark, d))
    want = duck(d).execute(sql.COLLAPSE_PREJOINED_SQL).fetchall()
    assert [r[:3] for r in got] == [tuple(r[:3]) for r in want]


def test_collapse_ignores_partitioning(spark):
    from gridrisk.operators.prejoined import collapse
    from gridrisk.sources.tables import read_table

    merged = read_table(spark, data_dir("odd"), "merged_outages")
    a = rows_of_spark(collapse(merged))
    b = rows_of_spark(collapse(merged.repartition(13, "event_id").sortWithinPartitions("row_seq", ascending=False)))
    assert sorted(a, key=repr) == sorted(b, key=repr)


def test_approx_distinct_within_bounds(spark):
    d = data_dir("sf0.01")
    exact = {(r[0], r[1]): r[2] for r in plans.distinct_events_query(spark, d).collect()}
    est = {(r[0], r[1]): r[2] for r in plans.distinct_events_approx_query(spark, d).collect()}
    assert exact.keys() == est.keys()
    big = []
    for k, c in exact.items():
        assert abs(est[k] - c) <= max(2, 0.10 * c), (k, c, est[k])
        if c >= 100:
            big.append(abs(est[k] - c) / c)
    assert not big or sum(big) / len(big) <= 0.03


def test_sketches_hold_few_events_as_they_are(spark):
    # A sketch of full size from the start would only come near the number.
    rows = spark.range(200 * 150).selectExpr("string(id % 200) as utility_number", "'TX' as state", "string(id) as event_id")
    got = plans.ops.distinct_events_approx(rows.union(rows)).collect()
    assert {r.storm_event_count_est for r in got} == {150} and len(got) == 200


def test_approx_cutoffs_within_rank(spark):
    from gridrisk.operators.prejoined import collapse
    from gridrisk.sources.tables import read_table

    d = data_dir("sf0.01")
    rows = collapse(read_table(spark, d, "merged_outages")).collect()
    got = plans.risk_cutoffs_approx_query(spark, d).collect()[0]
    for name, col, q, positive in (
        ("saidi_cutoff", "saidi_minutes", 0.5, True),
        ("storm_cutoff", "storm_event_count", 0.75, False),
        ("damage_cutoff", "total_property_damage_usd", 0.75, False),
    ):
        vals = sorted(r[col] for r in rows if not positive or r[col] > 0)
        n = len(vals)
        v = got[name]
        assert v in vals
        lo = vals.index(v)
        hi = n - 1 - vals[::-1].index(v)
        target = q * (n - 1)
        assert lo - 0.01 * n <= target <= hi + 0.01 * n
