"""Preprocessing, split, forest, metrics, storage and scoring."""

import math

import pytest
from pyspark.sql import functions as F

from gridrisk.operators import features as feat
from gridrisk.operators.training_source import category_domains, feature_contract, normalize_table
from gridrisk.plans import model as plans
from gridrisk.sources.tables import read_table
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def training(spark):
    return normalize_table(read_table(spark, data_dir("sf0.01"), "risk_training")).cache()


def test_split_quotas():
    assert feat.split_quotas({0: 10, 1: 10}, 0.25) == {0: 3, 1: 2}
    assert sum(feat.split_quotas({0: 7, 1: 13, 2: 3}, 0.25).values()) == math.ceil(0.25 * 23)
    with pytest.raises(ValueError):
        feat.split_quotas({0: 1, 1: 5}, 0.25)


def test_split_exact_and_stable(spark, training):
    a = feat.stratified_split(training)
    rows = a.collect()
    n = training.count()
    assert len(rows) == n
    per = {}
    for r in rows:
        per.setdefault((r["outage_risk"], r["part"]), 0)
        per[(r["outage_risk"], r["part"])] += 1
    counts = {k: per.get((k, "train"), 0) + per.get((k, "test"), 0) for k in (0, 1)}
    quota = feat.split_quotas(counts, 0.25)
    assert {k: per.get((k, "test"), 0) for k in (0, 1)} == quota
    b = feat.stratified_split(training.repartition(7, "state").sortWithinPartitions("saidi_minutes"))
    key = lambda r: (r["utility_number"], r["outage_risk"], r["part"], r["state"], r["saidi_minutes"])
    assert sorted(map(key, rows), key=repr) == sorted(map(key, b.collect()), key=repr)


def test_split_is_the_same_however_ranges_are_counted(spark, training, monkeypatch):
    rows = lambda: sorted(map(repr, feat.stratified_split(training).collect()))
    want = rows()
    monkeypatch.setattr(feat, "_RANGE_BITS", 5)
    assert rows() == want


def test_split_many_copies(spark, training):
    # One row repeated many times must still give exact quotas.
    one = training.limit(1)
    copies = one.crossJoin(spark.range(9000).select()).unionByName(training)
    parts = feat.stratified_split(copies).groupBy("part").count().collect()
    got = {r["part"]: r["count"] for r in parts}
    assert got["test"] == math.ceil(0.25 * copies.count())


def test_single_row_class_fails(spark, training):
    tiny = training.where(F.col("outage_risk") == 1).limit(5).unionByName(training.where(F.col("outage_risk") == 0).limit(1))
    with pytest.raises(ValueError):
        feat.stratified_split(tiny).collect()


def test_median_and_scaling(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,), (float("nan"),)], "x double")
    med = feat.fit_medians(df, ("x",))
    assert med == {"x": 2.5}
    filled = feat.fill_medians(df, med)
    assert sorted(r[0] for r in filled.collect()) == [1.0, 2.0, 2.5, 2.5, 3.0, 10.0]
    four = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    assert abs(feat.fit_scaling(four, ("x",))["x"][1] - 3.5355339) < 1e-6
    const = spark.createDataFrame([(5.0,), (5.0,)], "x double")
    assert feat.fit_scaling(const, ("x",))["x"] == (5.0, 1.0)


def test_mode_ties_to_smallest(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,)], "state string")
    assert feat.fit_modes(df, ("state",)) == {"state": "a"}


def test_one_hot_unseen_is_zero(spark, training):
    prep = feat.fit_preprocessing(training)
    odd = training.limit(1).withColumn("state", F.lit("ZZ-unseen"))
    out = prep.transform(odd).select(F.col("features")).first()[0].toArray()
    counts = [training.where(F.col(c).isNotNull()).select(c).distinct().count() for c in feat.CATEGORICAL_FEATURES]
    assert len(out) == 8 + sum(counts)
    assert sum(out[8:]) == len(counts) - 1  # one indicator for each category but the unseen


def test_only_own_work_columns_are_dropped(spark, training):
    rows = training.limit(1).withColumn("source__id", F.lit(7))
    out = feat.drop_work_columns(feat.fit_preprocessing(training).transform(rows))
    assert set(out.columns) == {*rows.columns, "features"}


def test_feature_contract_names_all_missing(spark, training):
    with pytest.raises(ValueError) as e:
        feature_contract(training.drop("state", "saidi_minutes"))
    assert "state" in str(e.value) and "saidi_minutes" in str(e.value)
    assert feature_contract(training).columns[-1] == "outage_risk"


def test_class_weights_law(spark, training):
    rows = feat.class_weights(training).collect()
    products = {round(r["rows"] * r["weight"], 6) for r in rows}
    assert products == {round(training.count() / len(rows), 6)}


def test_normalize_table_columns(spark):
    # Made-up source rows using the alternative column names.
    src = spark.createDataFrame(
        [("texas", "1.5M", None, "abc"), ("Guam", None, "2K", None)],
        "STATE string, damage_property string, damage_crops string, storm_event_count string",
    )
    out = normalize_table(src).collect()
    assert [r["state"] for r in out] == ["TX", "Guam"]
    assert [r["damage_property_usd"] for r in out] == [1.5e6, 0.0]
    assert [r["storm_event_count"] for r in out] == [0.0, 0.0]


def test_category_domains(spark):
    df = spark.createDataFrame([(" b", "x"), ("a", None), ("b", None), ("", None), (None, None), (".", None)], "state string, ownership string")
    rows = category_domains(df).collect()
    states = [r["value"] for r in sorted((r for r in rows if r["field"] == "states"), key=lambda r: r["rank"])]
    assert states == [".", "a", "b"]
    storms = [r["value"] for r in sorted((r for r in rows if r["field"] == "storm_types"), key=lambda r: r["rank"])]
    assert storms[0] == "Thunderstorm Wind" and len(storms) == 6


def test_daily_scores_add_up_to_batch_scoring(spark, small_dir):
    days = plans.score_drift(spark, small_dir).collect()
    scored = [r.prediction for r in plans.batch_scoring(spark, small_dir).select("prediction").collect()]
    assert len({r.arrival_day for r in days}) == len(days)
    assert sum(r.accepted for r in days) == len(scored)
    assert sum(r.rejected for r in days) == plans.request_rejects(spark, small_dir).count()
    assert round(sum(r.accepted * (r.high_risk_share or 0) for r in days)) == sum(scored)


def test_daily_scores_parse_requests_once(spark, small_dir):
    days = plans.daily_scores(plans.stored_model(spark, small_dir), read_table(spark, small_dir, "score_requests"))
    assert days._jdf.queryExecution().optimizedPlan().toString().count("Generate inline") == 1


def test_stored_model_scores_alike_in_a_fresh_session(spark, small_dir, monkeypatch):
    used, load = [], plans.load_model
    monkeypatch.setattr(plans, "load_model", lambda home, session=None: used.append(session) or load(home, session))
    rows = plans.model_store_query(spark, small_dir).collect()
    assert used[-1] is not None and used[-1] is not spark
    assert len(rows) == read_table(spark, small_dir, "risk_training").count()
    assert all((r.prediction_saved, r.probability_saved) == (r.prediction_loaded, r.probability_loaded) for r in rows)


def test_training_runs_are_recorded(spark, small_dir):
    runs = plans.run_record(spark, small_dir).collect()
    assert len({r.run_id for r in runs}) == len(runs) == 2
    assert {(r.experiment, r.run_name, tuple(sorted(r.params.items()))) for r in runs} == {
        ("outage-risk", "random-forest", (("max_depth", "8"), ("model_type", "RandomForestClassifier"), ("n_estimators", "150"), ("random_state", "42")))
    }
    (job,) = plans.train_model(spark, small_dir).collect()
    n = read_table(spark, small_dir, "risk_training").count()
    assert (job.n_test, job.n_train) == (math.ceil(n / 4), n - math.ceil(n / 4))
    assert (job.accuracy, job.precision, job.recall, job.f1) == (runs[0].accuracy, runs[0].precision, runs[0].recall, runs[0].f1)
