"""Training, evaluating, storing and applying the outage-risk model.

``train_model`` is the training job: normalize the stored training table,
write a snapshot, check the model columns, split 75/25 by class, fit
preprocessing and forest on the training part only, evaluate on the test
part, save the model and append a run record. The scoring queries use the
model that job stored for the same input folder.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridrisk.operators import features as feat
from gridrisk.operators.model import (
    FOREST_PARAMS,
    binary_metrics,
    fit_model,
    load_model,
    predict,
    read_latest_metrics,
    read_runs,
    record_run,
    save_model,
    score,
)
from gridrisk.operators.requests import accepted, coerce_requests, rejected
from gridrisk.operators.training_source import category_domains, feature_contract, normalize_table
from gridrisk.plans.training import training_table
from gridrisk.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES, TARGET
from gridrisk.session import materialize, run_folder, shared_dir
from gridrisk.sources.csv import csv_sink
from gridrisk.sources.tables import read_table

LOG = logging.getLogger(__name__)


def _training(spark, data_dir):
    return read_table(spark, data_dir, "risk_training")


def model_home(spark: SparkSession, data_dir: str) -> str:
    """Where the training job keeps its outputs for one input folder."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/outage-risk-model/{tag}"


# ---------------------------------------------------------------- the job


def train_and_record(spark: SparkSession, source: DataFrame, home: str) -> dict:
    """Run the training job on a loaded training source; outputs go under ``home``.

    Writes ``snapshot`` (normalized CSV), ``model`` (a new version of the stored model),
    ``runs`` (history, appended) and ``latest_metrics`` (JSON, overwritten).
    Returns the test metrics with the split sizes.
    """
    normalized = normalize_table(source)
    csv_sink(normalized, f"{home}/snapshot")
    feature_contract(normalized)
    split = feat.stratified_split(normalized).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return fit_and_record(split, home)
    finally:
        split.unpersist()


def fit_and_record(split: DataFrame, home: str, max_depth: int = FOREST_PARAMS["maxDepth"]) -> dict:
    """Fit on the rows whose ``part`` is 'train', evaluate on the others, store model and run under ``home``."""
    spark = split.sparkSession
    train = split.where(F.col("part") == "train").drop("part")
    test = split.where(F.col("part") == "test").drop("part")
    model = fit_model(train, params={"maxDepth": max_depth})
    m = binary_metrics(predict(model, test)).first().asDict()
    n = {r["part"]: r["count"] for r in split.groupBy("part").count().collect()}
    stored = save_model(model, f"{home}/model")
    run = record_run(spark, m, f"{home}/runs", f"{home}/latest_metrics", stored, params={"max_depth": str(max_depth)})
    result = {"n_train": n.get("train", 0), "n_test": n.get("test", 0), **m, "run_id": run["run_id"]}
    LOG.info("training run: %s", result)
    return result


def stored_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The model the training job stored for ``data_dir``; trains it if absent."""
    home = model_home(spark, data_dir)
    try:
        return load_model(f"{home}/model")
    except FileNotFoundError:
        train_and_record(spark, _training(spark, data_dir), home)
        return load_model(f"{home}/model")


# ---------------------------------------------------------------- queries


def train_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job and return its one row of test metrics."""
    r = train_and_record(spark, _training(spark, data_dir), model_home(spark, data_dir))
    return spark.createDataFrame(
        [(r["n_train"], r["n_test"], r["accuracy"], r["precision"], r["recall"], r["f1"])],
        "n_train bigint, n_test bigint, accuracy double, precision double, recall double, f1 double",
    )


def refresh_model(spark: SparkSession, data_dir: str, home: str | None = None) -> DataFrame:
    """Build the training table from current sources, train on it, and score every row with the stored model.

    Outputs go under ``home`` (by default a new folder): ``training_table`` and what
    :func:`train_and_record` writes. One row per training row; ``in_test`` marks those the model was evaluated on.
    """
    home = home or run_folder(spark, "refresh_model")
    table = training_table(spark, data_dir, f"{home}/training_table")
    # Normalizing may rewrite states, so the table's own are carried along.
    normalized = normalize_table(table.withColumn("table_state", F.col("state")))
    csv_sink(normalized.drop("table_state"), f"{home}/snapshot")
    split = materialize(feat.stratified_split(normalized), "split")
    fit_and_record(split, home)
    return score(load_model(f"{home}/model"), split).select(
        "utility_number",
        F.col("table_state").alias("state"),
        TARGET,
        (F.col("part") == "test").alias("in_test"),
        "prediction",
        "label",
        "confidence",
    )


def run_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job twice and return the run history it appended."""
    home = run_folder(spark, "run_record")
    source = _training(spark, data_dir)
    last = None
    for _ in range(2):
        last = train_and_record(spark, source, home)
    latest = read_latest_metrics(spark, f"{home}/latest_metrics")
    assert abs(latest["f1"] - last["f1"]) < 1e-12
    return read_runs(spark, f"{home}/runs").select(
        "run_id", "experiment", "run_name", "params", "accuracy", "precision", "recall", "f1"
    )


def normalize_table_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored training table, normalized."""
    return normalize_table(_training(spark, data_dir))


def feature_contract_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model inputs and target of the stored training table."""
    return feature_contract(_training(spark, data_dir))


def category_domains_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values offered for each categorical input."""
    return category_domains(_training(spark, data_dir))


def binary_metrics_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of the rule 'SAIDI of at least 150 minutes is high risk'."""
    rows = normalize_table(_training(spark, data_dir))
    rule = rows.withColumn("prediction", F.when(F.col("saidi_minutes") >= 150, 1).otherwise(0))
    return binary_metrics(rule)


def class_weights_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class weights over every stored training row."""
    return feat.class_weights(_training(spark, data_dir))


def impute_median_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric features with gaps filled by the median of the table."""
    rows = _training(spark, data_dir)
    return feat.fill_medians(rows, feat.fit_medians(rows)).select("utility_number", *NUMERIC_FEATURES)


def impute_most_frequent_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorical features with gaps filled by the mode of the table."""
    rows = _training(spark, data_dir)
    return feat.fill_modes(rows, feat.fit_modes(rows)).select("utility_number", *CATEGORICAL_FEATURES)


def standardize_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median-filled numeric features scaled to zero mean, unit population deviation."""
    rows = _training(spark, data_dir)
    filled = feat.fill_medians(rows, feat.fit_medians(rows))
    return feat.standardize(filled, feat.fit_scaling(filled)).select("utility_number", *NUMERIC_FEATURES)


def _prepared(spark, data_dir):
    rows = _training(spark, data_dir)
    return feat.fit_preprocessing(rows).transform(rows)


def one_hot_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three indicator blocks per row."""
    blocks = [vector_to_array(f"{c}__onehot") for c in CATEGORICAL_FEATURES]
    return _prepared(spark, data_dir).select("utility_number", F.concat(*blocks).alias("indicators"))


def assemble_features_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's feature vector per row, as an array."""
    return _prepared(spark, data_dir).select("utility_number", vector_to_array(feat.FEATURES).alias("features"))


def stratified_split_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each normalized training row with its part, 'train' or 'test'."""
    return feat.stratified_split(normalize_table(_training(spark, data_dir))).select(
        "utility_number", TARGET, "part"
    )


def random_forest_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """A forest fitted on every normalized row, with each row's prediction."""
    rows = normalize_table(_training(spark, data_dir))
    return predict(fit_model(rows), rows).select("utility_number", TARGET, "prediction", "probability")


def model_store_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the stored model before saving and after loading in a new session."""
    model = stored_model(spark, data_dir)
    home = f"{run_folder(spark, 'model_store')}/model"
    save_model(model, home)
    fresh = spark.newSession()
    loaded = load_model(home, fresh)
    rows = normalize_table(_training(fresh, data_dir))
    saved = predict(model, rows).withColumnsRenamed(
        {"prediction": "prediction_saved", "probability": "probability_saved"}
    )
    both = predict(loaded, saved).withColumnsRenamed(
        {"prediction": "prediction_loaded", "probability": "probability_loaded"}
    )
    return both.select(
        "utility_number", "prediction_saved", "prediction_loaded", "probability_saved", "probability_loaded"
    )


def score_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored training rows, as stored, scored with the stored model."""
    model = stored_model(spark, data_dir)
    return score(model, _training(spark, data_dir)).select("utility_number", "prediction", "label", "confidence")


def coerce_requests_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scoring request parsed into typed inputs with its errors."""
    return coerce_requests(read_table(spark, data_dir, "score_requests"))


def request_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring requests that cannot be scored, with reasons."""
    coerced = coerce_requests(read_table(spark, data_dir, "score_requests"), keep=("request_id", "received_at"))
    return rejected(coerced).select("request_id", "received_at", "errors")


def score_requests(model: PipelineModel, requests: DataFrame, rejects_path: str | None = None) -> DataFrame:
    """Score raw requests with ``model``; rejected rows go to ``rejects_path``."""
    coerced = coerce_requests(requests, keep=("request_id", "received_at"))
    if rejects_path is not None:
        coerced = materialize(coerced, "parsed_requests")  # read for both outputs, parsed once
        rejected(coerced).write.mode("overwrite").parquet(rejects_path)
    return score(model, accepted(coerced)).select("request_id", "prediction", "label", "confidence")


def batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the table of raw requests with the stored model (loaded once)."""
    model = stored_model(spark, data_dir)
    rejects = f"{run_folder(spark, 'batch_scoring')}/rejects"
    return score_requests(model, read_table(spark, data_dir, "score_requests"), rejects)


def daily_scores(model: PipelineModel, requests: DataFrame) -> DataFrame:
    """Per day of arrival: accepted and rejected requests, and the share of the accepted ones predicted high risk.

    Every delivery counts, repeated ones too. The share is null on a day without accepted requests.
    """
    # Rejected requests go through the model too, unused: that costs less than parsing all requests once for each kind.
    coerced = coerce_requests(requests, keep=("request_id", "received_at")).withColumn("good", F.size("errors") == 0)
    counts = predict(model, coerced).groupBy(F.to_date("received_at").alias("arrival_day")).agg(
        F.count_if("good").alias("accepted"), F.count_if(~F.col("good")).alias("rejected"), F.sum(F.when(F.col("good"), F.col("prediction"))).alias("high")
    )
    share = F.try_divide(F.col("high").cast("double"), F.col("accepted").cast("double"))
    return counts.select("arrival_day", "accepted", "rejected", share.alias("high_risk_share"))


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted and rejected requests per day, with the stored model's share of high risk."""
    return daily_scores(stored_model(spark, data_dir), read_table(spark, data_dir, "score_requests"))
