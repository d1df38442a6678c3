"""Exact quantiles against ``percentile``."""

import random

from pyspark.sql import functions as F

from gridrisk.operators import quantiles as module
from gridrisk.operators.quantiles import quantiles
from gridrisk.sources.tables import read_table
from tests.conftest import data_dir

SHARES = (0.0, 0.1, 0.5, 0.75, 0.999, 1.0)


def _same(df, columns):
    wanted = {f"{c}_{i}": (c, q) for c in columns for i, q in enumerate(SHARES)}
    got = quantiles(df, wanted).collect()
    number = lambda c: F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double"))
    want = df.agg(*[F.percentile(number(c), q).alias(name) for name, (c, q) in wanted.items()]).first()
    assert len(got) == 1
    for name in wanted:
        assert got[0][name] == want[name], name


def test_given_tables(spark):
    numbers = ("storm_event_count", "total_property_damage_usd", "saidi_minutes", "caidi_minutes")
    for scale in ("odd", "sf0.01"):
        _same(read_table(spark, data_dir(scale), "risk_training"), numbers)


def test_hot_values_gaps_and_empty_tables(spark):
    rng = random.Random(8)
    rows = [(5.0 if i % 3 else rng.uniform(-9, 9), i % 7, None) for i in range(3000)] + [(None, None, None), (-0.0, 1, None), (0.0, 1, None)]
    df = spark.createDataFrame(rows, "a double, b int, c double")
    _same(df, ("a", "b", "c"))
    _same(df.limit(1), ("a", "b", "c"))
    _same(df.limit(0), ("a", "b", "c"))


def test_rough_guesses_take_more_rounds(spark, monkeypatch):
    monkeypatch.setattr(module, "ACCURACY", 10)
    rng = random.Random(9)
    rows = [(float(i), 7.0 if i % 3 else rng.uniform(-9, 9), float("inf") if i % 4 else -1e300) for i in range(5000)]
    _same(spark.createDataFrame(rows, "a double, b double, c double"), ("a", "b", "c"))
