"""Column functions on small rows built here, including odd ones."""

import pytest
from pyspark.sql import functions as F

from gridrisk.functions import (
    SHORT_STATE_NAMES,
    clean_key,
    parse_amount,
    prefer_non_null,
    prefer_non_zero,
    state_code_or_original,
    to_number,
)
from gridrisk.operators.states import add_state_code


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


@pytest.mark.parametrize(
    "text,want",
    [
        ("1.5M", 1_500_000.0),
        ("2K", 2000.0),
        (".", 0.0),
        (" 2.5k ", 2500.0),
        ("1B", 1e9),
        ("750", 750.0),
        ("-3K", -3000.0),
        ("1e3K", 1e6),
        ("2 K", 2000.0),
        (None, 0.0),
        ("", 0.0),
        ("K", 0.0),
        ("abc", 0.0),
        ("1,000", 0.0),
        ("$5K", 0.0),
        ("5T", 0.0),
        ("1KK", 0.0),
        ("1D", 0.0),
        ("1F", 0.0),
        ("nan", 0.0),
        ("inf", 0.0),
        ("1_000", 0.0),
        (" 4M ", 4e6),
    ],
)
def test_parse_amount(spark, text, want):
    got = one_col(spark, [text]).select(parse_amount("x")).first()[0]
    assert got == want


def test_to_number(spark):
    values = ["-1", "0", ".", "n/a", "", None, "1.5M", " 12 ", "1e3", "1.", ".5", "0x10", "1d", "NaN"]
    got = [r[0] for r in one_col(spark, values).select(to_number("x")).collect()]
    assert got == [-1.0, 0.0, None, None, None, None, None, 12.0, 1000.0, 1.0, 0.5, None, None, None]


def test_clean_key_keeps_case_and_zeros(spark):
    values = [" 0123\t", "123", "　tx ", None, "a b"]
    got = [r[0] for r in one_col(spark, values).select(clean_key("x")).collect()]
    assert got == ["0123", "123", "tx", None, "a b"]


def test_state_code_from_table(spark):
    # Made-up lookup rows for the test.
    lookup = spark.createDataFrame([("TEXAS", "TX"), ("NEW YORK", "NY")], "state_name string, state_code string")
    storms = one_col(spark, ["Texas", " TEXAS", "GUAM", None, "new york"]).withColumnRenamed("x", "state")
    got = [r["state_code"] for r in add_state_code(storms, lookup).collect()]
    assert got == ["TX", None, None, None, "NY"]


def test_state_code_or_original(spark):
    got = [r[0] for r in one_col(spark, ["texas", "Guam", None, "Iowa", " TEXAS"]).select(state_code_or_original("x")).collect()]
    assert got == ["TX", "Guam", None, "Iowa", " TEXAS"]
    assert len(SHORT_STATE_NAMES) == 6


def test_prefer_non_null_and_non_zero(spark):
    df = spark.createDataFrame([(0.0, 9.0), (None, 9.0), (None, None), (-1.0, 9.0)], "a double, b double")
    nn = [r[0] for r in df.select(prefer_non_null("a", "b")).collect()]
    nz = [r[0] for r in df.select(prefer_non_zero("a", "b")).collect()]
    assert nn == [0.0, 9.0, None, -1.0]
    assert nz == [9.0, 9.0, 0.0, -1.0]


def test_missing_tokens(spark):
    from gridrisk.functions import null_missing_tokens

    values = ["NA", "n/a", ".", "", " NA", "#N/A N/A", "-nan", "x"]
    got = [r[0] for r in one_col(spark, values).select(null_missing_tokens(F.col("x"))).collect()]
    assert got == [None, None, ".", None, " NA", None, None, "x"]
