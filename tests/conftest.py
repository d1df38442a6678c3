import math
import os
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from gridrisk.session import build_session

TABLES = (
    "state_codes",
    "utility_roster",
    "service_territory",
    "reliability_cells",
    "storm_events",
    "merged_outages",
    "risk_training",
    "score_requests",
)


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    s = build_session(
        "local[*]",
        "gridrisk-tests",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def small_dir():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def mid_dir():
    return data_dir("sf0.01")


def duck(directory: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{directory}/{t}.parquet')")
    return con


def _plain(v):
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    return v


def rows_of_spark(df):
    return [tuple(_plain(x) for x in r) for r in df.collect()]


def rows_of_sql(con, sql):
    return [tuple(_plain(x) for x in r) for r in con.execute(sql).fetchall()]


def _shape(row):
    # The row with every float replaced by a marker, for grouping.
    return tuple("<f>" if isinstance(x, float) else x for x in row)


def _floats(row):
    return [x for x in row if isinstance(x, float)]


def _close(a, b):
    return all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9) for x, y in zip(a, b))


def assert_same_rows(df, con, sql):
    """Equal as multisets; doubles compared with a relative tolerance of 1e-9."""
    got, want = rows_of_spark(df), rows_of_sql(con, sql)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    groups_got, groups_want = {}, {}
    for r in got:
        groups_got.setdefault(_shape(r), []).append(_floats(r))
    for r in want:
        groups_want.setdefault(_shape(r), []).append(_floats(r))
    assert Counter({k: len(v) for k, v in groups_got.items()}) == Counter(
        {k: len(v) for k, v in groups_want.items()}
    ), f"shapes differ: {list(set(groups_got) ^ set(groups_want))[:5]}"
    for k, rows in groups_got.items():
        a, b = sorted(rows), sorted(groups_want[k])
        for x, y in zip(a, b):
            assert _close(x, y), f"{k}: {x} != {y}"
