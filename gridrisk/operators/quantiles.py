"""Exact quantiles of columns of any size, without a shuffle or a sort of their values.

A quantile is the value at a known rank. Approximate quantiles of the rows guess values near that rank, and
counting the rows below each guess tells which of them it is, or between which two it lies. Then only
the values in between are looked at again. A billion rows take two or three such rounds, and tasks return only sketches and counts.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACCURACY = 50_000  # guesses are off by at most this part of the rows


class _Search(NamedTuple):
    """The value at ``rank`` (from 0) among the ``rows`` values of ``column`` between ``low`` and ``high``, both excluded."""

    column: str
    rank: int
    rows: int
    low: float | None = None
    high: float | None = None

    def inside(self, *more: str) -> str:
        bounds = [f"> {_literal(self.low)}"] * (self.low is not None) + [f"< {_literal(self.high)}"] * (self.high is not None)
        return " and ".join(f"{self.column} {test}" for test in ["is not null", *bounds, *more])


def _literal(value: float) -> str:
    return f"double('{value!r}')"


def _at_ranks(df: DataFrame, searches: dict[int, _Search]) -> dict[int, float]:
    found: dict[int, float] = {}
    while searches:
        guesses = []
        for k, s in searches.items():
            step = max(1, math.ceil(2 * s.rows / ACCURACY))
            near = ", ".join(f"{min(max((s.rank + i * step + 0.5) / s.rows, 0.0), 1.0)!r}D" for i in (-1, 0, 1))
            guesses.append(F.expr(f"percentile_approx(case when {s.inside()} then {s.column} end, array({near}), {ACCURACY}) as g{k}"))
        row = df.agg(*guesses).first()
        values = {k: sorted(set(row[f"g{k}"])) for k in searches}
        tests = {k: [s.inside(f"{sign} {_literal(v)}") for v in values[k] for sign in ("<", "<=")] for k, s in searches.items()}
        counts = df.agg(*[F.expr(f"array({', '.join(f'count_if({test})' for test in tests[k])}) as n{k}") for k in searches]).first()
        left = {}
        for k, s in searches.items():
            low, passed, high, upto = s.low, 0, s.high, s.rows
            for i, v in enumerate(values[k]):
                less, at_most = counts[f"n{k}"][2 * i : 2 * i + 2]
                if s.rank < less:
                    high, upto = v, less
                    break
                if s.rank < at_most:
                    found[k] = v
                    break
                low, passed = v, at_most
            if k not in found:
                left[k] = _Search(s.column, s.rank - passed, upto - passed, low, high)
        searches = left
    return found


def quantiles(df: DataFrame, wanted: dict[str, tuple[Column | str, float]]) -> DataFrame:
    """One row with the exact quantiles ``wanted``: by name, the column and the share of its values below.

    As in ``percentile``, a quantile between two values is interpolated. Nulls and ``NaN`` don't count, and a column
    without other values gives null. Reads ``df`` several times when called, so store it first if it is costly.
    """
    columns = {name: f"c{i}" for i, name in enumerate(wanted)}
    null = F.lit(None).cast("double")
    df = df.select(*[F.nanvl((F.col(c) if isinstance(c, str) else c).cast("double"), null).alias(columns[name]) for name, (c, _) in wanted.items()])
    rows = df.agg(*[F.count(c).alias(name) for name, c in columns.items()]).first()
    places = {name: (rows[name] - 1) * q for name, (_, q) in wanted.items() if rows[name]}
    searches, numbers = {}, {}
    for name, place in places.items():
        for rank in {math.floor(place), math.ceil(place)}:
            numbers[name, rank] = len(numbers)
            searches[numbers[name, rank]] = _Search(columns[name], rank, rows[name])
    found = _at_ranks(df, searches)

    def value(name: str) -> float | None:
        if name not in places:
            return None
        place = places[name]
        low, high = math.floor(place), math.ceil(place)
        a, b = found[numbers[name, low]], found[numbers[name, high]]
        return a if a == b else (high - place) * a + (place - low) * b

    return df.sparkSession.range(1).select(*[F.lit(value(name)).cast("double").alias(name) for name in wanted])
