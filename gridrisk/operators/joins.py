"""The two joins of the training table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridrisk.schemas import KEY


def _with_key(df: DataFrame) -> DataFrame:
    return df if "key" in df.columns else df.withColumn("key", F.struct(*KEY))


def join_on_key(left: DataFrame, *rights: DataFrame) -> DataFrame:
    """Left join each of ``rights`` on utility number and state, null matching null.

    Repeated keys on either side multiply rows; unmatched left rows keep null
    right columns. A right side that was grouped by :func:`entity_key` keeps it as ``key``
    and is joined without another shuffle; the left side is shuffled once for all joins.
    """
    joined = _with_key(left)
    for right in rights:
        joined = joined.join(_with_key(right).drop(*KEY), "key", "left")
    return joined.drop("key")


def join_entity(roster: DataFrame, counts: DataFrame, reliability: DataFrame) -> DataFrame:
    """Conformed roster, then county counts, then reliability metrics, on the key."""
    return join_on_key(roster, counts, reliability)


def join_state(left: DataFrame, rollup: DataFrame, state: str = "state") -> DataFrame:
    """Give each left row its state's whole storm totals (no apportioning).

    Spark broadcasts the rollup where its measured size allows it.
    """
    r = rollup.withColumnRenamed(state, "_r_state")
    return left.join(r, left[state] == r["_r_state"], "left").drop("_r_state")
