"""Places of documents along their group, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

ROWS_PER_BIN = 10_000


def lay_out(rows: DataFrame, group: str, size: Column, row_id: str, seed: int = 0) -> DataFrame:
    """Lay the rows of each group end to end in a seeded order.

    Adds ``bin`` (a slice of the order), ``before`` (the sizes of all rows of
    the group that come earlier) and ``place`` (from 1 within group and bin). Bins
    hold about :data:`ROWS_PER_BIN` rows, so a group of any length is spread over many
    tasks: totals of the bins give each bin its start. ``group`` must not be null.
    """
    bins = -(-rows.count() // ROWS_PER_BIN)
    placed = rows.withColumn("order", F.xxhash64(F.lit(seed), row_id)).withColumn("bin", F.pmod("order", F.lit(max(bins, 1))))
    totals = placed.groupBy(group, "bin").agg(F.sum(size).alias("total"))
    earlier = Window.partitionBy(group).orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(group, "bin", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("start"))
    inside = Window.partitionBy(group, "bin").orderBy("order", row_id)
    before = F.coalesce(F.sum(size).over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (
        placed.join(starts, [group, "bin"])
        .withColumn("before", F.col("start") + before)
        .withColumn("place", F.row_number().over(inside))
        .drop("start", "order")
    )
