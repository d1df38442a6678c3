"""Numbering rows in a global order without gathering them in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridrisk.session import materialize

_IN_PARTITION = 33  # bits of monotonically_increasing_id() that count within a partition


def number_rows(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add ``name``: 1-based position of each row in ``order`` (a total order).

    Rows are range-partitioned, sorted within partitions and written once to the shared folder with
    their partition and place in it. The sizes of the partitions, one row each, then give every partition its start.
    """
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = materialize(ordered.withColumn("_place", F.monotonically_increasing_id()), "ordered_rows")
    placed = placed.withColumn("_part", F.shiftright("_place", _IN_PARTITION))
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")
    out = placed.join(F.broadcast(sizes.select("_part", before.alias("_before"))), "_part")
    position = F.col("_before") + F.col("_place").bitwiseAND(F.lit((1 << _IN_PARTITION) - 1)) + 1
    return out.withColumn(name, position).drop("_place", "_part", "_before")
