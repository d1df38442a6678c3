"""Exact totals over tables of any size, measured batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def totals(rows: DataFrame, measure: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """Add up ``measure`` over all rows: Python integers, so that no sum overflows.

    ``measure`` turns a batch into whole numbers, as many for each batch. Each task adds up its own
    before the shuffle. Their number must not grow with the rows. Without rows there are none.
    """

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(measure(batch).astype(object) for batch in batches if batch.num_rows)
        if isinstance(total, np.ndarray):
            numbers = pa.array([Decimal(int(x)) for x in total], pa.decimal128(38))
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), numbers], ["at", "total"])

    found = rows.mapInArrow(added, "at int, total decimal(38,0)").groupBy("at").agg(F.sum("total").alias("total"))
    return np.array([int(r.total) for r in sorted(found.collect())], dtype=object)
