"""Whiten embeddings along their principal components, from exact covariances.

Variances alone tell every covariance: that of two dimensions is half of what the variance of their
sum has over both of theirs. So only squares are added up, of each dimension and of each
sum of two, over vectors of whole numbers. These totals are exact whatever the order of the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridrisk.llm.totals import totals
from gridrisk.session import materialize
from gridrisk.sources.tables import read_table

#: Entries up to this size can be squared and added in 64 bits for a million rows.
NARROW = 2**20
#: A component with less than this part of all variance is rounding noise.
LEAST_SHARE = 1e-13


class Fit(NamedTuple):
    """What whitening needs: ``n`` vectors with the sums ``sums``, and ``axes`` (one per row) with their ``variances``."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    trace: float


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _peak(x: np.ndarray) -> int:
    return max(int(x.max(initial=0)), -int(x.min(initial=0)))


def squares(x: np.ndarray, center: np.ndarray) -> np.ndarray:
    """Sums over all rows of the squares of each centred dimension, and of each sum of two: the upper triangle, row by row."""
    peak = _peak(x) + _peak(center)
    y = x - center if peak <= NARROW else x.astype(object) - center
    found = []
    for i in range(y.shape[1]):
        both = y[:, i:] + y[:, i : i + 1]
        both[:, 0] = y[:, i]
        found.append((both * both).sum(0))
    return np.concatenate(found)


def fit_axes(vectors: DataFrame, components: int) -> Fit:
    """Fit the leading ``components`` to ``x``, vectors of whole numbers of one length; each row counts."""
    sums = totals(vectors, lambda batch: np.append(_matrix(batch.column(0)).astype(object).sum(0), batch.num_rows))
    if not len(sums):
        return Fit(0, sums, np.empty((0, 0)), np.empty(0), 0.0)
    *sums, n = sums
    center = np.array([s // n for s in sums], dtype=object)
    if _peak(center) <= NARROW:
        center = center.astype(np.int64)
    found = totals(vectors, lambda batch: squares(_matrix(batch.column(0)), center))
    size = len(sums)
    rest = [s - n * int(c) for s, c in zip(sums, center)]  # what centring by whole numbers leaves
    # Variances times n squared are whole numbers too.
    of_sums = np.zeros((size, size), dtype=object)
    of_sums[np.triu_indices(size)] = found
    own = [n * of_sums[i, i] - rest[i] ** 2 for i in range(size)]
    covariance = np.zeros((size, size))
    for i in range(size):
        covariance[i, i] = own[i] / n**2
        for j in range(i + 1, size):
            joint = n * of_sums[i, j] - (rest[i] + rest[j]) ** 2
            covariance[i, j] = covariance[j, i] = (joint - own[i] - own[j]) / (2 * n**2)
    variances, axes = np.linalg.eigh(covariance)
    return Fit(n, np.array(sums, dtype=object), axes.T[::-1][:components], variances[::-1][:components], sum(own) / n**2)


def _projected(fit: Fit):
    """A function for ``mapInArrow``: rows of ``id`` and ``x`` with ``deviation`` and ``whitened``."""
    sound = fit.variances > LEAST_SHARE * fit.trace
    scale = np.sqrt(np.where(sound, fit.variances, 1.0))
    middle = np.array([s // fit.n for s in fit.sums], dtype=object)
    rest = np.array([(s - fit.n * m) / fit.n for s, m in zip(fit.sums, middle)], dtype=float)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column(1))
            most = fit.n * _peak(x) + _peak(fit.sums)
            if most**2 * x.shape[1] < 2**63:
                away = ((fit.n * x - fit.sums.astype(np.int64)) ** 2).sum(1)
                deviation = pa.array(away, pa.int64()).cast(pa.decimal128(38))
            else:
                away = ((fit.n * x.astype(object) - fit.sums) ** 2).sum(1)
                deviation = pa.array([Decimal(int(d)) for d in away], pa.decimal128(38))
            centred = (x.astype(object) - middle if _peak(x) + _peak(middle) >= 2**62 else x - middle.astype(np.int64)).astype(float) - rest
            values = centred @ fit.axes.T / scale
            values = pa.array(values.ravel(), pa.float64(), mask=np.tile(~sound, len(x)))
            values = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * len(scale), values)
            yield pa.RecordBatch.from_arrays([batch.column(0), deviation, values], ["id", "deviation", "whitened"])

    return project


def whiten(vectors: DataFrame, components: int = 4, id_column: str = "vec_id", vector_column: str = "vector") -> DataFrame:
    """Uncorrelated coordinates of variance 1 for every vector of whole numbers.

    Returns ``id``, ``component`` (from 1, by falling variance), ``n``, ``deviation``, ``whitened``, ``explained`` and
    ``identity_error``, one row per vector and component. Components are fitted to the ``n`` distinct vectors, so copies don't
    weigh. ``deviation`` is the squared distance of ``n`` times the vector from the sum of all; ``explained`` is the component's part
    of all variance. ``identity_error`` tells how far the covariance of the fitted vectors' coordinates, as computed, is
    from the identity. Null and empty vectors take no part, nor do those of another length than most (the longer,
    if two are as common). A component without variance has null coordinates. The order of rows doesn't matter.
    """
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<long>").alias("x")).where("size(x) > 0 and forall(x, v -> v is not null)")
    kind = dict(rows.dtypes)["id"]
    fit_list = materialize(rows.select("x").distinct(), "distinct-vectors")
    common = fit_list.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    fits = F.size("x") == (common["size"] if common else 0)
    fit = fit_axes(fit_list.where(fits), components)
    schema = "deviation decimal(38,0), whitened array<double>"
    if not fit.n:
        fields = f"id {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
        return vectors.sparkSession.createDataFrame([], fields)

    project, k = _projected(fit), len(fit.variances)
    fitted = fit_list.where(fits).select(F.lit(0).alias("id"), "x").mapInArrow(project, f"id int, {schema}")
    value = lambda i: F.get("whitened", F.lit(i))
    pairs = [F.abs(F.covar_pop(value(i), value(j)) - float(i == j)) for i in range(k) for j in range(i, k)]
    error = fitted.agg(F.array_max(F.array(*pairs)).alias("error")).first()["error"]

    shares = F.array(*[F.lit(float(v / fit.trace) if fit.trace else None).cast("double") for v in fit.variances])
    found = rows.where(fits).mapInArrow(project, f"id {kind}, {schema}").select("id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return found.select(
        "id", (F.col("at") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(error).cast("double").alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings along their four leading components, with entries taken in steps of 1/256.

    Embeddings that are null or hold a null or non-finite entry take no part. A ``deviation`` beyond 64 bits is null.
    """
    rows = read_table(spark, data_dir, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    found = whiten(rows.select("vec_id", F.when(finite, steps).alias("vector")))
    return found.withColumnRenamed("id", "vec_id").withColumn("deviation", F.col("deviation").try_cast("long"))
