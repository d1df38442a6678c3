"""Exact search for the vectors with the highest inner products, by two cover trees."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridrisk.sources.tables import read_table

PART_ROWS = 4096  # vectors and queries that meet in one task
CHILDREN, LEAF = 8, 64
NO_SCORE = np.iinfo(np.int64).min


class Node(NamedTuple):
    """Rows of a tree within ``radius`` of ``center``; ``length`` is that of the centre."""

    center: np.ndarray
    radius: float
    length: float
    rows: np.ndarray
    children: list["Node"]


def cover_tree(points: np.ndarray, rows: np.ndarray | None = None, first: int | None = None) -> Node:
    """A cover tree: each node's centres lie farther apart than they reach, and the first is the node's own.

    The next centre is always the point farthest from those before, until there are
    :data:`CHILDREN`. Points go to their nearest centre. Nodes of :data:`LEAF` rows, and of equal points, stay whole.
    """
    rows = np.arange(len(points)) if rows is None else rows
    first = rows[0] if first is None else first
    center = points[first]
    away = np.sqrt(((points[rows] - center) ** 2).sum(1))
    radius, children = float(away.max(initial=0)), []
    if len(rows) > LEAF and radius > 0:
        nearest, centers = np.zeros(len(rows), int), [first]
        while len(centers) < CHILDREN and away.max() > 0:
            far = rows[away.argmax()]
            to = np.sqrt(((points[rows] - points[far]) ** 2).sum(1))
            nearest[to < away] = len(centers)
            away = np.minimum(away, to)
            centers.append(far)
        children = [cover_tree(points, rows[nearest == k], c) for k, c in enumerate(centers)]
    return Node(center, radius, float(np.sqrt(center @ center)), rows, children)


def best_matches(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield ``(rows of queries, ids, scores)`` of each query's ``k`` best vectors, ties to the smaller id.

    Vectors are whole numbers. Both trees are walked together: a pair of nodes can't
    score more than its centres' product plus what both radii may add, and is left out if that
    is less than the worst k-th score among the node's queries.
    """
    scores = np.full((len(queries), k), NO_SCORE)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)
    exact = float(np.abs(queries).max()) * float(np.abs(vectors).max()) * queries.shape[1] < 2**53  # then doubles hold every sum
    q, v = queries.astype(float), vectors.astype(float)

    def bound(a: Node, b: Node) -> float:
        most = a.center @ b.center + a.radius * b.length + b.radius * a.length + a.radius * b.radius
        return most + 1e-9 * (abs(most) + (a.length + a.radius) * (b.length + b.radius)) + 1

    stack = [(cover_tree(q), cover_tree(v))]
    while stack:
        a, b = stack.pop()
        if bound(a, b) < scores[a.rows, -1].min():
            continue
        if a.children or b.children:
            pairs = [(x, y) for x in a.children or [a] for y in b.children or [b]]
            stack += sorted(pairs, key=lambda pair: bound(*pair))  # the most promising is taken first
            continue
        new = (q[a.rows] @ v[b.rows].T).astype(np.int64) if exact else queries[a.rows] @ vectors[b.rows].T
        new_ids = np.broadcast_to(ids[b.rows], new.shape)
        new[query_ids[a.rows][:, None] == new_ids] = NO_SCORE
        all_scores, all_ids = np.hstack([scores[a.rows], new]), np.hstack([found[a.rows], new_ids])
        order = np.lexsort((all_ids, -np.maximum(all_scores, NO_SCORE + 1)))[:, :k]
        scores[a.rows], found[a.rows] = np.take_along_axis(all_scores, order, 1), np.take_along_axis(all_ids, order, 1)
    for column in range(k):
        rows = np.flatnonzero(scores[:, column] > NO_SCORE)
        yield rows, found[rows, column], scores[rows, column]


def top_matches(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, itself left out.

    ``vectors`` holds ``vec_id`` and ``vector``, an array of whole numbers of one
    length; null vectors take no part. Returns ``query_id``, ``rank`` from 1, ``vec_id``
    and ``score``; ties go to the smaller id, and a query with fewer partners has fewer rows.
    Queries go to every part of the vectors, so the work is queries times vectors less what the trees prune.
    """
    vectors = vectors.select("vec_id", "vector").where("vector is not null and vec_id is not null")
    parts = max(1, -(-vectors.count() // PART_ROWS))
    # Both sides number parts and blocks as int: equal numbers of two types would go to different partitions and never meet.
    data = vectors.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int"))
    block = F.pmod(F.xxhash64(F.lit(1), "vec_id"), F.lit(-(-parts // 16))).cast("int")  # bounds the queries of a group
    queries = vectors.where(is_query).withColumn("block", block).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    data = data.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(-(-parts // 16) - 1))))

    def search(own: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        out = {"query_id": [], "vec_id": [], "score": []}
        if len(own) and len(others):
            query_ids, ids = own["vec_id"].to_numpy(), others["vec_id"].to_numpy()
            for rows, found, scores in best_matches(query_ids, np.stack(own["vector"]), ids, np.stack(others["vector"]), k):
                out["query_id"].append(query_ids[rows])
                out["vec_id"].append(found)
                out["score"].append(scores)
        return pd.DataFrame({c: np.concatenate(x) if x else np.array([], np.int64) for c, x in out.items()})

    pairs = queries.groupBy("part", "block").cogroup(data.groupBy("part", "block"))
    found = pairs.applyInPandas(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best partners of every fiftieth embedding, whose components are taken in steps of 1/256.

    Embeddings that are null or hold a null or non-finite component take no part.
    """
    rows = read_table(spark, data_dir, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return top_matches(rows.select("vec_id", F.when(finite, steps).alias("vector")), F.col("vec_id") % 50 == 0)
