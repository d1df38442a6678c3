"""Find documents that share most of their five-word shingles, and keep one of each group.

1. Documents with the same set of shingles form a class; one of them stands for it.
2. A bottom-k sketch, the least values of one hash function over a set, goes into
   inverted lists. Sets that are similar enough share so many retained values that they meet in the
   lists of their rarest ones, so common passages open no lists.
3. In each list the most typical document is compared with all others. That joins a large
   group of copies with as many comparisons as it has members.
4. Only where a list still holds several groups are documents compared across groups.
   A document can't share more than the shingles that others have at all, which rules out
   most of these pairs without comparing them.
5. An estimate from the union's sketch, then the full sets, decide on each pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridrisk.llm.components import components
from gridrisk.session import materialize
from gridrisk.sources.tables import read_table

WORDS = 5
SIMILAR = 75  # per cent of the union
SKETCH = 48
#: Retained values that similar sets share at least: 36 on average, less 6 standard deviations.
SHARED = 18
#: Least estimate from a union's sketch, by the same margin.
ESTIMATE = 0.375
BLOCK = 1000  # documents compared with each other, or with another block, in one task
CACHED_WORDS = 500_000  # words a worker remembers, about 70 MB

_MIX = np.uint64(0x9E3779B97F4A7C15)  # an odd number with well spread bits


class WordHashes(dict):
    """64-bit hashes of words, computed when first asked for."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_hashes = WordHashes()


def shingles(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct five-word runs of a text, A-Z lowered; of all its words if they are fewer."""
    words = (text or "").encode().lower().split()  # bytes split at ASCII white space only
    ids = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    n = max(len(ids) - WORDS + 1, min(len(ids), 1))
    mixed = ids[:n].copy()
    for k in range(1, min(WORDS, len(ids))):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * _MIX + ids[k : k + n]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * _MIX
    return np.unique((mixed ^ (mixed >> np.uint64(29))).view(np.int64))


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingles(x.as_py()) for x in batch.column(1)]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array(map(len, sets), pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                pa.array([s[:SKETCH] for s in sets], pa.list_(pa.int64())),
            ],
            ["id", "n", "signature", "sketch"],
        )


def _full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = pa.array([shingles(x.as_py()) for x in batch.column(1)], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([batch.column(0), sets], ["id", "shingles"])


def inverted_lists(sketches: DataFrame) -> DataFrame:
    """``value``, ``id``, ``n`` and ``typical`` for the rarest retained values of each set that another set has too.

    A set of ``k`` values that must share ``t`` with a partner shares one of its
    ``k - t + 1`` rarest. Small sets are their own sketch, and so are all sets they can be similar to.
    """
    values = sketches.select("id", "n", F.explode("sketch").alias("value"))
    shared = values.groupBy("value").agg(F.count("*").alias("sets")).where("sets > 1")
    own = Window.partitionBy("id")
    retained = F.least("n", F.lit(SKETCH))
    least = F.when(F.col("n") * 100 <= SKETCH * SIMILAR, F.ceil(F.col("n") * SIMILAR / 100)).otherwise(SHARED)
    ranked = (
        values.join(shared, "value")
        .withColumn("rank", retained - F.count("*").over(own) + F.row_number().over(own.orderBy("sets", "value")))
        .withColumn("typical", F.sum("sets").over(own))
    )
    return ranked.where(F.col("rank") <= retained - least + 1).select("value", "id", "n", "typical")


def similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets are similar."""
    one = sets.select(F.col("id").alias("a"), F.col("shingles").alias("x"))
    two = sets.select(F.col("id").alias("b"), F.col("shingles").alias("y"))
    first = lambda s: F.slice(s, 1, SKETCH)
    union = F.slice(F.sort_array(F.array_union(first(F.col("x")), first(F.col("y")))), 1, SKETCH)
    in_both = F.size(F.array_intersect(F.array_intersect(first(F.col("x")), first(F.col("y"))), union))
    common = F.size(F.array_intersect("x", "y"))
    exact = common * 100 >= (F.size("x") + F.size("y") - common) * SIMILAR
    likely = in_both >= F.size(union) * ESTIMATE
    return pairs.join(one, "a").join(two, "b").where(F.when(likely, exact).otherwise(False)).select("a", "b")


def _can_be_similar(a: Column, b: Column, common: Column) -> Column:
    """Whether sets of ``a`` and ``b`` elements can be similar with at most ``common`` shared."""
    common = F.least(common, a, b)
    return common * 100 >= (a + b - common) * SIMILAR


def _compared(rows: pd.DataFrame) -> pd.DataFrame:
    """Similar pairs of different groups. Documents of the largest group are looked up, not looked for."""
    sizes = rows["shingles"].map(len).to_numpy()
    values, owner = np.concatenate(rows["shingles"].to_numpy()), np.repeat(np.arange(len(rows)), sizes)
    order = np.argsort(values)
    values, owner = values[order], owner[order]
    group = pd.factorize(rows["component"])[0]
    ids, pairs = rows["id"].to_numpy(), []
    for row in np.flatnonzero(group != np.bincount(group).argmax()):
        start, stop = (np.searchsorted(values, rows["shingles"].iat[row], side) for side in ("left", "right"))
        n = stop - start
        at = np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())
        common = np.bincount(owner[at], minlength=len(rows))
        alike = (common * 100 >= (sizes + sizes[row] - common) * SIMILAR) & (group != group[row])
        pairs += [(ids[row], other) for other in ids[alike]]
    return pd.DataFrame(pairs, columns=["a", "b"])


def links_across_groups(lists: DataFrame, sets: DataFrame) -> DataFrame:
    """Similar pairs ``a``, ``b`` that meet in ``lists`` (``value``, ``id``, ``component``) but belong to different components.

    Documents that lists join, directly or not, are compared in blocks of about
    :data:`BLOCK`, two blocks to a task, on their full sets. Only similar pairs leave a task.
    """
    kind = dict(lists.dtypes)["id"]
    first = lists.groupBy("value").agg(F.min("id").alias("b"))
    areas = components(lists.join(first, "value").select(F.col("id").alias("a"), "b"))
    placed = lists.select("id", "component").distinct().join(areas.select(F.col("node").alias("id"), F.col("component").alias("area")), "id", "left")
    placed = placed.withColumn("area", F.coalesce("area", "id"))
    blocks = placed.groupBy("area").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    mine = F.pmod(F.xxhash64("id"), "blocks")
    meets = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.struct(F.least(k, mine).alias("x"), F.greatest(k, mine).alias("y")))
    dealt = placed.join(blocks, "area").select("id", "component", "area", F.explode(meets).alias("pair"))
    return dealt.join(sets, "id").groupBy("area", "pair").applyInPandas(_compared, f"a {kind}, b {kind}")


def near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Texts with at least 75 % of their joint shingles in common are linked;
    ``component_id`` is the least id that links lead to, and that document is kept. Null and
    blank texts have no shingles and link with nothing. Rows with equal ids should be equal: they are
    judged alike. Links are sure but for the sketches, which miss a pair at the threshold once in 10^8 or so.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = dict(docs.dtypes)["id"]
    sketches = docs.mapInArrow(_sketched, f"id {kind}, n long, signature binary, sketch array<long>")
    sketches = materialize(sketches, "sketches")
    classes = sketches.where("n > 0").groupBy("signature").agg(F.min("id").alias("id"))
    chosen = sketches.join(classes, ["signature", "id"], "left_semi").dropDuplicates(["id"])
    lists = materialize(inverted_lists(chosen), "lists")
    met = docs.join(lists.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"])
    sets = materialize(met.mapInArrow(_full, f"id {kind}, shingles array<long>"), "shingles")

    leaders = lists.groupBy("value").agg(F.max("typical").alias("typical"))
    leaders = lists.join(leaders, ["value", "typical"]).groupBy("value").agg(F.min("id").alias("id"), F.min_by("n", "id").alias("n"))
    near = _can_be_similar(F.col("p.n"), F.col("q.n"), F.least("p.n", "q.n"))
    stars = lists.alias("p").join(leaders.alias("q"), F.expr("p.value = q.value and p.id != q.id") & near)
    links = materialize(similar(stars.select(F.col("p.id").alias("a"), F.col("q.id").alias("b")).distinct(), sets), "links")
    groups = components(links)

    # Lists that still hold several groups, and what their documents can have in common with any other.
    grouped = lists.join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    split = grouped.groupBy("value").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x != y").select("value")
    still = grouped.join(split, "value", "left_semi")
    open_sets = sets.join(still.select("id").distinct(), "id", "left_semi").select("id", F.explode("shingles").alias("shingle"))
    common = open_sets.groupBy("shingle").agg(F.count("*").alias("sets")).where("sets > 1")
    most = open_sets.join(common, "shingle", "left_semi").groupBy("id").agg(F.count("*").alias("most"))
    still = still.join(most, "id")
    least = still.groupBy("value").agg(F.min("n").alias("least"))
    # The best partner is as small as the list allows, but holds all that is shared.
    still = still.join(least, "value").where(_can_be_similar(F.col("n"), F.greatest("least", "most"), F.col("most")))
    still = materialize(still.select("value", "id", "component"), "open-lists")
    more = links_across_groups(still, sets)
    named = groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more)
    groups = components(named)

    members = sketches.select("id", "n", "signature").join(classes.withColumnRenamed("id", "of"), "signature", "left")
    joined = members.join(groups.withColumnRenamed("node", "of"), "of", "left")
    component = F.when(F.col("n") > 0, F.coalesce("component", "of")).otherwise(F.col("id"))
    found = joined.select("id", F.col("n").alias("n_shingles"), component.alias("component_id"))
    return found.withColumn("kept", F.col("id") == F.col("component_id"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``."""
    return near_copies(read_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")
