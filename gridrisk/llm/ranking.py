"""Rank documents by how well they match test items, scoring few of them in full.

Each document's terms have impacts, which grow with how often they occur and fall with its length.
A sketch folds them into a fixed number of places: the largest impact of all terms whose hash leads there.
An item's terms look up their places, which gives at least its score. Documents are then scored exactly,
the highest bound first, until no bound reaches the item's worst place in the ranking.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridrisk.llm.terms import terms
from gridrisk.llm.totals import totals
from gridrisk.session import materialize
from gridrisk.sources.tables import read_table

BEST = 50
SKETCH = 1024  # places in a sketch
TERMS_PER_SEARCH = 100_000  # terms of all items that are looked up together, each counted for every item that holds it
CELLS = 4_000_000  # documents times terms, or places, held at once
MERGED_FROM = 1000  # groups of tasks whose rankings are merged first


class Items(NamedTuple):
    """Items looked up together: their distinct ``words``, and for each item the numbers of its own."""

    names: list[str | None]
    words: dict[bytes, int]
    asked: list[np.ndarray]


class Statistics(NamedTuple):
    """Over all documents: how many have terms, the number of their terms, and for each term of the items how many hold it."""

    documents: int
    terms: int
    holding: np.ndarray


def _known(text: pa.Scalar, words: dict[bytes, int]) -> tuple[int, np.ndarray]:
    """The number of terms in a text, and the numbers of those that items ask for."""
    found = terms(text.as_py())
    return len(found), np.fromiter((n for n in map(words.get, found) if n is not None), np.int64)


def corpus_statistics(texts: DataFrame, words: dict[bytes, int]) -> Statistics:
    """Count over all ``texts`` (``id``, ``text``)."""

    def measure(batch: pa.RecordBatch) -> np.ndarray:
        count = np.zeros(len(words) + 2, np.int64)
        for text in batch.column(1):
            n, known = _known(text, words)
            count[:2] += min(n, 1), n
            count[2 + np.unique(known)] += 1
        return count

    count = totals(texts, measure)
    return Statistics(count[0], count[1], count[2:]) if len(count) else Statistics(0, 0, count)


def relative_length(n_terms: int, corpus: Statistics) -> int:
    """Half of it is fixed, half in proportion: 100 for a document of average length."""
    return 50 + 50 * n_terms * corpus.documents // corpus.terms


def impacts(counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """What terms that occur ``counts`` times are worth in documents of such relative ``lengths``, before the terms' own weights."""
    return 1_000_000_000 * counts // (1000 * counts + 20 * lengths)


def exact_scores(rows: np.ndarray, asked: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Scores of documents, given as rows of impacts, for an item that asks for the terms ``asked``."""
    return rows[:, asked] @ weights[asked]


def _ranked(items: Items, corpus: Statistics, k: int):
    """A function for ``mapInArrow`` that finds the best documents of a task for each item."""
    weights = np.array([math.floor(1000 * math.log((2 * corpus.documents + 2) / (2 * df + 1))) for df in corpus.holding], np.int64)
    places = np.array([xxhash.xxh3_64_intdigest(w) % SKETCH for w in items.words], np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookups = np.zeros((SKETCH, len(items.names)))
        for item, asked in enumerate(items.asked):
            np.add.at(lookups[:, item], places[asked], weights[asked])
        scores = np.zeros((len(items.names), k), np.int64)  # 0: free
        ids = np.zeros_like(scores)
        size = max(1, CELLS // max(len(items.words), SKETCH))
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                part = batch.slice(at, size)
                found = [_known(text, items.words) for text in part.column(1)]
                doc_ids = part.column(0).to_numpy(zero_copy_only=False)
                owner = np.repeat(np.arange(len(found)), [len(known) for _, known in found])
                cells = owner * len(items.words) + np.concatenate([known for _, known in found])
                cells, counts = np.unique(cells, return_counts=True)
                docs, words = np.divmod(cells, len(items.words))
                rows = np.zeros((len(found), len(items.words)), np.int64)
                lengths = np.array([relative_length(n, corpus) for n, _ in found], np.int64)
                rows[docs, words] = impacts(counts, lengths[docs])
                sketches = np.zeros((len(found), SKETCH))
                np.maximum.at(sketches, (docs, places[words]), rows[docs, words])
                bounds = sketches @ lookups  # whole numbers below 2^53, so exact
                for item in np.flatnonzero((bounds.max(0) >= scores[:, -1]) & (bounds.max(0) > 0)):
                    order = np.argsort(-bounds[:, item], kind="stable")
                    for first in range(0, len(order), k):
                        next_docs = order[first : first + k]
                        likely = bounds[next_docs, item] >= max(scores[item, -1], 1)
                        next_docs = next_docs[likely]
                        new = np.concatenate([scores[item], exact_scores(rows[next_docs], items.asked[item], weights)])
                        new_ids = np.concatenate([ids[item], doc_ids[next_docs]])
                        best = np.lexsort((new_ids, -new))[:k]
                        scores[item], ids[item] = new[best], new_ids[best]
                        if not likely.all():
                            break
        item, place = np.nonzero(scores)
        yield pa.RecordBatch.from_arrays(
            [pa.array([items.names[i] for i in item], pa.string()), pa.array(ids[item, place]), pa.array(scores[item, place])], ["item_id", "doc_id", "score"]
        )

    return search


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [sorted(set(terms(text.as_py()))) for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.binary()))], ["item", "words"])


def rank_documents(docs: DataFrame, items: DataFrame, k: int = BEST) -> DataFrame:
    """The ``k`` documents (``doc_id``, ``text``) that match each of ``items`` (``item_id``, ``text``) best.

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``, a whole number above 0; ties go to the smaller id, and an item
    with fewer matches has fewer rows. Documents that share rare terms with the item come first, short ones before
    long ones. Null and blank texts match nothing. Documents without an id count in the statistics, but aren't ranked. Repeated
    documents are ranked each; items with equal ids (null among them) are one item with the terms of all. Items are looked up in groups
    of about :data:`TERMS_PER_SEARCH` terms, each of which takes two passes over the documents.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("binary").alias("text"))
    asked = items.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).mapInArrow(_words, "item string, words array<binary>")
    asked = asked.select("item", F.explode("words").alias("word")).groupBy("item").agg(F.collect_set("word").alias("words"))
    asked = materialize(asked, "items")
    groups = max(1, -(-(asked.agg(F.sum(F.size("words"))).first()[0] or 0) // TERMS_PER_SEARCH))
    schema = "item_id string, doc_id long, score long"
    found = docs.sparkSession.createDataFrame([], schema)
    for group in range(groups):
        rows = asked.where(F.pmod(F.xxhash64("item"), F.lit(groups)) == group).collect()
        words = {word: n for n, word in enumerate(sorted({bytes(w) for r in rows for w in r.words}))}
        corpus = corpus_statistics(texts, words)
        if words and corpus.documents:
            own = [np.array(sorted(words[bytes(w)] for w in r.words), np.int64) for r in rows]
            search = _ranked(Items([r.item for r in rows], words, own), corpus, k)
            found = found.union(texts.where("id is not null").mapInArrow(search, schema))

    def best(rows: DataFrame, *within: str) -> DataFrame:
        order = Window.partitionBy("item_id", *within).orderBy(F.desc("score"), "doc_id")
        return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    merged = best(found.withColumn("task", F.spark_partition_id() % MERGED_FROM), "task")
    return best(merged).select(F.col("item_id").cast(dict(items.dtypes)["item_id"]), "rank", "doc_id", "score")


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
