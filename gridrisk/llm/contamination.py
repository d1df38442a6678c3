"""Find passages of test sets in documents, many at once, without looking at every word.

The search goes along a text with a window as long as the passages, and looks up the last two words in it.
A shift table tells how far on the next passage can end at best, so that most words are passed over. Where
it is no step at all, the passages that end with these words and begin like the window are compared with it word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridrisk.llm.terms import terms
from gridrisk.session import materialize
from gridrisk.sources.tables import read_table

WINDOW = 10  # words
BLOCK = 2  # words looked up at once
PASSAGES_PER_SEARCH = 100_000  # about 60 MB in each worker

SPANS = "array<struct<start:int,stop:int>>"


class PassageSearch:
    """Search for passages of one length: ``passages`` maps each, a tuple of words, to the names of the items that hold it."""

    def __init__(self, passages: dict[tuple[bytes, ...], set[str]]):
        self.length = len(next(iter(passages)))
        self.block = min(BLOCK, self.length)
        self.farthest = self.length - self.block + 1
        self.shifts: dict[tuple[bytes, ...], int] = {}
        self.endings: dict[tuple[bytes, ...], dict[tuple[bytes, ...], list]] = defaultdict(lambda: defaultdict(list))
        for words, names in passages.items():
            for stop in range(self.block, self.length + 1):
                part = words[stop - self.block : stop]
                self.shifts[part] = min(self.shifts.get(part, self.farthest), self.length - stop)
            self.endings[words[-self.block :]][words[: self.block]].append((words, names))

    def find(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """Where passages begin in ``words``, and the names of their items."""
        shifts, block, farthest, stop = self.shifts, self.block, self.farthest, self.length
        while stop <= len(words):
            ending = tuple(words[stop - block : stop])
            shift = shifts.get(ending, farthest)
            if shift:
                stop += shift
                continue
            start = stop - self.length
            for passage, names in self.endings[ending].get(tuple(words[start : start + block]), ()):
                if tuple(words[start:stop]) == passage:
                    yield start, names
            stop += 1


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = set()
        for name, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            words = terms(text.as_py())
            rows |= {(name, b" ".join(words[i : i + WINDOW])) for i in range(max(len(words) - WINDOW + 1, min(len(words), 1)))}
        names, windows = zip(*rows) if rows else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(windows, pa.binary())], ["item", "window"])


def _searched(passages: Iterable):
    """A function for ``mapInArrow`` that looks for rows of ``item`` and ``window`` in texts."""
    by_length: dict[int, dict] = defaultdict(lambda: defaultdict(set))
    for item, window in passages:
        words = tuple(bytes(window).split())
        by_length[len(words)][words] |= {item} - {None}
    by_length = {n: dict(found) for n, found in by_length.items()}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [PassageSearch(found) for found in by_length.values()]
        for batch in batches:
            counts, spans, items = [], [], []
            for text in batch.column(2):
                words, hits, names = terms(text.as_py()), [], set()
                for one in searches:
                    for start, found in one.find(words):
                        hits.append((start, start + one.length))
                        names |= found
                joined: list[dict] = []
                for start, stop in sorted(hits):
                    if joined and start <= joined[-1]["stop"]:
                        joined[-1]["stop"] = max(stop, joined[-1]["stop"])
                    else:
                        joined.append({"start": start, "stop": stop})
                counts.append(len(words))
                spans.append(joined)
                items.append(sorted(names))
            kinds = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())])), pa.list_(pa.string())
            columns = [batch.column(0), batch.column(1), pa.array(counts, pa.int64()), pa.array(spans, kinds[0]), pa.array(items, kinds[1])]
            yield pa.RecordBatch.from_arrays(columns, ["id", "key", "n_words", "spans", "items"])

    return search


def words_in(spans: Column) -> Column:
    """How many words lie in any of the ``spans``, which may overlap."""
    start = F.struct(F.lit(0).alias("stop"), F.lit(0).cast("long").alias("words"))
    new = lambda so_far, span: F.greatest(span["stop"] - F.greatest(span["start"], so_far["stop"]), F.lit(0))
    step = lambda so_far, span: F.struct(F.greatest(so_far["stop"], span["stop"]).alias("stop"), (so_far["words"] + new(so_far, span)).alias("words"))
    return F.aggregate(F.array_sort(spans), start, step, lambda end: end["words"])


def find_passages(
    docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """Every document with the passages of ``items`` in it: ``id``, ``n_words``, ``spans`` and ``items``.

    A passage is ten words of an item in a row, or all its words if they are fewer. Letter case of A-Z and
    punctuation don't matter. ``spans`` give the first word of each hit and the one behind its last, from 0; ``items`` names the items, sorted.
    Null and blank texts have no words. Items without an id are looked for but not named, and items
    with equal ids count as one. There is one row per row of ``docs``, equal or not. Items of any number are looked for in groups
    of :data:`PASSAGES_PER_SEARCH` passages, each of which takes one pass over the documents.
    """
    passages = items.select(F.col(item_column).cast("string"), F.col(item_text).cast("binary")).mapInArrow(_windows, "item string, window binary")
    passages = materialize(passages.distinct(), "passages")
    groups = max(1, -(-passages.count() // PASSAGES_PER_SEARCH))
    dealt = passages.withColumn("group", F.pmod(F.xxhash64("item", "window"), F.lit(groups)))
    # The key tells rows apart that share an id; equal rows have equal results.
    texts = docs.select(F.col(id_column).alias("id"), F.xxhash64(id_column, text_column).alias("key"), F.col(text_column).cast("binary").alias("text"))
    schema = f"id {dict(texts.dtypes)['id']}, key long, n_words long, spans {SPANS}, items array<string>"
    found = [texts.mapInArrow(_searched(dealt.where(F.col("group") == g).select("item", "window").collect()), schema) for g in range(groups)]
    first, *others = found
    if others:
        hits = reduce(DataFrame.union, others).where("size(spans) > 0").dropDuplicates(["key", "spans", "items"]).groupBy("key")
        hits = hits.agg(F.flatten(F.collect_list("spans")).alias("more_spans"), F.flatten(F.collect_list("items")).alias("more_items"))
        spans = F.array_sort(F.concat("spans", F.coalesce("more_spans", F.array().cast(SPANS))))
        names = F.array_sort(F.array_union("items", F.coalesce("more_items", F.array().cast("array<string>"))))
        first = first.join(hits, "key", "left").withColumns({"spans": spans, "items": names})
    return first.select("id", "n_words", "spans", "items")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand in passages of the benchmark, and which items these are from."""
    docs, items = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    found = find_passages(docs, items).withColumn("n_hit", words_in(F.col("spans")))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
