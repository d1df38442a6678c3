"""From raw documents to token ids: filter, clean, deduplicate, mix and encode a corpus.

``STAGES`` names the steps in order. Each takes the documents that the step
before kept and returns those it keeps, with the same columns; the last returns token ids.
``run`` writes each step's result to the shared folder, where the next reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridrisk.llm import byte_pairs, line_runs, mixing, near_copies, quality
from gridrisk.session import materialize
from gridrisk.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass all quality rules. Null and empty texts don't."""
    return quality.judge(docs).where("kept").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has. Those of which too little is left to pass the quality rules go."""
    rest = line_runs.drop_repeated_runs(docs)
    length = F.length("text").cast(dict(docs.dtypes)["n_chars"])
    rest = rest.withColumn("n_chars", F.when(F.col("removed_words") > 0, length).otherwise(F.col("n_chars")))
    judged = quality.judge(rest.withColumn("shortened", F.when(F.col("removed_words") > 0, F.col("text"))), "shortened")
    return judged.where("removed_words = 0 or kept").select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    kept = near_copies.near_copies(docs).where("kept").select(F.col("id").alias("doc_id"))
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix takes them: up to three rows each, or none."""
    sized = docs.select("doc_id", "source", F.size(quality.words_of(F.col("text"))).cast("long").alias("size"))
    repeats = mixing.mix(sized).where("repeats > 0").groupBy("doc_id").agg(F.max("repeats").cast("int").alias("repeats"))
    taken = docs.join(repeats, "doc_id")
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), "repeats"))).select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of each row (4 little-endian bytes each) and their number, with all columns but the text."""
    encoded = byte_pairs.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_passages),
    ("near-copy dedup", keep_one_of_near_copies),
    ("source mix", mix_sources),
    ("byte-pair encoding", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the documents of ``data_dir`` through all stages."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
