"""The corpus pipeline, stage by stage."""

from pyspark.sql import functions as F

import corpus_pipeline
from gridrisk.llm import near_copies, quality
from gridrisk.session import materialize


def test_stages(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns, results = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, materialize(stage(spark, docs, small_dir), "stage")
        results.append(docs)
        assert docs.count() > 0
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns and docs.schema == before.schema
        assert docs.join(before, "doc_id", "left_anti").isEmpty()
    good, cleaned, single, mixed, encoded = results
    assert quality.judge(good).where("not kept").isEmpty()
    assert cleaned.where(F.length("text") != F.col("n_chars")).join(good.where(F.length("text") != F.col("n_chars")), "doc_id", "left_anti").isEmpty()
    assert quality.judge(cleaned).where("not kept").isEmpty()  # no scraps
    assert near_copies.near_copies(single).where("not kept").isEmpty()
    assert mixed.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 3
    assert encoded.count() == mixed.count() and encoded.where("n_tokens = 0").isEmpty()


def test_odd_rows(spark, small_dir):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    prose = "the of and to in is that it was for " + " ".join(f"word{i}" for i in range(60))
    rows = [(1, None, None, None, None), (2, "", "en", "a", 0), (3, prose, "en", None, 5), (4, prose, "en", None, 5)]
    for table in (spark.createDataFrame(rows, schema), spark.createDataFrame([], schema)):
        docs = table
        for _, stage in corpus_pipeline.STAGES:
            docs = materialize(stage(spark, docs, small_dir), "stage")
        assert {r.doc_id for r in docs.collect()} == ({3} if table.count() else set())
