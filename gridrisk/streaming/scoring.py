"""Score requests continuously as request files arrive.

Each row is scored on its own: no windows, watermarks or state, so a late
or redelivered request is simply scored when it arrives. Every micro-batch
looks for a new version of the stored model and loads it if there is one, so a model saved
during the run takes effect from the next batch, and saving never disturbs a running one. Results and rejects of batch ``n`` are written to their own
``batch=<n>`` folders with overwrite, so a batch replayed after a restart
replaces its earlier output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gridrisk.operators.model import load_version
from gridrisk.plans.model import score_requests
from gridrisk.sources.versions import version_in_use

REQUEST_SCHEMA = (
    "request_id bigint, sent_at timestamp_ntz, received_at timestamp_ntz, content_type string, body string"
)

RESULT_SCHEMA = "request_id bigint, prediction int, label string, confidence double"


def start_score_stream(
    spark: SparkSession,
    requests_dir: str,
    model_path: str,
    output_dir: str,
    rejects_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start scoring parquet request files that land in ``requests_dir``.

    Files are taken oldest first, ``files_per_batch`` at a time, with a fixed
    schema. ``trigger`` is passed to ``DataStreamWriter.trigger`` (for
    example ``{"availableNow": True}`` to drain what is there and stop).
    """
    stream = (
        spark.readStream.schema(REQUEST_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(requests_dir)
    )

    loaded: dict = {}  # the version last used

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        version = version_in_use(spark, model_path)
        if version is None:
            raise FileNotFoundError(f"no model in {model_path}")
        if version not in loaded:
            model = load_version(version, spark)
            loaded.clear()
            loaded[version] = model
        # One task may read a whole file, but scoring takes far longer than reading.
        batch = batch.repartition(spark.sparkContext.defaultParallelism)
        out = score_requests(loaded[version], batch, f"{rejects_dir}/batch={batch_id}")
        out.write.mode("overwrite").parquet(f"{output_dir}/batch={batch_id}")

    writer = stream.writeStream.foreachBatch(score_batch).option("checkpointLocation", checkpoint_dir)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_results(spark: SparkSession, output_dir: str) -> DataFrame:
    """All results written so far by :func:`start_score_stream`."""
    return spark.read.schema(RESULT_SCHEMA).parquet(output_dir).select(
        "request_id", "prediction", "label", "confidence"
    )
