"""Keep the collapsed pre-joined table current as source rows arrive.

The partial results of every batch are stored, so earlier source rows are never read again. Each
version of the table names the partial results that it was made from, and the last batch in them: a batch that
is repeated after a failure is so recognised, and one that failed half-way has no effect. Partial
results of like size are merged now and then, so their number grows with the logarithm of the batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gridrisk.operators.labels import risk_label
from gridrisk.operators.prejoined import Parts, collapse_parts, merge_parts, parts_of
from gridrisk.schemas import TRAINING_COLUMNS
from gridrisk.session import materialize, run_folder
from gridrisk.sources.versions import new_version, put_in_use, version_in_use

#: So many partial results of one size are merged into one of the next.
MERGED_AT_ONCE = 8

_PROGRESS = "folder string, size int, last_batch long"


def _write_parts(parts: Parts, folder: str) -> str:
    for name, table in parts._asdict().items():
        table.write.parquet(f"{folder}/{name}")
    return folder


def _read_parts(spark: SparkSession, folders: list[str]) -> Parts:
    parts = [Parts(*[spark.read.parquet(f"{folder}/{name}") for name in Parts._fields]) for folder in folders]
    return merge_parts(*parts) if len(parts) > 1 else parts[0]


def add_rows(home: str, rows: DataFrame, batch: int) -> None:
    """Bring the table at ``home`` up to date with new source rows.

    ``batch`` numbers must rise; a batch that the table already has is left out. The
    labels of all rows are made anew, since the cutoffs are those of the whole table.
    """
    spark = rows.sparkSession
    current = version_in_use(spark, home)
    progress = spark.read.schema(_PROGRESS).parquet(f"{current}/progress").collect() if current else []
    if progress and batch <= progress[0]["last_batch"]:
        return
    version = new_version(home)
    stored = sorted(((r["size"], r["folder"]) for r in progress), reverse=True)
    stored.append((0, _write_parts(parts_of(rows), f"{version}/parts-0")))
    while len(same := [folder for size, folder in stored if size == stored[-1][0]]) == MERGED_AT_ONCE:
        size = stored[-1][0] + 1
        stored = [*stored[:-MERGED_AT_ONCE], (size, _write_parts(_read_parts(spark, same), f"{version}/parts-{size}"))]
    spark.createDataFrame([(folder, size, batch) for size, folder in stored], _PROGRESS).coalesce(1).write.parquet(f"{version}/progress")
    collapsed = collapse_parts(_read_parts(spark, [folder for _, folder in stored]))
    risk_label(materialize(collapsed, "collapsed_rows")).select(*TRAINING_COLUMNS).write.parquet(f"{version}/table")
    put_in_use(spark, home, version)


def current_table(spark: SparkSession, home: str) -> DataFrame:
    """The collapsed, labelled table of all source rows added so far."""
    version = version_in_use(spark, home)
    if version is None:
        raise FileNotFoundError(f"no table in {home}")
    return spark.read.parquet(f"{version}/table")


def start_update_stream(
    spark: SparkSession, source: str, home: str, files_per_batch: int = 1000, trigger: dict | None = None
) -> StreamingQuery:
    """Start adding pre-joined parquet files that land in ``source``, a folder or a pattern, to the table at ``home``.

    Progress is kept at ``home`` too, so a stream started again there goes on where it stopped.
    ``trigger`` is passed to ``DataStreamWriter.trigger``.
    """
    stream = spark.readStream.schema(spark.read.parquet(source).schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    writer = stream.writeStream.foreachBatch(lambda rows, batch: add_rows(home, rows, batch)).option("checkpointLocation", f"{home}/checkpoint")
    return (writer.trigger(**trigger) if trigger else writer).start()


def update_prejoined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the pre-joined table into a new collapsed table and return that after the last batch."""
    home = run_folder(spark, "update_prejoined")
    source = f"{data_dir.rstrip('/')}/merged_outages.parque[t]"  # streams read a single file only by a pattern
    start_update_stream(spark, source, home, trigger={"availableNow": True}).awaitTermination()
    return current_table(spark, home)
