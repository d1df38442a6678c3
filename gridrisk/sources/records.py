"""CSV records of large files, read in parallel though quoted values may hold line breaks.

Where a record ends depends on all quotes before, so Spark would read each such file in one task. Here
a first pass over the blocks of all files only counts quotes. Added up along each file, they tell whether a block
begins inside a quoted value, and the second pass cuts every block at true ends of records. The few records
that reach over a block's end are put together from their pieces.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Records of one block are numbered below this.
RECORDS = 1 << 40

_BLOCK = "path string, start long, block long, quotes long, ends_even boolean, ends_odd boolean, header string"


class Block(NamedTuple):
    """A stretch of a file: its ``number`` in the order of all, the file's ``header``, whether that stands here
    (``first``), and the number of the block where the record began that is open at its start, if any."""

    number: int
    header: int
    first: bool
    opened: int | None


def _lines(spark: SparkSession, path: str) -> DataFrame:
    # Only \n parts lines here, so that other line breaks inside values stay as they are.
    lines = spark.read.text(path, lineSep="\n")
    place = F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start")
    return lines.select("value", F.xxhash64(*place).alias("block"), *place)


def _stretches(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
    """The rows of each block in a batch, with the number of quotes up to each row's end."""
    blocks = batch.column(1).to_numpy()
    edges = np.flatnonzero(np.diff(blocks, prepend=blocks[:1] - 1, append=blocks[-1:] - 1))
    for start, stop in zip(edges, edges[1:]):
        rows = batch.slice(start, stop - start)
        yield int(blocks[start]), rows, np.cumsum(pc.count_substring(rows.column(0), '"').to_numpy())


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: dict[int, dict] = {}
    for batch in batches:
        for block, rows, quotes in _stretches(batch):
            if block not in found:
                place = {c: rows.column(c)[0].as_py() for c in ("path", "start")}
                found[block] = {**place, "block": block, "quotes": 0, "ends_even": False, "ends_odd": False, "header": None}
            one = found[block]
            odd = (quotes + one["quotes"]) % 2 == 1
            if one["start"] == 0 and not one["ends_even"]:
                stop = len(odd) if odd.all() else int(odd.argmin()) + 1
                lines = rows.column(0).slice(0, stop).to_pylist()
                one["header"] = "\n".join([one["header"], *lines] if one["header"] is not None else lines)
            one["ends_odd"] |= bool(odd.any())
            one["ends_even"] |= not odd.all()
            one["quotes"] += int(quotes[-1])
    names = [field.split()[0] for field in _BLOCK.split(", ")]
    if found:
        yield pa.RecordBatch.from_pylist([{n: one[n] for n in names} for one in found.values()], _types())


def _types() -> pa.Schema:
    kinds = {"string": pa.string(), "long": pa.int64(), "boolean": pa.bool_()}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in _BLOCK.split(", "))])


def _laid_out(rows: list) -> tuple[dict[int, Block], list[str]]:
    """Every block by its key, and the distinct headers."""
    blocks, headers = {}, {}
    path = None
    for number, r in enumerate(sorted(rows, key=lambda r: (r["path"], r["start"]))):
        if r["path"] != path:
            path, inside, opened, header = r["path"], 0, None, headers.setdefault((r["header"] or "").rstrip("\r"), len(headers))
        blocks[r["block"]] = Block(number, header, r["start"] == 0, opened if inside else None)
        if not inside or r["ends_odd"]:
            opened = number  # whatever is open at the end began here
        inside = (inside + r["quotes"]) % 2
    return blocks, list(headers)


def _cut(blocks: dict[int, Block]):
    """A function for ``mapInArrow``: lines to records, and pieces of those that reach over a block's end."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, block, quotes_before, count, open_lines = None, None, 0, 0, []

        def told(records: list[str], opened: int | None = None, at: int = 0) -> pa.RecordBatch:
            n, place = len(records), block.number * RECORDS + at
            columns = pa.array(range(place, place + n), pa.int64()), pa.array([block.header] * n, pa.int32()), pa.array([opened] * n, pa.int64())
            return pa.RecordBatch.from_arrays([*columns, pa.array(records, pa.string())], ["place", "header", "opened", "record"])

        def rest() -> Iterator[pa.RecordBatch]:
            # What is open at the end of a block.
            if open_lines:
                began_before = block.opened is not None and count == 0
                yield told(["\n".join(open_lines)], block.opened if began_before else block.number, count)

        for batch in batches:
            for here, rows, quotes in _stretches(batch):
                if here != key:
                    yield from rest()
                    if here not in blocks:
                        raise RuntimeError("the files, or the settings for splitting them, changed since they were opened")
                    key, block, count, open_lines = here, blocks[here], 0, []
                    quotes_before = int(block.opened is not None)
                lines = rows.column(0).to_pylist()
                ends = np.flatnonzero((quotes + quotes_before) % 2 == 0)
                quotes_before += int(quotes[-1])
                if not len(ends):
                    open_lines += lines
                    continue
                starts = np.append(0, ends[:-1] + 1)
                records = [lines[a] if a == b else "\n".join(lines[a : b + 1]) for a, b in zip(starts, ends)]
                if open_lines:
                    records[0] = "\n".join([*open_lines, records[0]])
                open_lines = lines[ends[-1] + 1 :]
                if count == 0 and (block.first or block.opened is not None):
                    if not block.first:
                        yield told(records[:1], block.opened)
                    records, count = records[1:], 1
                yield told(records, at=count)
                count += len(records)
        yield from rest()

    return cut


def read_records(spark: SparkSession, path: str) -> tuple[DataFrame, list[list[str]]]:
    """The records of headed CSV files, and the distinct headers of the files, as lists of names.

    The records have ``place``, a number that rises with file name and line, ``header``, the number of their file's
    header in the list, and ``record``, their text. Headers and empty lines are left out. Counts the quotes of all files when called.
    Each task is told about all blocks, some hundred bytes for each 128 MB of input. A header must end in its file's first block.
    """
    lines = _lines(spark, path)
    blocks, headers = _laid_out(lines.mapInArrow(_counted, _BLOCK).collect())
    pieces = lines.select("value", "block").mapInArrow(_cut(blocks), "place long, header int, opened long, record string")
    records = pieces.where("opened is null").drop("opened")
    if any(block.opened is not None for block in blocks.values()):
        in_order = F.array_sort(F.collect_list(F.struct("place", "record")))
        joined = pieces.where("opened is not null").groupBy("opened", "header").agg(in_order.alias("parts"))
        records = records.union(joined.select(F.col("parts")[0]["place"], "header", F.array_join("parts.record", "\n")))
    records = records.withColumn("record", F.rtrim("record", F.lit("\r"))).where("record != ''")
    return records, [next(csv.reader([h.lstrip("﻿")]), []) for h in headers]
