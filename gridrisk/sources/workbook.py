"""Spreadsheet (.xlsx) sheets read as rows of cell text, one workbook per task.

Spark has no spreadsheet source, so workbooks are loaded with the
``binaryFile`` source and decoded on the executors: each task opens its
workbooks with ``zipfile``, finds the named sheet, and streams its rows with
an incremental XML parser, yielding Arrow-friendly batches.
"""

from __future__ import annotations

import io
import math
import re
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import islice
from typing import IO
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_M = "{%s}" % _NS["m"]
_LETTERS = re.compile("[A-Z]+")
_CHUNK_BYTES = 1 << 16
_BATCH_ROWS = 10_000

CELLS_SCHEMA = "path string, row_no bigint, cells array<string>"


@cache
def _column_index(letters: str) -> int:
    if not _LETTERS.fullmatch(letters):
        raise ValueError(f"no column {letters!r}")
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _sheet_member(zf: zipfile.ZipFile, sheet: str) -> str | None:
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    rid = None
    for s in book.iter(f"{_M}sheet"):
        if s.get("name") == sheet:
            rid = s.get("{%s}id" % _NS["r"])
    if rid is None:
        return None
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter("{%s}Relationship" % _NS["rel"]):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else f"xl/{target}"
    return None


def _children(xml: IO[bytes], parent: str) -> Iterator[ET.Element]:
    """The elements right under ``parent``, a path from the root, as they become complete.

    They are looked for once per chunk of the file and then leave the tree. So memory holds only a chunk's
    elements, and Python isn't called for each of the many elements inside them.
    """
    builder = ET.TreeBuilder()
    top = builder.start("top", {})  # the parser adds the root to it
    parser = ET.XMLParser(target=builder)
    found = None
    while chunk := xml.read(_CHUNK_BYTES):
        parser.feed(chunk)
        found = top.find(parent) if found is None else found
        if found is not None:
            complete = found[:-1]  # the last one may still be open
            del found[:-1]
            yield from complete
    parser.close()
    found = top.find(parent) if found is None else found
    yield from found if found is not None else ()


def _text(el: ET.Element) -> str:
    return "".join([t.text or "" for t in el.iter(f"{_M}t")])


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    with zf.open("xl/sharedStrings.xml") as xml:
        return [_text(si) for si in _children(xml, f"{_M}sst") if si.tag == f"{_M}si"]


def _number_text(v: str) -> str:
    # Whole numbers are shown without a trailing ".0"; others as stored.
    try:
        f = float(v)
    except ValueError:
        return v
    if math.isfinite(f) and f.is_integer() and abs(f) < 1e15:
        return str(int(f))
    return v


def _cell_text(c, strings: list[str]) -> str | None:
    t = c.get("t")
    if t == "inlineStr":
        return _text(c)
    v = c.find(f"{_M}v")
    if v is None or v.text is None:
        return None
    if t == "s":
        return strings[int(v.text)]
    if t in ("str", "e"):
        return v.text
    if t == "b":
        return "TRUE" if v.text == "1" else "FALSE"
    return _number_text(v.text)


def sheet_rows(content: bytes, sheet: str):
    """Yield (row_no, cells) of one workbook's sheet; omitted cells are None."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        member = _sheet_member(zf, sheet)
        if member is None:
            raise ValueError(f"no sheet {sheet!r}")
        strings = _shared_strings(zf)
        next_row = 0
        with zf.open(member) as xml:
            for row in _children(xml, f"*/{_M}sheetData"):
                if row.tag != f"{_M}row":
                    continue
                r = row.get("r")
                row_no = int(r) - 1 if r else next_row
                cells: list[str | None] = []
                for c in row.iter(f"{_M}c"):
                    ref = c.get("r")
                    pos = _column_index(ref.rstrip("0123456789")) if ref else len(cells)
                    cells.extend([None] * (pos - len(cells)))
                    cells.append(_cell_text(c, strings))
                yield row_no, cells
                next_row = row_no + 1


def named_rows(rows: Iterable[tuple[int, list]], header_row: int, headers: list[str]) -> Iterator[list]:
    """The cells under ``headers`` of each row after the header row."""
    places = None
    for row_no, cells in rows:
        if row_no == header_row:
            names = [(name or "").strip() for name in cells]
            absent = [name for name in headers if name not in names]
            if absent:
                raise ValueError(f"no column {', '.join(absent)}")
            places = [names.index(name) for name in headers]
        elif places is not None:
            yield [cells[place] if place < len(cells) else None for place in places]
    if places is None:
        raise ValueError(f"no header row {header_row}")


def _decoded(spark: SparkSession, paths: str | list[str], read: Callable, schema: str) -> DataFrame:
    # The rows that read(path, content) finds in each workbook.
    files = spark.read.format("binaryFile").load(paths).select("path", "content")
    if not files.inputFiles():
        raise ValueError(f"no workbooks in {paths}")
    names = [column.split()[0] for column in schema.split(", ")]

    def run(batches):
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                try:
                    rows = iter(read(path, bytes(content)))
                    while batch := list(islice(rows, _BATCH_ROWS)):
                        yield pd.DataFrame(batch, columns=names, dtype=object)
                except ValueError as error:
                    raise ValueError(f"{path}: {error}") from error

    return files.mapInPandas(run, schema)


def sheet_cells(spark: SparkSession, paths: str | list[str], sheet: str) -> DataFrame:
    """Rows ``(path, row_no, cells)`` of the named sheet of every workbook.

    ``row_no`` is the 0-based sheet row; only the named sheet is decoded. A
    workbook without it is an error, and so is a folder without workbooks.
    """

    def read(path, content):
        return ((path, row_no, cells) for row_no, cells in sheet_rows(content, sheet))

    return _decoded(spark, paths, read, CELLS_SCHEMA)


def workbook_scan(
    spark: SparkSession,
    paths: str | list[str],
    sheet: str,
    header_row: int,
    columns: dict[str, str],
) -> DataFrame:
    """Read a sheet whose header is on ``header_row`` (0 or 1) from many workbooks.

    ``columns`` maps header texts to output names (in output order); every
    value stays text, whole numbers without ``.0``, omitted cells null. Columns
    are found by each workbook's own header; one without them is an error.
    """

    def read(path, content):
        return named_rows(sheet_rows(content, sheet), header_row, list(columns))

    return _decoded(spark, paths, read, ", ".join(f"{name} string" for name in columns.values()))


# Header texts of the roster and territory sheets and their column names.
ROSTER_COLUMNS = {
    "Data Year": "data_year",
    "Utility Number": "utility_number",
    "Utility Name": "utility_name",
    "State": "state",
    "Ownership Type": "ownership",
}
TERRITORY_COLUMNS = {"Utility Number": "utility_number", "State": "state", "County": "county"}


def reliability_sheet(spark: SparkSession, paths: str | list[str], sheet: str = "Reliability_States") -> DataFrame:
    """The reliability sheet as ``(row_no, cells)``, for positional reading."""
    return sheet_cells(spark, paths, sheet).select("row_no", "cells")
