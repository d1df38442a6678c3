"""Headed CSV files read as text, and written so that they read back exactly."""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridrisk.functions import null_missing_tokens, to_number
from gridrisk.sources.records import read_records

LOG = logging.getLogger(__name__)

# On reading, an unquoted empty field is null and a quoted one ("") is
# empty text; this marker stands for "unquoted empty" and never occurs in data.
_UNQUOTED_EMPTY = "\u0000"

_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


# How values stand in a record, the same for reading and parsing.
_READ_OPTIONS = {
    "escape": '"',
    "quote": '"',
    "multiLine": True,
    "nullValue": _UNQUOTED_EMPTY,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "mode": "FAILFAST",
}


def csv_scan(
    spark: SparkSession,
    path: str,
    columns: dict[str, str] | list[str] | None = None,
    null_tokens: bool = True,
    line_order: str | None = None,
) -> DataFrame:
    """Read a headed CSV file, or a folder of them, as text, whole or by named columns.

    ``columns`` lists source names, or maps them to output names. Each file's own
    header says where they stand; naming a column that a file lacks is an error. Without
    ``columns``, all files must have the same header. Values keep their exact text,
    surrounding spaces included, except that a whole value equal to a
    missing-value token (empty, ``NA``, ``nan``, ``NULL``, ...) becomes null
    when ``null_tokens`` is on. ``.`` is not a token. ``line_order`` names an
    extra first column of numbers that rise with file name, then line. Large files are read by
    many tasks, also where values hold line breaks (see :func:`read_records`).
    """
    records, headers = read_records(spark, path)
    if not headers:
        raise ValueError(f"no headed files in {path}")
    if columns is None and len(headers) > 1:
        raise ValueError(f"files in {path} differ in their headers")
    names = dict(columns) if isinstance(columns, dict) else {c: c for c in columns or headers[0]}
    if absent := sorted({c for header in headers for c in names if c not in header}):
        raise ValueError(f"columns not in every file of {path}: {', '.join(absent)}")

    value = null_missing_tokens if null_tokens else lambda c: c
    parsed = None
    for number, header in enumerate(headers):
        whole = F.from_csv("record", ", ".join(f"c{i} string" for i in range(len(header))), _READ_OPTIONS)
        wanted = F.transform(F.array(whole), lambda row: F.struct(*[value(row[f"c{header.index(c)}"]).alias(name) for c, name in names.items()]))
        parsed = F.when(F.col("header") == number, wanted) if parsed is None else parsed.when(F.col("header") == number, wanted)
    return records.select(*([F.col("place").alias(line_order)] if line_order else []), F.inline(parsed))


def csv_sink(df: DataFrame, path: str) -> str:
    """Write ``df`` as a headed CSV folder at ``path``, replacing earlier content
    and creating missing parent folders. No index column is written; spaces,
    quotes, newlines and non-ASCII text are kept; null is written as an empty
    field and empty text as ``""``, so :func:`read_back` tells them apart."""
    df.write.mode("overwrite").options(**_WRITE_OPTIONS).csv(path)
    return path


def read_back(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read a folder written by :func:`csv_sink` as text (no token nulling),
    then cast to ``schema`` by column name when one is given."""
    df = spark.read.csv(path, header=True, inferSchema=False, enforceSchema=False, **_READ_OPTIONS)
    if schema is None:
        return df
    st = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in st.fields])


# Column types of a stored training table; identifiers stay text.
TRAINING_TYPES = {
    "utility_number": "string",
    "utility_name": "string",
    "state": "string",
    "ownership": "string",
    "primary_storm_type": "string",
    "storm_event_count": "double",
    "total_property_damage_usd": "double",
    "total_crop_damage_usd": "double",
    "county_count": "double",
    "saidi_minutes": "double",
    "saifi_interruptions": "double",
    "caidi_minutes": "double",
    "population_served": "double",
    "outage_risk": "int",
}


def training_scan(
    spark: SparkSession, path: str, fallback: str | None = None, types: dict[str, str] = TRAINING_TYPES
) -> DataFrame:
    """Load a stored training table from a headed CSV.

    Known columns get their types from ``types`` (text columns never become
    numbers, even when all digits); numbers that do not parse, ``NaN`` and
    missing-value tokens become null; other columns stay text. A missing path
    is an error unless ``fallback`` names another path, which is read instead.
    """
    try:
        raw = csv_scan(spark, path)
    except AnalysisException as e:
        if fallback is None or "PATH_NOT_FOUND" not in str(e):
            raise
        LOG.warning("training source %s not found; reading %s", path, fallback)
        raw = csv_scan(spark, fallback)
    out = []
    for c in raw.columns:
        t = types.get(c, "string")
        if t == "string":
            out.append(F.col(c))
        elif t == "double":
            out.append(to_number(c).alias(c))
        else:
            out.append(to_number(c).cast(t).alias(c))
    return raw.select(*out)
