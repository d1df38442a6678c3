"""Checks and normalization of a loaded training source."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridrisk.functions import parse_amount, state_code_or_original, strip, to_number
from gridrisk.schemas import MODEL_INPUTS, NUMERIC_FEATURES, TARGET


def _numeric_or_zero(c: str, dtype) -> F.Column:
    col = F.col(c)
    if dtype in ("double", "float"):
        value = F.when(~F.isnan(col), col)
    elif dtype in ("int", "bigint", "smallint", "tinyint") or dtype.startswith("decimal"):
        value = col.cast("double")
    else:
        value = to_number(col.cast("string"))
    return F.coalesce(value.cast("double"), F.lit(0.0))


def normalize_table(df: DataFrame) -> DataFrame:
    """Normalize a training source; which steps run depends on its columns.

    * ``state`` is added from ``STATE`` (six full names mapped, anything else
      kept) when only ``STATE`` exists; ``STATE`` stays.
    * ``<name>_usd`` is added from ``damage_property`` / ``damage_crops`` when
      present, as parsed dollar amounts.
    * Each numeric feature present becomes a double with null, NaN and
      unparseable values replaced by 0.

    Other columns and all rows are unchanged.
    """
    cols = df.columns
    added = {}
    if "STATE" in cols and "state" not in cols:
        added["state"] = state_code_or_original("STATE")
    for raw in ("damage_property", "damage_crops"):
        if raw in cols:
            added[f"{raw}_usd"] = parse_amount(raw)
    out = df.withColumns(added) if added else df
    types = dict(out.dtypes)
    fills = {c: _numeric_or_zero(c, types[c]) for c in NUMERIC_FEATURES if c in types}
    return out.withColumns(fills) if fills else out


def feature_contract(df: DataFrame, inputs: tuple[str, ...] = MODEL_INPUTS, target: str = TARGET) -> DataFrame:
    """The model inputs and the target, in model order; other columns dropped.

    Fails with one error naming every absent column. Types are not checked.
    """
    wanted = (*inputs, target)
    absent = [c for c in wanted if c not in df.columns]
    if absent:
        raise ValueError(f"missing model columns: {', '.join(absent)}")
    return df.select(*wanted)


# Values offered for each categorical input when the table has none.
FALLBACK_OPTIONS = {
    "states": ["TX", "FL", "CA", "NY", "IL", "AL"],
    "ownerships": ["Investor Owned", "Municipal", "Cooperative", "Federal"],
    "storm_types": ["Thunderstorm Wind", "Hurricane", "Winter Storm", "Tornado", "Flood", "Heat"],
}

# Which column of the training table each list of options comes from.
OPTION_FIELDS = {"states": "state", "ownerships": "ownership", "storm_types": "primary_storm_type"}


def category_domains(df: DataFrame) -> DataFrame:
    """One row per (field, value) offered for each categorical input.

    Values are the distinct non-null stripped texts of the column, dropping
    empty ones, ranked by code point. A field with no value, or whose column
    is missing, gets its fallback list in its listed order.
    """
    spark = df.sparkSession
    present = [(f, c) for f, c in OPTION_FIELDS.items() if c in df.columns]
    if present:
        stack = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), strip(c).alias("value")) for f, c in present]))
        values = (
            df.select(stack.alias("_o"))
            .select("_o.field", "_o.value")
            .where(F.col("value").isNotNull() & (F.length("value") > 0))
            .distinct()
        )
    else:
        values = spark.createDataFrame([], "field string, value string")
    # Ranked within a field: one window partition per field, over distinct values.
    ranked = values.withColumn("rank", F.row_number().over(Window.partitionBy("field").orderBy("value")).cast("int"))
    fallback = spark.createDataFrame(
        [(f, v, i + 1) for f, vs in FALLBACK_OPTIONS.items() for i, v in enumerate(vs)],
        "field string, value string, rank int",
    )
    have = ranked.select("field").distinct()
    return ranked.unionByName(fallback.join(have, "field", "left_anti"))

