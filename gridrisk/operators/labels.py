"""Defaults, risk cutoffs, labels and label reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridrisk.operators.quantiles import quantiles
from gridrisk.schemas import NUMERIC_FEATURES, TARGET, UNKNOWN

# The three measures that define high risk, with the quantile of each.
CUTOFFS = (
    ("saidi_cutoff", "saidi_minutes", 0.5, True),
    ("storm_cutoff", "storm_event_count", 0.75, False),
    ("damage_cutoff", "total_property_damage_usd", 0.75, False),
)


def fill_defaults(df: DataFrame) -> DataFrame:
    """Numeric features as double with null replaced by 0; null ownership and
    storm type replaced by ``Unknown``. Real zeros and negatives stay."""
    filled = {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in NUMERIC_FEATURES if c in df.columns}
    for c in ("ownership", "primary_storm_type"):
        if c in df.columns:
            filled[c] = F.coalesce(F.col(c), F.lit(UNKNOWN))
    return df.withColumns(filled)


def risk_cutoffs(df: DataFrame, approximate: bool = False, accuracy: int = 10_000) -> DataFrame:
    """One row: median of positive SAIDI, 75th percentiles of storm count and
    property damage, over every row of ``df``.

    Exact quantiles interpolate linearly between order statistics; the SAIDI
    median is null when no value is positive. ``approximate`` uses
    ``percentile_approx`` (a value of the column within ``1/accuracy`` of the
    exact rank), which reads the table once and shuffles only sketches.
    """
    wanted = {}
    for name, source, q, positive_only in CUTOFFS:
        c = F.col(source).cast("double")
        wanted[name] = F.when(c > 0, c) if positive_only else c, q
    if not approximate:
        return quantiles(df, wanted)
    return df.agg(*[F.percentile_approx(c, q, accuracy).cast("double").alias(name) for name, (c, q) in wanted.items()])


def risk_label(df: DataFrame, cutoffs: DataFrame | None = None) -> DataFrame:
    """Add ``outage_risk``: 1 when SAIDI, storm count or property damage reaches
    its cutoff (``>=``), else 0. A null cutoff makes its test false.

    The three cutoffs enter as one struct-valued scalar subquery, so the
    plan stays lazy and needs no join. The subquery reads ``df`` again:
    checkpoint ``df`` first when it is expensive to recompute.
    """
    cutoffs = risk_cutoffs(df) if cutoffs is None else cutoffs
    names = [name for name, _, _, _ in CUTOFFS]
    cut = cutoffs.select(F.struct(*names).alias("_cut")).scalar()
    test = None
    for name, source, _, _ in CUTOFFS:
        t = F.col(source) >= cut[name]
        test = t if test is None else test | t
    return df.withColumn(TARGET, F.when(test, 1).otherwise(0))


def class_distribution(df: DataFrame) -> DataFrame:
    """Rows per label in label order, with the total on every row."""
    per = df.groupBy(TARGET).agg(F.count(F.lit(1)).alias("rows"))
    total = per.select(F.sum("rows")).scalar()
    return per.withColumn("total", total).orderBy(TARGET)


def risk_by_state(df: DataFrame) -> DataFrame:
    """Rows, high-risk rows and their share per state (null state its own row)."""
    return (
        df.groupBy("state")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col(TARGET) == 1).alias("high_risk"),
        )
        .withColumn("high_risk_share", F.col("high_risk") / F.col("rows"))
    )


def sort_entities(df: DataFrame) -> DataFrame:
    """Order by state, utility name, then utility number, nulls last."""
    return df.orderBy(
        F.asc_nulls_last("state"), F.asc_nulls_last("utility_name"), F.asc_nulls_last("utility_number")
    )
