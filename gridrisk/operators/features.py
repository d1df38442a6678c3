"""Model preprocessing fitted on training rows, and the train/test split.

The fitted preprocessing is a ``PipelineModel`` of stock MLlib stages:

1. a ``SQLTransformer`` holding the fitted statistics as literals: missing
   (null or NaN) numbers filled with the training median, then scaled to
   zero mean and unit population deviation; missing categories filled with
   the training mode (ties to the smallest);
2. a ``StringIndexerModel`` over the filled categories, sorted by value,
   with unseen values kept apart;
3. a ``OneHotEncoderModel`` with one indicator per training category (the
   unseen slot is the dropped last one, so an unseen value is all zeros);
4. a ``VectorAssembler``: eight scaled numbers, then the three blocks.

Statistics come from one aggregation each over the fitting rows; only the
resulting scalars reach the driver. Stock stages need no custom classes to
save, load, or run on a stream.
"""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridrisk.operators.quantiles import quantiles
from gridrisk.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES, SEED, TARGET

FEATURES = "features"


def _missing_to_null(c: str) -> F.Column:
    col = F.col(c).cast("double")
    return F.when(~F.isnan(col), col)


def fit_medians(df: DataFrame, numeric=NUMERIC_FEATURES) -> dict[str, float | None]:
    """Exact median of each column's non-missing values (NaN is missing)."""
    return quantiles(df, {c: (_missing_to_null(c), 0.5) for c in numeric}).first().asDict()


def fill_medians(df: DataFrame, medians: dict) -> DataFrame:
    """Each numeric value unchanged when present, else its fitted median."""
    return df.withColumns({c: F.coalesce(_missing_to_null(c), F.lit(m).cast("double")) for c, m in medians.items()})


def fit_scaling(df: DataFrame, numeric=NUMERIC_FEATURES) -> dict[str, tuple[float, float]]:
    """Mean and population standard deviation (1 where it is 0) per column."""
    row = df.agg(
        *[F.avg(c).alias(f"m_{c}") for c in numeric], *[F.stddev_pop(c).alias(f"s_{c}") for c in numeric]
    ).first()
    out = {}
    for c in numeric:
        sd = row[f"s_{c}"]
        out[c] = (row[f"m_{c}"], 1.0 if not sd else sd)
    return out


def standardize(df: DataFrame, scaling: dict) -> DataFrame:
    """``(x - mean) / deviation`` per fitted column."""
    return df.withColumns({c: (F.col(c) - F.lit(m)) / F.lit(s) for c, (m, s) in scaling.items()})


def fit_modes(df: DataFrame, categorical=CATEGORICAL_FEATURES) -> dict[str, str | None]:
    """Most frequent non-null exact text per column, ties to the smallest."""
    row = df.agg(*[F.mode(c, True).alias(c) for c in categorical]).first()
    return {c: row[c] for c in categorical}


def fill_modes(df: DataFrame, modes: dict) -> DataFrame:
    """Each category unchanged when not null, else its fitted mode."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(m).cast("string")) for c, m in modes.items()})


def _sql_double(v: float | None) -> str:
    if v is None:
        return "CAST(NULL AS DOUBLE)"
    if math.isnan(v) or math.isinf(v):
        return f"CAST('{v}' AS DOUBLE)"
    return f"{v!r}D"


def _sql_text(v: str | None) -> str:
    if v is None:
        return "CAST(NULL AS STRING)"
    return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _scaled(c: str) -> str:
    return f"{c}__scaled"


def _filled(c: str) -> str:
    return f"{c}__filled"


def statistics_stage(medians: dict, scaling: dict, modes: dict) -> SQLTransformer:
    """A ``SQLTransformer`` applying fitted fills and scaling as literals."""
    parts = []
    for c, med in medians.items():
        mean, sd = scaling[c]
        x = f"CAST(`{c}` AS DOUBLE)"
        filled = f"coalesce(CASE WHEN isnan({x}) THEN NULL ELSE {x} END, {_sql_double(med)})"
        parts.append(f"({filled} - {_sql_double(mean)}) / {_sql_double(sd)} AS `{_scaled(c)}`")
    for c, m in modes.items():
        parts.append(f"coalesce(`{c}`, {_sql_text(m)}) AS `{_filled(c)}`")
    return SQLTransformer(statement=f"SELECT *, {', '.join(parts)} FROM __THIS__")


def fit_preprocessing(
    train: DataFrame, numeric=NUMERIC_FEATURES, categorical=CATEGORICAL_FEATURES, output: str = FEATURES
) -> PipelineModel:
    """Fit the preprocessing on ``train`` only; returns stock MLlib stages."""
    medians, modes = fit_medians(train, numeric), fit_modes(train, categorical)
    scaling = fit_scaling(fill_medians(train, medians), numeric)
    stats = statistics_stage(medians, scaling, modes)
    indexer = StringIndexer(
        inputCols=[_filled(c) for c in categorical],
        outputCols=[f"{c}__index" for c in categorical],
        stringOrderType="alphabetAsc",
        handleInvalid="keep",
    ).fit(stats.transform(train))
    encoder = OneHotEncoder(
        inputCols=[f"{c}__index" for c in categorical],
        outputCols=[f"{c}__onehot" for c in categorical],
        dropLast=True,  # the last index is the indexer's for unseen values
        handleInvalid="error",
    )
    encoder_model = encoder.fit(indexer.transform(stats.transform(train)))
    assembler = VectorAssembler(
        inputCols=[_scaled(c) for c in numeric] + [f"{c}__onehot" for c in categorical],
        outputCol=output,
        handleInvalid="keep",
    )
    return PipelineModel(stages=[stats, indexer, encoder_model, assembler])


def drop_work_columns(df: DataFrame, numeric=NUMERIC_FEATURES, categorical=CATEGORICAL_FEATURES) -> DataFrame:
    """Drop the intermediate columns the preprocessing adds, and no others."""
    own = [_scaled(c) for c in numeric]
    own += [name for c in categorical for name in (_filled(c), f"{c}__index", f"{c}__onehot")]
    return df.drop(*own)


# ---------------------------------------------------------------- weights


def class_weights(df: DataFrame, label: str = TARGET) -> DataFrame:
    """Per label: its row count and weight ``total / (classes x rows)``."""
    per = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    summary = per.agg(F.sum("rows").alias("t"), F.count(F.lit(1)).alias("k"))
    total = summary.select("t").scalar()
    classes = summary.select("k").scalar()
    return per.withColumn("weight", total / (classes * F.col("rows")))


def with_class_weights(df: DataFrame, label: str = TARGET, weight: str = "weight") -> DataFrame:
    """Attach each row's class weight (one broadcast row per class)."""
    w = class_weights(df, label).select(label, F.col("weight").alias(weight))
    return df.join(F.broadcast(w), label, "left")


# ---------------------------------------------------------------- split

# Ranges of row hashes counted at once, as bits, to find where a class reaches its quota.
_RANGE_BITS = 12
# Copies of one row are regenerated in chunks of at most this many.
_CHUNK = 4096


def split_quotas(class_counts: dict, test_fraction: float) -> dict:
    """Test rows per class: ``ceil(f n)`` in total, ``floor`` of each class's
    share, the rest one each by largest remainder (ties to the smaller label)."""
    for label, n in class_counts.items():
        if n < 2:
            raise ValueError(f"class {label!r} has a single row; a stratified split needs two")
    n = sum(class_counts.values())
    test = math.ceil(test_fraction * n)
    exact = {k: test * v / n for k, v in class_counts.items()}
    quota = {k: math.floor(x) for k, x in exact.items()}
    rest = test - sum(quota.values())
    for k in sorted(exact, key=lambda k: (-(exact[k] - quota[k]), k))[:rest]:
        quota[k] += 1
    return quota


def _borders(hashed: DataFrame, label: str, quotas: dict) -> dict:
    """For each class the hash at which its quota is reached, and how many rows with this very hash belong to it.

    Ranges of hashes are counted, then ranges within the one that holds the quota, until that is
    a single hash. Each pass reads the rows once and returns at most ``2**_RANGE_BITS`` counts per class.
    """
    borders: dict = {}
    shift, current = 64, {k: (F.lit(True), 0) for k in quotas}
    while current:
        inside = F.lit(False)
        for k, (in_range, _) in current.items():
            inside |= F.col(label).eqNullSafe(F.lit(k)) & in_range
        shift = max(shift - _RANGE_BITS, 0)
        part = F.shiftright("_h", shift)
        rows = hashed.where(inside).groupBy(label, part.alias("_b")).agg(
            F.count(F.lit(1)).alias("_n"), F.min("_h").alias("_low"), F.max("_h").alias("_high")
        )
        counts = sorted(rows.collect(), key=lambda r: r["_b"])
        for k, (_, before) in list(current.items()):
            for r in (r for r in counts if r[label] == k):
                if before + r["_n"] > quotas[k]:
                    break
                before += r["_n"]
            if r["_low"] == r["_high"]:
                borders[k] = r["_low"], quotas[k] - before
                del current[k]
            else:
                current[k] = part == r["_b"], before
    return borders


def stratified_split(df: DataFrame, label: str = TARGET, test_fraction: float = 0.25, seed: int = SEED) -> DataFrame:
    """Add ``part`` ('train' or 'test'), keeping each class's share in both.

    Rows are ordered within their class by a seeded hash of the whole row;
    each class's first ``quota`` rows are test rows. Comparing a row's hash with that at its class's
    border tells its part, without a shuffle. Only copies of the row at the border itself may belong to both: they are
    counted and regenerated in bounded chunks, so a row repeated many times never lands in one
    task. Which rows are chosen depends only on the data and the seed, never on partitioning.
    """
    cols = df.columns
    hashed = df.withColumn("_h", F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]))
    quotas = split_quotas({r[label]: r["count"] for r in df.groupBy(label).count().collect()}, test_fraction)
    border = left = F.lit(None).cast("long")
    for k, (at, n) in _borders(hashed, label, quotas).items():
        own = F.col(label).eqNullSafe(F.lit(k))
        border, left = F.when(own, F.lit(at)).otherwise(border), F.when(own, F.lit(n)).otherwise(left)
    hashed = hashed.withColumn("_border", border)
    away = hashed.where("_h != _border").select(*cols, F.when(F.col("_h") < F.col("_border"), "test").otherwise("train").alias("part"))

    # Only rows that share the border's hash from here on: as a rule copies of one row per class.
    at_border = hashed.where("_h = _border").groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
    earlier = Window.partitionBy(label).orderBy(*cols).rowsBetween(Window.unboundedPreceding, -1)
    free = F.greatest(left - F.coalesce(F.sum("_c").over(earlier), F.lit(0)), F.lit(0))
    at_border = at_border.withColumn("_t", F.least(free, "_c"))
    runs = F.array(
        F.struct(F.lit("test").alias("part"), F.col("_t").alias("n")),
        F.struct(F.lit("train").alias("part"), (F.col("_c") - F.col("_t")).alias("n")),
    )
    chunks = at_border.select(*cols, F.inline(runs)).where("n > 0")
    chunks = chunks.withColumn("_k", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("n") - 1) / _CHUNK))))
    size = F.least(F.lit(_CHUNK), F.col("n") - F.col("_k") * _CHUNK).cast("int")
    copies = chunks.repartition("part", "_k").select(*cols, "part", F.explode(F.array_repeat(F.lit(0), size)).alias("_copy"))
    return away.unionByName(copies.drop("_copy"))
