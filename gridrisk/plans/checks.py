"""Checks around the training table: rows its sources lose, how its two ways differ, and whether requests still resemble it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridrisk.functions import amount_or_null, entity_key, prefer_non_null, strip, to_number
from gridrisk.operators.reliability import HEADER_ROWS, METRIC_PAIRS, RELIABILITY_POSITIONS
from gridrisk.operators.requests import accepted, coerce_requests
from gridrisk.operators.states import add_state_code
from gridrisk.plans import prejoined
from gridrisk.plans.training import labelled_rows
from gridrisk.schemas import CATEGORICAL_FEATURES, MODEL_INPUTS, TARGET
from gridrisk.session import materialize, run_folder
from gridrisk.sources.tables import read_table

# ---------------------------------------------------------------- sources


def _repeated(rows: DataFrame, value: Column, counted: Column) -> DataFrame:
    """Add ``_repeated``: whether another ``counted`` row has the same ``value``, nulls being equal."""
    rows = rows.withColumn("_value", F.when(counted, F.struct(value.alias("value"))))
    # Only values that do repeat are joined, and a join can split a value with very many rows.
    often = rows.where("_value is not null").groupBy("_value").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    joined = rows.join(often.select("_value", F.lit(True).alias("_repeated")), "_value", "left").drop("_value")
    return joined.withColumn("_repeated", F.coalesce("_repeated", F.lit(False)))


def _unreadable(amount: str) -> Column:
    text = strip(amount)
    return text.isNotNull() & ~text.isin("", ".") & amount_or_null(amount).isNull()


def source_problems(
    roster: DataFrame, territory: DataFrame, cells: DataFrame, storms: DataFrame, codes: DataFrame
) -> dict[str, tuple[DataFrame, dict[str, Column]]]:
    """Per source its rows with work columns, and the condition of each problem a row can have."""
    key = entity_key()
    sheet = cells.where(F.col("row_no") >= HEADER_ROWS)
    at = {name: F.get("cells", i) for name, i in RELIABILITY_POSITIONS.items()}
    sheet_key = F.struct(strip(at["utility_number"]), strip(at["state"]))
    metrics = [prefer_non_null(to_number(at[a]), to_number(at[b])) for a, b in METRIC_PAIRS.values()]
    has_county, has_event = F.col("county").isNotNull(), F.col("event_id").isNotNull()
    again = F.col("_repeated")
    return {
        "utility_roster": (
            _repeated(roster, key, F.col("data_year").isNotNull()),
            {"no year": F.col("data_year").isNull(), "repeated key": again},
        ),
        "service_territory": (
            _repeated(territory, F.struct(key, "county"), has_county),
            {"no county": ~has_county, "repeated county": again},
        ),
        "reliability_cells": (
            _repeated(sheet, sheet_key, F.lit(True)),
            {"repeated key": again, "no metrics": F.coalesce(*metrics).isNull()},
        ),
        "storm_events": (
            _repeated(add_state_code(storms, codes, out="_code"), F.col("event_id"), has_event),
            {
                "unknown state": F.col("_code").isNull(),
                "no event id": ~has_event,
                "repeated event id": again,
                "bad amount": _unreadable("damage_property") | _unreadable("damage_crops"),
            },
        ),
    }


def check_sources(
    roster: DataFrame, territory: DataFrame, cells: DataFrame, storms: DataFrame, codes: DataFrame, quarantine: str
) -> DataFrame:
    """Count the source rows that the training table would drop, take as zero or count repeatedly.

    Returns ``source``, ``problem``, ``rows`` and ``total`` (all rows of the source), also for problems that no row has.
    The rows themselves are written to the new folder ``quarantine`` as ``source``, ``problem`` and ``row`` (the whole
    row as JSON, nulls included), once per problem.
    """
    tables = {"utility_roster": roster, "service_territory": territory, "reliability_cells": cells, "storm_events": storms}
    found, totals = [], []
    checks = source_problems(roster, territory, cells, storms, codes)
    for source, (rows, problems) in checks.items():
        options = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
        names = F.array_compact(F.array(*[F.when(has, F.lit(problem)) for problem, has in problems.items()]))
        whole = F.to_json(F.struct(*tables[source].columns), options)
        flagged = rows.select(names.alias("problems"), whole.alias("row")).where(F.size("problems") > 0)
        found.append(flagged.select(F.lit(source).alias("source"), F.explode("problems").alias("problem"), "row"))
        counted = cells.where(F.col("row_no") >= HEADER_ROWS) if source == "reliability_cells" else tables[source]
        names = F.array(*map(F.lit, problems))
        total = counted.agg(F.count(F.lit(1)).alias("total"))
        totals.append(total.select(F.lit(source).alias("source"), F.explode(names).alias("problem"), "total"))
    reduce(DataFrame.union, found).write.parquet(quarantine)
    written = roster.sparkSession.read.schema("source string, problem string, row string").parquet(quarantine)
    counts = written.groupBy("source", "problem").agg(F.count(F.lit(1)).alias("rows"))
    out = reduce(DataFrame.union, totals).join(counts, ["source", "problem"], "left")
    return out.select("source", "problem", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), "total")


# ---------------------------------------------------------------- routes


def compare_routes(original: DataFrame, collapsed: DataFrame) -> DataFrame:
    """How the training table and the collapsed pre-joined table label each utility and state, null matching null.

    ``original_risk`` is the greatest label among the ``original_rows`` of a key. ``outcome`` is 'same' or 'different', or
    names the only side that has the key.
    """
    risk, none = F.col(TARGET).cast("int"), F.lit(None).cast("int")
    first = original.select(entity_key(), F.lit(1).alias("n"), risk.alias("original_risk"), none.alias("prejoined_risk"))
    second = collapsed.select(entity_key(), F.lit(0).alias("n"), none.alias("original_risk"), risk.alias("prejoined_risk"))
    both = first.union(second).groupBy("key").agg(
        F.sum("n").alias("original_rows"), F.max("original_risk").alias("original_risk"), F.max("prejoined_risk").alias("prejoined_risk")
    )
    outcome = (
        F.when(F.col("prejoined_risk").isNull(), "original only")
        .when(F.col("original_rows") == 0, "prejoined only")
        .when(F.col("original_risk") == F.col("prejoined_risk"), "same")
        .otherwise("different")
    )
    return both.select("key.*", "original_rows", "original_risk", "prejoined_risk", outcome.alias("outcome"))


# ---------------------------------------------------------------- inputs


def _values(rows: DataFrame, *keep: str) -> DataFrame:
    """One row per model input of each row: ``input`` and ``value``, a number or a text; null and NaN are null."""

    def entry(name: str) -> Column:
        text = name in CATEGORICAL_FEATURES
        number = F.lit(None).cast("double") if text else F.nanvl(F.col(name).cast("double"), F.lit(None).cast("double"))
        words = F.col(name) if text else F.lit(None).cast("string")
        value = F.when((words if text else number).isNotNull(), F.struct(number.alias("number"), words.alias("text")))
        return F.struct(F.lit(name).alias("input"), value.alias("value"))

    return rows.select(*keep, F.inline(F.array(*map(entry, MODEL_INPUTS))))


def input_drift(requests: DataFrame, training: DataFrame) -> DataFrame:
    """Per day of arrival and model input, how far the requests are from the rows that the model learned from.

    ``requests`` are parsed and accepted, with ``received_at``. ``missing_share`` is the share without a value. Of the values,
    ``unseen_share`` are texts that training lacks or numbers outside its range. ``drift`` is the greatest difference
    between the shares of numbers up to any bound, or half the summed differences between the shares of texts. Both are
    null if either side has no value. Requests without a time of arrival belong to no day and are left out.

    Equal values are counted first. The counts are laid out in order over as many parts as they need, and running totals are
    taken within each part and over the parts' totals, so no task holds all values of an input.
    """
    day = F.to_date("received_at").alias("arrival_day")
    asked = _values(requests.where("received_at is not null").select(day, *MODEL_INPUTS), "arrival_day").groupBy("arrival_day", "input", "value")
    known = _values(training).where("value is not null").groupBy("input", "value")
    asked = asked.agg(F.count(F.lit(1)).alias("n")).select("*", F.lit(0).cast("long").alias("trained"))
    known = known.agg(F.count(F.lit(1)).alias("trained"))
    known = known.select(F.lit(None).cast("date").alias("arrival_day"), "input", "value", F.lit(0).cast("long").alias("n"), "trained")
    counts = asked.union(known).repartitionByRange("input", "value").withColumn("part", F.spark_partition_id())
    counts = materialize(counts.withColumn("present", F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)), "input_values")

    def running(totals: DataFrame, column: str, keys: list[str]) -> DataFrame:
        so_far = Window.partitionBy(*keys).orderBy("part")
        before = F.sum(column).over(so_far) - F.col(column)
        return totals.select(*keys, "part", before.alias(f"{column}_earlier"), F.sum(column).over(Window.partitionBy(*keys)).alias(f"{column}_all"))

    # Every part needs the training total before it, also one without training rows.
    per_input = running(counts.groupBy("input", "part").agg(F.sum("trained").alias("trained")), "trained", ["input"])
    per_day = counts.where("n > 0").groupBy("arrival_day", "input", "part").agg(F.sum("present").alias("present"))
    per_day = running(per_day, "present", ["arrival_day", "input"])

    in_part = Window.partitionBy("input", "part").orderBy("value")
    same = Window.partitionBy("input", "part", "value")
    of_day = Window.partitionBy("input", "part", "arrival_day").orderBy("value")
    placed = counts.select(
        "*", F.sum("trained").over(in_part).alias("trained_upto"), F.sum("trained").over(same).alias("trained_here"),
        F.sum("present").over(of_day).alias("upto"),
    ).where("n > 0")
    placed = placed.join(per_day, ["arrival_day", "input", "part"]).join(per_input, ["input", "part"])

    here, upto = F.col("trained_here"), F.col("trained_earlier") + F.col("trained_upto")
    share = lambda n, all_of: F.try_divide(n.cast("double"), F.col(all_of).cast("double"))
    gap = lambda n, trained: F.abs(share(n, "present_all") - share(trained, "trained_all"))
    day_upto = F.col("present_earlier") + F.col("upto")
    is_text = F.col("input").isin(list(CATEGORICAL_FEATURES))
    unseen = (here == 0) & (is_text | (upto == 0) | (upto == F.col("trained_all")))
    value = F.col("value").isNotNull()
    facts = placed.select(
        "arrival_day", "input", "n", "present", "present_all", "trained_all",
        F.when(value & unseen, F.col("present")).otherwise(0).alias("unseen"),
        F.when(value & ~is_text, F.greatest(gap(day_upto, upto), gap(day_upto - F.col("present"), upto - here))).alias("step"),
        F.when(value & is_text, gap(F.col("present"), here)).alias("apart"),
        F.when(value & is_text, share(here, "trained_all")).alias("shared"),
    )
    found = facts.groupBy("arrival_day", "input").agg(
        F.sum("n").alias("requests"), F.sum("present").alias("present"), F.max("trained_all").alias("trained"),
        F.sum("unseen").alias("unseen"), F.max("step").alias("step"),
        # Texts that the day lacks differ by their whole share in training.
        ((F.sum("apart") + 1 - F.sum("shared")) / 2).alias("apart"),
    )
    comparable = (F.col("present") > 0) & (F.col("trained") > 0)
    return found.select(
        "arrival_day", "input", "requests",
        (1 - F.col("present") / F.col("requests")).alias("missing_share"),
        F.when(comparable, F.try_divide(F.col("unseen").cast("double"), F.col("present").cast("double"))).alias("unseen_share"),
        F.when(comparable, F.coalesce("step", "apart")).alias("drift"),
    )


# ---------------------------------------------------------------- queries


def check_sources_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problem rows per source, with the rows set aside in a new folder."""
    names = ("utility_roster", "service_territory", "reliability_cells", "storm_events", "state_codes")
    return check_sources(*[read_table(spark, data_dir, t) for t in names], run_folder(spark, "quarantine"))


def compare_routes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels from the original sources beside those from the pre-joined file."""
    return compare_routes(labelled_rows(spark, data_dir), prejoined.labelled(read_table(spark, data_dir, "merged_outages")))


def input_drift_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift of the accepted scoring requests from the stored training table, per day."""
    requests = coerce_requests(read_table(spark, data_dir, "score_requests"), keep=("received_at",))
    return input_drift(accepted(requests), read_table(spark, data_dir, "risk_training"))
