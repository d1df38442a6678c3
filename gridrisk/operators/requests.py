"""Raw scoring requests parsed into typed model inputs, with reasons for rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridrisk.functions import NUMBER_PATTERN, strip
from gridrisk.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES

JSON_TYPE = "application/json"

# Numeric texts that mean "missing, let the model fill it" rather than an error.
MISSING_NUMBER_TEXTS = ("nan", "NaN")


def _decoded_pairs(body: F.Column) -> F.Column:
    # Form text as (key, value) pairs, each decoded once; a pair with no '='
    # has the empty value.
    def pair(p):
        # A percent sign that starts no escape stands for itself.
        kv = F.split(F.regexp_replace(p, "%(?![0-9A-Fa-f]{2})", "%25"), "=", 2)
        return F.struct(
            F.try_url_decode(F.get(kv, 0)).alias("k"), F.coalesce(F.try_url_decode(F.get(kv, 1)), F.lit("")).alias("v")
        )

    return F.transform(F.split(body, "&"), pair)


def _lookup(name: str) -> F.Column:
    # (present, value) of one input: from the JSON map, or the first form
    # pair with that key.
    hits = F.filter(F.col("_pairs"), lambda x: x["k"] == F.lit(name))
    return F.when(
        F.col("_json"),
        F.struct(F.map_contains_key("_map", name).alias("present"), F.try_element_at("_map", F.lit(name)).alias("value")),
    ).otherwise(F.struct((F.size(hits) > 0).alias("present"), F.get(hits, 0)["v"].alias("value")))


def coerce_requests(requests: DataFrame, keep: tuple[str, ...] = ("request_id",)) -> DataFrame:
    """Typed model inputs and an ``errors`` array per request row.

    The body is a JSON object when the content type is JSON, else form text
    (``&`` between pairs, ``+`` for space, percent escapes). Text inputs are
    copied as given. A numeric input is a JSON number or text that, stripped,
    is a signed decimal; ``nan``/``NaN`` is missing without error; absent,
    JSON null, empty or other text is null with an error. An absent text
    input is an error; an empty, null or unparseable body gives null inputs
    and an error. ``errors`` is empty exactly when the row can be scored.

    The work is staged so that each body is parsed once and each input
    looked up once; the optimizer keeps those stages apart rather than
    repeating the lookups in every expression that uses them.
    """
    is_json = F.lower(strip("content_type")).startswith(JSON_TYPE)
    # As the only element of a list, an object can't be followed by anything.
    listed = F.when(strip("body").endswith("}"), F.concat(F.lit("["), F.col("body"), F.lit("]")))
    objects = F.from_json(listed, "array<map<string,string>>", {"allowSingleQuotes": "false"})
    whole = F.size(objects) == 1
    parsed = requests.select(
        *keep,
        is_json.alias("_json"),
        F.when(is_json & whole, F.get(objects, 0)).alias("_map"),
        F.when(~is_json, _decoded_pairs(F.col("body"))).alias("_pairs"),
        F.when(~is_json, F.length(strip("body")) > 0).alias("_form_ok"),
    )
    parsed = parsed.withColumn(
        "_ok", F.coalesce(F.when(F.col("_json"), F.col("_map").isNotNull()).otherwise(F.col("_form_ok")), F.lit(False))
    )
    inputs = (*CATEGORICAL_FEATURES, *NUMERIC_FEATURES)
    found = parsed.select(*keep, "_ok", *[_lookup(c).alias(f"_in_{c}") for c in inputs])
    stripped = found.select(
        *keep,
        "_ok",
        *[F.col(f"_in_{c}") for c in inputs],
        *[strip(F.col(f"_in_{c}.value")).alias(f"_s_{c}") for c in NUMERIC_FEATURES],
    )
    ok = F.col("_ok")
    out, errors = [], [F.when(~ok, F.lit("body: empty or not parseable"))]
    for c in CATEGORICAL_FEATURES:
        out.append(F.when(ok, F.col(f"_in_{c}.value")).alias(c))
        errors.append(F.when(ok & ~F.col(f"_in_{c}.present"), F.lit(f"{c}: missing")))
    for c in NUMERIC_FEATURES:
        s = F.col(f"_s_{c}")
        is_num = s.rlike(NUMBER_PATTERN)
        is_nan = s.isin(list(MISSING_NUMBER_TEXTS))
        out.append(F.when(ok & is_num, s.try_cast("double")).alias(c))
        errors.append(
            F.when(ok & ~F.col(f"_in_{c}.present"), F.lit(f"{c}: missing"))
            .when(ok & F.col(f"_in_{c}.value").isNull(), F.lit(f"{c}: null"))
            .when(ok & ~(is_num | is_nan), F.lit(f"{c}: not a number"))
        )
    # Emitting the row through a generator keeps later filters on ``errors``
    # (accepted or rejected rows) above the parsing instead of inlining the
    # parse into the filter condition.
    row = F.struct(*keep, *out, F.array_compact(F.array(*errors)).alias("errors"))
    return stripped.select(F.inline(F.array(row)))


def accepted(coerced: DataFrame) -> DataFrame:
    """Rows that can be scored."""
    return coerced.where(F.size("errors") == 0)


def rejected(coerced: DataFrame) -> DataFrame:
    """Rows that cannot be scored, with their reasons."""
    return coerced.where(F.size("errors") > 0)
