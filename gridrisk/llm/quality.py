"""Quality rules for documents: a table of thresholds compiled into one projection."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridrisk.sources.tables import read_table


class Rule(NamedTuple):
    """Keep documents where ``low <= part / whole <= high``."""

    part: str
    whole: str
    low: float
    high: float


#: A document below one of the first two is too short or repeats itself too much, whatever else it is.
BASE_RULES = (Rule("n_words", "one", 50, float("inf")), Rule("n_repeat_words", "n_words", 0, 0.5))
RULES = (
    Rule("word_chars", "n_words", 2, 20),
    Rule("n_symbols", "n_words", 0, 0.2),
    Rule("n_stop_words", "n_words", 0.02, 1),
    Rule("n_dup_lines", "n_lines", 0, 0.5),
)

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that it was for on are with as be at by this have from or an "
    "der die das und in zu den mit von ist nicht ein eine auf für dem im sich des auch "
    "le la les de et des en un une du est que pour dans qui sur pas au par il "
    "el los las que y a en se del un una por con no su para es al lo como"
).split()

SPACE = " \t\n\x0b\f\r"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The runs of characters other than ASCII white space; none for null."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \\t-\\r]+"))


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of three that occurs twice or more, the first time included.

    Each window's hash gives its place to the window's number: sorted, equal
    windows stand side by side and still tell where they were.
    """
    n = F.size(words).cast("long")

    def covered(hashes: Column) -> Column:
        number = lambda x: F.pmod(x, n).cast("int")
        same = lambda x, y: F.coalesce(
            (x - F.pmod(x, n) == y - F.pmod(y, n)) & (F.get(hashes, number(x)) == F.get(hashes, number(y))), F.lit(False)
        )
        numbered = F.sort_array(F.transform(hashes, lambda h, i: F.shiftright(h, 1) - F.pmod(F.shiftright(h, 1), n) + i))
        starts = lambda s: F.sort_array(
            F.transform(
                F.filter(s, lambda x, k: same(x, F.get(s, k + 1)) | same(x, F.get(s, k - 1))), number
            )
        )
        reach = lambda s: F.aggregate(
            F.transform(s, lambda x, k: F.least(F.lit(3), F.coalesce(F.get(s, k + 1) - x, F.lit(3)))),
            F.lit(0).cast("long"),
            lambda total, x: total + x,
        )
        return _let(_let(numbered, starts), reach)

    windows = F.transform(
        F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)),
    )
    return F.when(n < 4, F.lit(0).cast("long")).otherwise(_let(windows, covered))


def measures(text: Column) -> Column:
    """Counts of one text as a struct of longs; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \\t-\\r]"))
    line_counts = _let(
        lines,
        lambda found: F.struct(
            F.size(found).cast("long").alias("n_lines"),
            (F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
        ),
    )
    word_counts = lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.size(F.filter(words, lambda w: w.isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        repeated_words(words).alias("n_repeat_words"),
    )
    symbols = F.size(F.regexp_extract_all(text, F.lit("[#*$%&|<>]"), F.lit(0))).cast("long")
    return F.struct(_let(words_of(text), word_counts).alias("w"), line_counts.alias("l"), symbols.alias("n_symbols"))


def passes(rules: tuple[Rule, ...]) -> Column:
    """One condition for a table of rules over measured columns; an empty whole passes no lower bound but 0."""
    kept = F.lit(True)
    for part, whole, low, high in rules:
        whole = F.lit(1) if whole == "one" else F.col(whole)
        if low > 0:
            kept &= (F.col(part) >= low * whole) & (whole > 0)
        if high != float("inf"):
            kept &= F.col(part) <= high * whole
    return kept


def judge(docs: DataFrame, text_column: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every row with its counts, ``base_failed`` (:data:`BASE_RULES`) and ``kept`` (all rules).

    Null and empty texts have no words and fail. The text is measured once per
    row, without a shuffle. Columns named as a result give way to it.
    """
    names = ("n_words", "word_chars", "n_stop_words", "n_repeat_words", "n_lines", "n_dup_lines", "n_symbols")
    rest = [f"`{c}`" for c in docs.drop(*names, "base_failed", "kept", "measured").columns]
    # inline() keeps later filters above it, where they use the counts and don't repeat them.
    counted = docs.select(*rest, F.inline(F.array(F.struct(measures(F.col(text_column)).alias("measured")))))
    flat = counted.select(*rest, "measured.w.*", "measured.l.*", "measured.n_symbols")
    return flat.withColumn("base_failed", ~passes(BASE_RULES)).withColumn("kept", passes(BASE_RULES + rules))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counts and the verdict of every document, one row each."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return judge(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_stop_words", "n_lines",
    )
