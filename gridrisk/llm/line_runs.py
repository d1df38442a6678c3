"""Delete passages that an earlier document, or the same one, already has, wherever in a line they begin or end.

A passage is repeated just if each window of :data:`MIN_WORDS` words in it is. Comparing
the windows at all words would cost many times the text, so short segments tell first where to look:
each window names one segment inside it, by the words alone, and neighbours mostly name the same.
Equal windows name equal segments, so only windows around segments that occur twice are then compared.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridrisk.llm.quality import _let, words_of
from gridrisk.session import materialize
from gridrisk.sources.tables import read_table

MIN_WORDS = 50


def word_hashes(text: Column) -> Column:
    """A number for each word of a text, the same for equal words. Numbers are faster to compare than words."""
    return F.transform(words_of(text), lambda w: F.xxhash64(w))


def segments(words: Column, min_words: int = MIN_WORDS) -> Column:
    """Structs of ``key`` and ``start``: equal windows of ``min_words`` words, given by their hashes, hold an equal segment at the same place.

    It is the one whose first two words have the lowest hash of all segments in the window. Only every fourth hash
    counts; windows without one have a segment at their start.
    """
    length = min_words // 2 + 1
    reach = min_words - length + 1  # so many segments begin in a window
    end = F.size(words) - length + 1
    place = lambda x: x.bitwiseAND(F.lit((1 << 32) - 1)).cast("int")

    def ranked(w: Column, i: Column) -> Column:
        # Hash and place in one number, which is quick to compare.
        pair = w.bitwiseXOR(F.shiftright(F.get(words, i + 1), 7))
        return F.when(pair.bitwiseAND(F.lit(3)) == 0, F.shiftleft(pair, 32).bitwiseOR(i.cast("long")))

    def lowest(marks: Column) -> Column:
        # Without those that have a lower one on both sides in every window.
        def needed(x: Column, i: Column) -> Column:
            a, b = F.get(marks, i - 1), F.get(marks, i + 1)
            return F.coalesce((x < a) | (x < b) | (place(b) - place(a) > reach), F.lit(True))

        return F.filter(marks, needed)

    def between(edges: Column) -> Column:
        gaps = F.filter(F.transform(edges, lambda a, i: F.struct(a.alias("a"), F.get(edges, i + 1).alias("b"))), lambda g: g["b"] - g["a"] > reach)
        return F.flatten(F.transform(gaps, lambda g: F.sequence(g["a"] + 1, g["b"] - reach)))

    def starts(marks: Column) -> Column:
        edges = F.concat(F.array(F.lit(-1)), F.transform(marks, place), F.array(end))
        # Each pass leaves fewer. After four, few are left that no window needs.
        few = reduce(_let, [lowest] * 4, marks)
        return F.concat(F.transform(few, place), _let(edges, between))

    marks = F.filter(F.array_compact(F.transform(words, ranked)), lambda x: place(x) < end)
    key = lambda s: F.struct(F.xxhash64(F.slice(words, s + 1, F.lit(length))).alias("key"), s.alias("start"))
    return F.when(end >= reach, F.transform(_let(marks, starts), key))


def joined_windows(starts: Column, min_words: int) -> Column:
    """The runs of words, from ``a`` to before ``b``, that the windows at ``starts`` (a sorted column) cover."""
    first = F.filter(starts, lambda s, i: F.coalesce(s > F.get(starts, i - 1) + min_words, F.lit(True)))
    last = F.filter(starts, lambda s, i: F.coalesce(F.get(starts, i + 1) > s + min_words, F.lit(True)))
    return F.transform(first, lambda s, i: F.struct(s.alias("a"), (F.get(last, i) + min_words).alias("b")))


def without(text: Column, cuts: Column) -> Column:
    """``text`` without the runs of words ``cuts``: a struct of ``text``, ``lines`` and ``words`` removed.

    Lines of which no word is left go; lines that had none stay.
    """
    # Each word with the white space behind it.
    pieces = F.regexp_extract_all(text, F.lit("[^ \\t-\\r]+[ \\t-\\r]*"), F.lit(0))

    def rest(pieces: Column, cuts: Column) -> Column:
        part = lambda a, b: F.array_join(F.slice(pieces, a + 1, b - a), "")
        cut = lambda c: F.regexp_replace(part(c["a"], c["b"]), "[^ \\t-\\r]+[ \\t\\x0B-\\r]*", "")
        kept = F.transform(cuts, lambda c, i: F.concat(part(F.coalesce(F.get(cuts, i - 1)["b"], F.lit(0)), c["a"]), cut(c)))
        end = F.element_at(cuts, -1)["b"]
        return F.concat(F.regexp_extract(text, "^[ \\t-\\r]*", 0), F.array_join(kept, ""), part(end, F.size(pieces)))

    def lines(old: Column, new: Column, cuts: Column) -> Column:
        blank = lambda x: ~x.rlike("[^ \\t-\\r]")
        left = F.filter(new, lambda x, i: ~blank(x) | blank(F.get(old, i)))
        words = F.aggregate(cuts, F.lit(0), lambda total, c: total + c["b"] - c["a"])
        return _let(left, lambda x: F.struct(F.array_join(x, "\n").alias("text"), (F.size(old) - F.greatest(F.size(x), F.lit(1))).alias("lines"), words.alias("words")))

    split = lambda x: F.split(x, "\n")
    return _let(cuts, lambda c: _let(split(text), lambda old: _let(split(_let(pieces, lambda p: rest(p, c))), lambda new: lines(old, new, c))))


def later_copies(keys: DataFrame) -> DataFrame:
    """``row_key`` of the texts, given by their ``digest``, that a smaller id has too."""
    first = keys.groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return keys.join(first, "digest").where("id > first").select("row_key").distinct()


def drop_repeated_runs(
    docs: DataFrame, min_words: int = MIN_WORDS, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Every document without the words that belong to a run of ``min_words`` words or more seen earlier.

    Earlier means in a document with a smaller id, or farther up in the same one. Runs may
    begin and end inside lines, and white space doesn't tell them apart. Adds ``removed_words`` and
    ``removed_lines``, by how many lines the text is shorter: those that lost all their words go, and
    lines without words stay. A text of which nothing is left is one empty line. A null text stays null. Equal rows
    with equal ids are one document, so neither loses words to the other. Ids are whole numbers; null comes first. Other columns are kept as they are.
    """
    docs = docs.drop("removed_lines", "removed_words", "row_key", "gone", "is_copy").withColumn("row_key", F.xxhash64(id_column, text_column))
    limits = docs.agg(F.min(id_column).alias("low"), F.max(id_column).alias("high")).first()
    own_id = F.coalesce(id_column, F.lit((limits["low"] or 0) - 1))  # a document without an id comes first
    texts = docs.select("row_key", own_id.alias("id"), F.col(text_column).alias("text"), F.xxhash64(text_column).alias("text_key"))
    digest = F.unhex(F.md5(F.col("text").cast("binary")))
    keys = materialize(texts.where("text is not null").select("row_key", "id", "text_key", F.length("text").alias("length"), digest.alias("digest")), "digests")
    copies = later_copies(keys)

    found = texts.select("text_key", F.explode(_let(word_hashes(F.col("text")), lambda w: segments(w, min_words))).alias("segment")).select("text_key", "segment.*")
    # Copies of a whole text have their segments at the same places, which doesn't count. They go as a whole, so only the first is searched.
    spot, same = F.xxhash64("text_key", "start"), Window.partitionBy("key")
    twice = found.select("text_key", "start", F.min(spot).over(same).alias("a"), F.max(spot).over(same).alias("b")).where("a != b")
    searched = keys.join(copies, "row_key", "left_anti").select("text_key", "row_key").distinct()
    places = twice.groupBy("text_key").agg(F.collect_set("start").alias("starts")).join(searched, "text_key").select("row_key", "starts")

    def windows(words: Column) -> Column:
        around = lambda s: F.sequence(F.greatest(s - (min_words - min_words // 2 - 1), F.lit(0)), s)
        starts = F.array_distinct(F.flatten(F.transform("starts", around)))
        fitting = F.filter(starts, lambda s: s + min_words <= F.size(words))
        return F.transform(fitting, lambda s: F.struct(F.xxhash64(F.slice(words, s + 1, F.lit(min_words))).alias("rank"), s.alias("start")))

    # Id and word make one number to compare: a long if all fit, else a decimal.
    longest = (keys.agg(F.max("length")).first()[0] or 0) + 1
    kind = "long" if max(abs(int(x or 0)) + 2 for x in limits) * longest < 1 << 63 else "decimal(38,0)"
    place = F.col("id").cast(kind) * F.lit(longest).cast("long" if kind == "long" else "decimal(12,0)") + F.col("run.start")
    # The texts are joined here by the same key and with the same columns as at the end, so Spark moves them once for both.
    runs = docs.join(places, "row_key").select("row_key", own_id.alias("id"), F.explode(_let(word_hashes(F.col(text_column)), windows)).alias("run"))
    runs = runs.select("row_key", "run.rank", "run.start", place.cast(kind).alias("place"))
    later = runs.withColumn("first", F.min("place").over(Window.partitionBy("rank"))).where("place > first")
    gone = later.groupBy("row_key").agg(F.sort_array(F.collect_set("start")).alias("gone"))
    gone = gone.join(copies.withColumn("is_copy", F.lit(True)), "row_key", "full")

    text = F.col(text_column)
    # A copy of a text that is long enough is one repeated run.
    n = F.when(F.col("is_copy"), F.size(words_of(text)))
    cuts = _let(n, lambda n: F.when(n >= min_words, F.array(F.struct(F.lit(0).alias("a"), n.alias("b")))))
    cuts = F.coalesce(cuts, F.when(F.col("gone").isNotNull(), joined_windows(F.col("gone"), min_words)))
    left = _let(cuts, lambda c: F.when(c.isNotNull(), without(text, c)))
    joined = docs.join(gone, "row_key", "left").withColumn("left", left)
    columns = [F.coalesce("left.text", text).alias(c) if c == text_column else F.col(f"`{c}`") for c in docs.columns if c != "row_key"]
    removed = [F.coalesce(f"left.{c}", F.lit(0)).alias(f"removed_{c}") for c in ("lines", "words")]
    return joined.select(*columns, *removed)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with later copies of line runs taken out: ``doc_id``, ``removed_lines``, ``text``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_runs(docs).select("doc_id", "removed_lines", "text")
