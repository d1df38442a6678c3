"""Mix sources to target weights, in blocks dealt out by highest quotients: equal ones first, then smaller ones for the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridrisk.llm.positions import lay_out
from gridrisk.llm.quality import words_of
from gridrisk.session import materialize
from gridrisk.sources.tables import read_table

MOST_REPEATS = 3
BLOCKS_PER_SOURCE = 200
LONG = 100  # a document is long if it holds more than this part of its source


def source_targets(sized: DataFrame) -> DataFrame:
    """Words that each source should give: one row per source of ``sized`` (``source``, ``size``).

    Sources in code point order, null last, weigh 1, 2, 3, 1, ... and share the
    total of all sizes. None gives more than :data:`MOST_REPEATS` times its size;
    the others share what it leaves. The cap binds the sources with the least size per
    weight, so the common share per weight is that of the first source in this order
    that stays below its cap.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.asc_nulls_last("source"))  # one row per source from here on
    everything = Window.partitionBy()
    cap = MOST_REPEATS * F.col("source_size")
    by_cap = Window.orderBy(cap / F.col("weight"), "number")
    numbered = sources.withColumn("number", F.row_number().over(by_name)).withColumn("weight", (F.col("number") - 1) % 3 + 1)
    total = F.sum("source_size").over(everything)
    capped = F.coalesce(F.sum(cap).over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    shares = numbered.withColumn("share", (total - capped) / open_weight).withColumn("at", F.row_number().over(by_cap))
    fits = F.col("share") * F.col("weight") <= cap
    share = F.min_by("share", F.when(fits, F.col("at"))).over(everything)
    return shares.select(
        "source", "number", "source_size", F.least(cap.cast("double"), share * F.col("weight")).alias("target"), total.alias("total")
    )


def block_quotas(targets: DataFrame, shards: int = 1) -> DataFrame:
    """Deal blocks to sources: ``number``, ``shard``, ``blocks``, and ``block_size`` in words.

    Sainte-Laguë: the next block goes to the source with the highest quotient of
    its target and 1, 3, 5, ... Any stretch of this order is a fair mix, so equal
    stretches make the shards. Only blocks that fit into a target are dealt. What they leave of it
    is dealt in the same way in blocks that are :data:`BLOCKS_PER_SOURCE` times smaller, and so on
    until a block is a word or less, so that small sources meet their targets beside huge ones.
    """
    base = F.lit(BLOCKS_PER_SOURCE)
    targets = targets.withColumn("all_blocks", F.count("*").over(Window.partitionBy()) * base).where("target > 0")
    largest = F.col("total") / F.col("all_blocks")
    last = F.greatest(F.ceil(F.log(largest) / F.log(base)), F.lit(0)).cast("int")
    # Targets in blocks of the last level are whole numbers, and their digits are the blocks of each level.
    sized = targets.withColumn("largest", largest).withColumn("last", last)
    sized = sized.withColumn("parts", F.round(F.col("target") / F.col("largest") * F.pow(base, "last")).cast("long"))
    levels = sized.withColumn("level", F.explode(F.sequence(F.lit(0), "last")))
    levels = levels.withColumn("step", F.pow(base, F.col("last") - F.col("level")).cast("long"))
    rest = F.when(F.col("level") == 0, F.col("parts")).otherwise(F.col("parts") % (F.col("step") * base))
    levels = levels.withColumn("rest", rest).where("rest >= step")
    claims = levels.withColumn("k", F.explode(F.sequence(F.lit(0).cast("long"), F.expr("rest div step - 1"))))
    of_level = Window.partitionBy("level")
    turn = F.row_number().over(of_level.orderBy(F.desc(F.col("rest") / (2 * F.col("k") + 1)), "number"))
    shard = F.floor((turn - 1) * shards / F.count("*").over(of_level)).cast("int")
    dealt = claims.select("number", shard.alias("shard"), (F.col("largest") / F.pow(base, "level")).alias("block_size"))
    return dealt.groupBy("number", "shard", "block_size").agg(F.count("*").alias("blocks"))


def mix(sized: DataFrame, row_id: str = "doc_id", seed: int = 17) -> DataFrame:
    """How often the mix takes each row of ``sized`` (``source``, ``size`` in words and any others).

    Adds ``source_size``, ``target`` and ``repeats`` (0 to :data:`MOST_REPEATS`).
    The documents of a source lie in a seeded order; its blocks run along them and start
    again at the end, and a document is taken each time a block covers its middle. The few
    long documents are placed first, the longest that fit, so that short ones settle
    the rest; if these are too few, one more long document is taken where that comes nearer. Null sources count as one source; rows without words are never taken.
    """
    sized = sized.drop("source_size", "target", "repeats", "number")
    targets = source_targets(sized)
    quotas = block_quotas(targets).groupBy("number").agg(F.round(F.sum(F.col("blocks") * F.col("block_size"))).alias("words"))
    words = F.least(F.coalesce("words", F.lit(0.0)), (MOST_REPEATS * F.col("source_size")).cast("double"))
    rounds = F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(0)
    plan = targets.join(quotas, "number", "left").select(
        F.col("source").alias("from"), "number", "source_size", "target",
        rounds.cast("int").alias("rounds"), (words - rounds * F.col("source_size")).alias("left"),
    )
    rows = sized.join(plan, sized["source"].eqNullSafe(plan["from"])).drop("from")
    is_long = F.col("size") * LONG > F.col("source_size")

    # At most LONG documents of a source can be so long.
    names = [c for c in rows.columns if c not in ("number", "left")]
    longest = rows.where(is_long).groupBy("number", "left").agg(
        F.sort_array(F.collect_list(F.struct("size", row_id, F.struct(*names).alias("row"))), asc=False).alias("found")
    )
    start = F.struct(F.col("left"), F.array().cast("array<int>").alias("taken"))
    chosen = longest.withColumn(
        "fitted",
        F.aggregate(
            "found", start,
            lambda so_far, doc: F.struct(
                F.when(doc["size"] <= so_far["left"], so_far["left"] - doc["size"]).otherwise(so_far["left"]).alias("left"),
                F.array_append(so_far["taken"], (doc["size"] <= so_far["left"]).cast("int")).alias("taken"),
            ),
        ),
    )
    # Where all short documents can't fill what is left, one more long one may come nearer. The smallest
    # left out exceeds the room, so it takes the place of the short ones.
    fitted, found = F.col("fitted"), F.col("found")
    skipped = F.size("found") - F.array_position(F.reverse(fitted["taken"]), 0)
    least = F.when(F.array_contains(fitted["taken"], 0), F.get(found, skipped.cast("int"))["size"])
    short_words = F.get(found, F.lit(0))["row"]["source_size"] - F.aggregate(found, F.lit(0).cast("long"), lambda n, doc: n + doc["size"])
    nearer = F.coalesce(least - fitted["left"] < fitted["left"] - short_words, F.lit(False))
    chosen = chosen.withColumn("skipped", F.when(nearer, skipped)).select(
        "number", "found",
        F.struct(
            F.when(nearer, fitted["left"] - least).otherwise(fitted["left"]).alias("left"),
            F.transform(fitted["taken"], lambda taken, i: F.when(i.eqNullSafe(F.col("skipped")), 1).otherwise(taken)).alias("taken"),
        ).alias("fitted"),
    )
    long = chosen.select(F.inline(F.arrays_zip(F.col("found.row").alias("row"), F.col("fitted.taken").alias("taken"))))
    long = long.select("row.*", "taken")
    room = chosen.select("number", F.col("fitted.left").alias("room"))
    short = lay_out(rows.where(~is_long), "number", F.col("size"), row_id, seed).join(room, "number", "left")
    covered = F.col("before") + F.col("size") / 2 < F.coalesce("room", "left")
    short = short.select(*names, (covered & (F.col("size") > 0)).cast("int").alias("taken"))
    both = short.unionByName(long)
    return both.withColumn("repeats", F.when(F.col("size") > 0, F.col("rounds") + F.col("taken")).otherwise(0)).drop("rounds", "taken")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of all documents takes: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (words), ``source``."""
    docs = read_table(spark, data_dir, "documents")
    sized = docs.select("doc_id", "source", F.size(words_of(F.col("text"))).cast("long").alias("size"))
    # Stored, so that the texts are cut into words only once.
    return mix(materialize(sized, "sizes")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).cast("long").alias("taken"), "source"
    )
