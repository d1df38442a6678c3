"""Move documents between shards so that shards reach new sizes and the fewest bytes travel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridrisk.llm.positions import lay_out
from gridrisk.session import run_folder
from gridrisk.sources.tables import read_table

LONG = 100  # a document is long if it takes more than this part of a shard


def cheapest_transfers(sizes: list[int], capacities: list[int], cost=lambda i, j: int(i != j)) -> dict[tuple[int, int], int]:
    """Bytes to send from each old shard to each new one, at the least total cost.

    A minimum-cost flow by successive shortest paths: bytes go along the cheapest
    way left, which may take back part of an earlier choice. ``cost`` is the price of a
    byte; by default only bytes that change shards cost anything.
    """
    left, room = list(sizes), list(capacities)
    flow: dict[tuple[int, int], int] = {}
    old, new = range(len(sizes)), range(len(capacities))
    while any(left) and any(room):
        price = {("old", i): 0 for i in old if left[i]}
        came: dict[tuple[str, int], tuple[str, int]] = {}
        changed = True
        while changed:
            changed = False
            steps = [(("old", i), ("new", j), cost(i, j)) for i in old for j in new]
            steps += [(("new", j), ("old", i), -cost(i, j)) for (i, j), n in flow.items() if n]
            for a, b, c in steps:
                if a in price and price[a] + c < price.get(b, float("inf")):
                    price[b], came[b], changed = price[a] + c, a, True
        at = last = min((("new", j) for j in new if room[j]), key=price.__getitem__)
        path = []
        while at in came:
            path.append((came[at], at))
            at = came[at]
        amount = min(left[at[1]], room[last[1]], *(flow[b[1], a[1]] for a, b in path if a[0] == "new"))
        for a, b in path:
            pair, sign = ((a[1], b[1]), 1) if a[0] == "old" else ((b[1], a[1]), -1)
            flow[pair] = flow.get(pair, 0) + sign * amount
        left[at[1]] -= amount
        room[last[1]] -= amount
    return {pair: n for pair, n in sorted(flow.items()) if n}


def reshard(docs: DataFrame, old_shard: Column, shards: int, path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Spread ``docs`` over ``shards`` shards of near equal bytes, moving as few as possible.

    ``old_shard`` tells where a document lies now, from 0. A document weighs the
    UTF-8 bytes of its text (null: none) plus 1. Shards that gain or lose documents are
    written under ``path``, one folder each; the rest stay where they are. Returns all
    documents with ``shard`` and their place there, which :func:`number_slots` turns into
    a slot; columns of these names give way. Repeated rows are kept as rows of their own.

    Whole stretches of documents move together. Each shard ends within about one
    hundredth of its capacity, or one document if documents are longer than that.
    """
    spark = docs.sparkSession
    size = (F.coalesce(F.octet_length(text_column), F.lit(0)) + 1).cast("long")
    docs = docs.drop("shard", "slot", "bin", "place", "before", "order").withColumn("old", old_shard.cast("int"))
    # One row per old shard.
    sizes = {r.old: r.bytes for r in docs.groupBy("old").agg(F.sum(size).alias("bytes")).collect()}
    total = sum(sizes.values())
    if not total:
        return docs.withColumns({"shard": F.lit(0), "bin": F.lit(0).cast("long"), "place": F.lit(0)})
    capacities = [(total * (k + 1)) // shards - (total * k) // shards for k in range(shards)]
    flow = cheapest_transfers([sizes.get(i, 0) for i in range(max(sizes) + 1)], capacities)

    # At most LONG per shard can be so long; each goes where most room is left for documents of its shard.
    is_long = size * LONG * shards > F.lit(total)
    homes, extra = [], 0
    for r in docs.where(is_long).select("old", id_column, size.alias("size")).orderBy(F.desc("size"), id_column).collect():
        to = max((j for i, j in flow if i == r.old), key=lambda j: (flow[r.old, j], j == r.old))
        flow[r.old, to] -= r.size
        homes.append((r[id_column], to, extra))
        extra += 1
    cuts: dict[int, list[tuple[int, int]]] = {}
    for i in sizes:
        end, short = 0, sum(n for (k, _), n in flow.items() if k == i)
        for j in sorted((j for k, j in flow if k == i), key=lambda j: (j != i, j)):
            if flow[i, j] > 0:
                end += flow[i, j]
                cuts.setdefault(i, []).append((min(end, short), j))
    affected = {j for i, j in flow if i != j} | {i for i, j in flow if i != j}

    rest = lay_out(docs.where(~is_long), "old", size, id_column)
    middle = F.col("before") + size / 2
    shard = F.coalesce(*[F.when((F.col("old") == i) & (middle <= end), j) for i, ends in cuts.items() for end, j in ends],
                       *[F.when(F.col("old") == i, ends[-1][1]) for i, ends in cuts.items()], F.col("old"))
    rest = rest.withColumn("shard", shard.cast("int")).drop("before")
    kind = dict(docs.dtypes)[id_column]
    known = spark.createDataFrame(homes, f"`{id_column}` {kind}, shard int, number int").dropDuplicates([id_column])
    long = docs.where(is_long).join(F.broadcast(known), id_column)
    each = Window.partitionBy("shard").orderBy("number")  # long documents only
    long = long.withColumn("place", F.row_number().over(each)).withColumn("bin", F.lit(-1).cast("long")).drop("number")
    placed = rest.unionByName(long.withColumn("old", F.lit(-1)))

    moved = F.col("shard").isin(sorted(affected))
    placed.where(moved).write.partitionBy("shard").parquet(path)
    found = spark.read.schema(placed.schema).parquet(path)
    if len(affected) < shards:
        found = found.unionByName(placed.where(~moved))
    return found


def number_slots(placed: DataFrame) -> DataFrame:
    """Turn the places that :func:`reshard` gives into ``slot``, gapless from 0 in each shard.

    Documents of one bin that share a shard are neighbours, so places count on without
    gaps. Select what is needed of the texts first: rows are shuffled here.
    """
    bins = placed.groupBy("shard", "old", "bin").agg(F.count("*").alias("n"), F.min("place").alias("least"))
    earlier = Window.partitionBy("shard").orderBy("old", "bin")
    starts = bins.select("shard", "old", "bin", (F.sum("n").over(earlier) - F.col("n") - F.col("least")).alias("start"))
    slots = placed.join(starts, ["shard", "old", "bin"]).withColumn("slot", F.col("start") + F.col("place"))
    return slots.drop("start", "place", "bin", "old")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put all documents, which lie in eight shards by source, into eight shards of near equal bytes.

    One row per document, from the rewritten shards: ``doc_id``, ``size``,
    ``text_crc32``, ``law``, ``shard``, ``slot`` and ``grown_shard`` (null, as more
    shards would move other documents too).
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    by_source = F.pmod(F.crc32(F.coalesce("source", F.lit(""))), F.lit(8))
    found = reshard(docs, by_source, 8, run_folder(spark, "shards"))
    text = F.coalesce("text", F.lit(""))
    digests = found.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        *("shard", "old", "bin", "place"),
    )
    columns = ["doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long")]
    return number_slots(digests).select(*columns, F.lit(None).cast("int").alias("grown_shard"))
