"""Dealing documents to shards of even size that keep linked documents together.

Balanced label propagation: documents start in a shard given by their id, and
ask to move to the shard that holds most of their neighbours. Copies of a text are
all linked to one another, so they ask for the same shard and one round settles
them. Requests are granted to whole groups, largest first, as far as a shard has
room for its even share of documents; a refused group asks for the shard with most
room. Only a group that fits in no shard is split, over as few shards as it needs.
Each split fills a shard, so fewer groups are split than there are shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courierflow.llm.tables import kept

SHARDS = 8
#: Rows that are numbered in one task.
NUMBERED_ROWS = 40_000


def numbered(rows: DataFrame, keys: list[str], name: str, total: int) -> DataFrame:
    """Number the rows of each key from 0 without gaps, in column ``name``.

    Rows are dealt to bins by a hash of ``doc_id``, numbered within their bin,
    and moved on by the size of the bins before it; no task holds all rows of a
    key.
    """
    bins = max(16, 1 + total // NUMBERED_ROWS)
    rows = rows.withColumn("bin", F.expr(f"pmod(xxhash64(doc_id, 7), {bins})"))
    before = Window.partitionBy(*keys).orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(*keys, "bin").count().select(*keys, "bin", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy(*keys, "bin").orderBy("doc_id", *[c for c in rows.columns if c not in ("doc_id", "bin")]))
    return rows.withColumn("within", within).join(starts, [*keys, "bin"]).withColumn(name, F.col("start") + F.col("within") - 1).drop("bin", "within", "start")


def granted(asking: list[tuple[int, int, int]], room: list[int]) -> tuple[list[tuple], list[tuple]]:
    """Shards of groups that are known by their size, the shard they ask for, and
    their number among those alike.

    ``asking`` has size, shard and number of groups. Returns runs of whole groups
    ``(copies, wish, low, high, shard)``, and parts of split ones ``(copies, wish,
    place, low, high, shard)`` where low and high count the documents of the group.
    """
    room, whole, parts = list(room), [], []
    by_size: dict[int, list[list[int]]] = {}
    for copies, wish, n in asking:
        by_size.setdefault(copies, []).append([wish, 0, n])

    def settle(copies: int, group: list[int], shard: int) -> None:
        wish, low, n = group
        taken = min(n - low, room[shard] // copies)
        if taken:
            whole.append((copies, wish, low, low + taken, shard))
            room[shard] -= taken * copies
            group[1] += taken

    for copies in sorted(by_size, reverse=True):
        groups = sorted(by_size[copies])
        for group in groups:
            settle(copies, group, group[0])
        for group in groups:
            for shard in sorted(range(len(room)), key=lambda k: (-room[k], k)):
                settle(copies, group, shard)
            for place in range(group[1], group[2]):
                at = 0
                while at < copies:
                    shard = max(range(len(room)), key=lambda k: (room[k], -k))
                    taken = min(copies - at, room[shard])
                    parts.append((copies, group[0], place, at, at + taken, shard))
                    room[shard] -= taken
                    at += taken
    return whole, parts


def balanced_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Deal documents to shards; those with equal texts are linked.

    Returns per row ``doc_id, size`` (UTF-8 bytes of the text plus 1),
    ``text_crc32, law`` (always ``rows``: numbers of documents at most one
    apart), ``shard``, ``slot`` (place in the shard, from 0) and ``grown_shard``
    (always null: this law says nothing about adding shards). A null text has
    size 1 and no links. A group larger than a shard is spread over several.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.when(F.col("text").isNotNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id", F.lit("null"))).alias("group"),
    )
    rows = kept(rows, "sizes")
    votes = rows.groupBy("group", F.expr(f"cast(pmod(xxhash64(doc_id), {shards}) as int)").alias("shard")).count()
    groups = votes.groupBy("group").agg(F.sum("count").alias("copies"), F.max(F.struct("count", (-F.col("shard")).alias("minus"))).alias("most"))
    groups = kept(groups.select(F.col("group").alias("doc_id"), "copies", (-F.col("most.minus")).alias("wish")), "groups")
    # Few rows: groups of n sizes have n * n / 2 documents at least.
    asking = [tuple(r) for r in groups.groupBy("copies", "wish").count().collect()]
    total = sum(copies * n for copies, _, n in asking)
    whole, parts = granted(asking, [total // shards + (k < total % shards) for k in range(shards)])

    runs = spark.createDataFrame(whole, "copies long, wish int, low long, high long, goes int")
    placed = numbered(groups, ["copies", "wish"], "place", total).alias("g").join(
        F.broadcast(runs).alias("r"), F.expr("g.copies = r.copies and g.wish = r.wish and place >= low and place < high"), "left"
    )
    placed = kept(placed.select(F.col("doc_id").alias("group"), "g.copies", "g.wish", "place", F.col("goes").alias("shard")), "groups")
    dealt = kept(rows.join(placed, "group"), "shards")
    columns = ["doc_id", "size", "text_crc32", "shard"]
    final = dealt.where("shard is not null").select(columns)
    if parts:  # of fewer groups than there are shards
        pieces = spark.createDataFrame(parts, "copies long, wish int, place long, low long, high long, shard int")
        split = numbered(dealt.where("shard is null").drop("shard"), ["group"], "nth", total).alias("d").join(
            F.broadcast(pieces).alias("p"), F.expr("d.copies = p.copies and d.wish = p.wish and d.place = p.place and nth >= low and nth < high")
        )
        final = kept(final.union(split.select(columns)), "shards")
    return numbered(final, ["shard"], "slot", total).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
