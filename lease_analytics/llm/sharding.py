"""Spread documents evenly over shards while keeping linked documents together.

Balanced label propagation: a document's label is its shard.  Large groups of
linked documents get a shard of their own choice first, while all have room.
In every round the other linked documents move to the shard where most of
their neighbours are, as far as rows that leave it and free places make room.
Documents without links then fill the shards, so that their row counts differ
by one at most.  Only a group larger than a shard is cut.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lease_analytics.llm.common import read_table, saved

SHARDS = 40
#: Parts of at least this share of a shard are placed first; there are at most 100 of them for every shard.
LARGE_PART = 0.01
#: The rounds end when one unites less than this share of what is scattered.
LEAST_PROGRESS = 0.001
#: Rows that one task numbers.
ROWS_PER_BLOCK = 1_000_000


def _spread(*columns: str, n: int | Column) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(n) if isinstance(n, int) else n).cast("int")


def _counts(df: DataFrame, column: str) -> dict[int, int]:
    """Rows per shard, at most as many numbers as there are shards."""
    return {r[0]: r[1] for r in df.groupBy(column).count().collect()}


def _by_shard(values: list[int], shard: str) -> Column:
    return F.get(F.array(*[F.lit(int(v)) for v in values]), F.col(shard))


def link_parts(rows: DataFrame, quota: int) -> DataFrame:
    """(row, part) of every row whose ``link`` another row shares; groups larger than a shard are cut into several parts."""
    groups = rows.filter("link is not null").groupBy("link").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    # Read back from storage, the counts don't tie the join to their own partitioning, so Spark can split a large group.
    groups = saved(groups, "link-sizes")
    # Parts are cut by hash and differ a little in size, so they aim at less than a full shard.
    parts = F.when(F.col("n") > quota, F.ceil(F.col("n") / max(1.0, quota * 0.9))).otherwise(1)
    joined = rows.join(groups.withColumn("parts", parts), "link")
    return joined.select("row", F.xxhash64("link", _spread("row", n=F.col("parts"))).alias("part"))


def place_large_parts(sizes: list[tuple[int, int]], shards: int, quota: int) -> tuple[dict[int, int], list[int]]:
    """The shard of each (part, rows) that fits into one, and the room left: largest first, into the tightest shard."""
    room = [quota] * shards
    homes = {}
    for part, n in sorted(sizes, key=lambda p: (-p[1], p[0])):
        fitting = [s for s in range(shards) if room[s] >= n]
        if fitting:
            homes[part] = min(fitting, key=lambda s: (room[s], s))
            room[homes[part]] -= n
    return homes, room


def admitted_shares(flows: dict[tuple[int, int], int], room: list[int]) -> list[float]:
    """For each shard, the largest share of the rows that want to enter which its room and the rows leaving it allow.

    ``flows`` holds the rows that want to move by (from, to).
    """
    asked = Counter()
    for (_, target), n in flows.items():
        asked[target] += n
    shares = [1.0] * len(room)
    for _ in range(100):
        leaving = Counter()
        for (source, target), n in flows.items():
            leaving[source] += n * shares[target]
        shares = [min(1.0, max(0.0, r + leaving[s]) / asked[s]) if asked[s] else 1.0 for s, r in enumerate(room)]
    return shares


def propagate(members: DataFrame, shards: int, quota: int) -> DataFrame:
    """(row, part, shard) after moving the rows of each part towards its fullest shard.

    All rows of a part are neighbours.  A part that a shard can't take in tries again in the next round.
    """
    members = saved(members, "linked-rows")
    sizes = members.groupBy("part").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= quota * LARGE_PART)
    homes, room = place_large_parts([tuple(r) for r in sizes.collect()], shards, quota)
    seeds = members.sparkSession.createDataFrame(list(homes.items()), "part long, seed int")
    # The other rows start where room is left, in proportion to it.
    room = room if sum(room) else [1] * shards
    ends = F.array(*[F.lit(sum(room[: s + 1])) for s in range(shards)])
    start = F.size(F.filter(ends, lambda e: e <= F.pmod(F.xxhash64("row"), F.lit(sum(room)))))
    labels = members.join(F.broadcast(seeds), "part", "left").select("row", "part", F.coalesce("seed", start).alias("shard"))
    placed = saved(labels, "labels")
    # A part moves as a whole, so the rounds only need its rows per shard.
    tally = saved(placed.groupBy("part", "shard").agg(F.count(F.lit(1)).alias("n")), "tally")
    places, turn = tally.count(), 0
    while True:
        loads = {r[0]: r[1] for r in tally.groupBy("shard").agg(F.sum("n")).collect()}
        fullest = F.max(F.struct("n", F.xxhash64("part", "shard", F.lit(turn)).alias("tie"), "shard"))
        wishes = tally.groupBy("part").agg(F.count(F.lit(1)).alias("places"), fullest.alias("to")).filter("places > 1")
        wishes = wishes.select("part", F.col("to.shard").alias("target"))
        moving = tally.join(wishes, "part").filter("shard <> target").groupBy("shard", "target").agg(F.sum("n"))
        flows = {(r[0], r[1]): r[2] for r in moving.collect()}
        if not flows:
            break
        shares = admitted_shares(flows, [quota - loads.get(s, 0) for s in range(shards)])
        lucky = F.pmod(F.xxhash64("part", F.lit(turn)), F.lit(10_000)) < _by_shard([10_000 * s for s in shares], "target")
        moved = tally.join(wishes.filter(lucky), "part", "left")
        tally = saved(moved.groupBy("part", F.coalesce("target", "shard").alias("shard")).agg(F.sum("n").alias("n")), "tally")
        before, places, turn = places, tally.count(), turn + 1
        if before - places <= LEAST_PROGRESS * before:
            break
    homes = tally.groupBy("part").agg(F.max("shard").alias("home"), F.count(F.lit(1)).alias("places")).filter("places = 1")
    return placed.join(saved(homes.select("part", "home"), "homes"), "part", "left").select("row", "part", F.coalesce("home", "shard").alias("shard"))


def _numbered(df: DataFrame, group: str, blocks: int, *order: str) -> DataFrame:
    """``df`` with ``place``, counting from 0 within ``group``; no task numbers more than one block of a group."""
    cut = df.withColumn("_block", _spread("row", n=blocks))
    sizes = cut.groupBy(group, "_block").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(group, "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy(group, "_block").orderBy(*order, "row")
    counted = cut.join(offsets, [group, "_block"]).withColumn("place", F.col("_before") + F.row_number().over(within) - 1)
    return counted.drop("_block", "_before")


def assign_shards(rows: DataFrame, shards: int = SHARDS) -> DataFrame:
    """(row, shard, slot) for ``rows`` (row, link): a unique id, and what linked rows share or null.

    Shard sizes differ by one row at most and slots count from 0 in each.
    """
    total = rows.count()
    quotas = [total // shards + (s < total % shards) for s in range(shards)]
    blocks = total // ROWS_PER_BLOCK + 1
    placed = propagate(link_parts(rows, total // shards), shards, total // shards)
    # Parts stay together in a block's numbering, so what exceeds a quota comes from few of them.
    settled = saved(_numbered(placed, "shard", blocks, "part").select("row", "shard", "place"), "settled")
    fits = F.col("place") < _by_shard(quotas, "shard")
    taken = _counts(settled.filter(fits), "shard")
    free = rows.select("row").join(settled.filter(fits).select("row"), "row", "left_anti")
    free = _numbered(free.withColumn("_all", _spread("row", n=256)), "_all", blocks)
    # Places within 256 slices become places overall.
    slices = _counts(free, "_all")
    starts = [sum(slices.get(i, 0) for i in range(k)) for k in range(256)]
    free = free.select("row", (F.col("place") + _by_shard(starts, "_all")).alias("place"))
    gaps = [quotas[s] - taken.get(s, 0) for s in range(shards)]
    ends = [sum(gaps[: s + 1]) for s in range(shards)]
    shard = F.size(F.filter(F.array(*[F.lit(e) for e in ends]), lambda e: e <= F.col("place")))
    filled = free.withColumn("shard", shard)
    slot = F.col("place") - _by_shard([e - g for e, g in zip(ends, gaps)], "shard") + _by_shard([taken.get(s, 0) for s in range(shards)], "shard")
    kept = settled.filter(fits).select("row", "shard", F.col("place").cast("long").alias("slot"))
    return kept.unionByName(filled.select("row", "shard", slot.cast("long").alias("slot")))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard, with equal texts linked.

    A document's size is its text's UTF-8 bytes, none for a null text, plus 16.
    """
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, folder, "documents").select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("link"),
    )
    rows = saved(rows, "sized-documents")
    return rows.join(assign_shards(rows.select("row", "link")), "row").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
