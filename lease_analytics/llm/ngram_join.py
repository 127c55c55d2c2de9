"""Join documents whose sets of word n-grams overlap, by parity sketches.

A document is the set of its distinct five-word shingles.  Every shingle
flips bits of a sketch, so the XOR of two sketches depends only on the
shingles that one of the two documents lacks.  Two uses follow:

* Cut into blocks, two sketches differ in at most as many blocks as the sets
  differ in shingles.  With more blocks than that, one block is equal, and
  documents that share a block meet in an equality join.  The number of
  blocks depends on the set's size, so the join runs per size band.
* The Hamming distance of a second sketch, in which a shingle flips one bit,
  is a lower bound of the number of differing shingles and discards most
  false meetings before the exact comparison.  It has four to eight bits for
  every shingle of the set, so that it tells large sets apart too.  A longer
  one is folded in half to compare it with a shorter one, and all are folded to
  ``PARITY_WORDS`` words for a first, quicker comparison.

A task spreads out the blocks of equal sets once.  In a group of many near copies each member is
compared with the busiest member it meets, not with all others; only members
that stay in different components are compared further.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lease_analytics.llm.common import key_filter, passes, read_table, saved
from lease_analytics.llm.components import connected_components
from lease_analytics.llm.hashing import mixed, shingle_hashes

SHINGLE_WORDS = 5
#: Similarity in percent from which two documents are linked.
MIN_PERCENT = 75
#: Chance below which a linked pair may share no filled block.
MISS = 1e-10
#: Least number of 64-bit words of the second sketch.
PARITY_WORDS = 8


def most_different(size_a: int, size_b: int) -> int:
    """The largest symmetric difference of two linked sets of these sizes."""
    return (size_a + size_b) * (100 - MIN_PERCENT) // (100 + MIN_PERCENT)


def _chance_of_miss(blocks: int, different: int, shared: int) -> float:
    """Chance that each of ``shared`` shingles lies in a block with one of ``different`` others."""
    filled = np.zeros(blocks + 1)
    filled[0] = 1.0
    hit = np.arange(blocks + 1) / blocks
    for _ in range(different):
        filled = filled * hit + np.concatenate(([0.0], (filled * (1 - hit))[:-1]))
    return float((filled * hit**shared).sum())


@cache
def sketch_shape(band: int) -> tuple[int, int]:
    """(blocks, sketches) for sets of 2**band to 2**(band+1)-1 shingles.

    One block more than two linked sets can differ in leaves a block equal.
    It may be an empty one, which says nothing, so small sets get several
    independent sketches.  In large sets far fewer blocks already leave many
    equal; they are as many as keep the chance of a miss below ``MISS``.
    """
    top = 2 ** (band + 1) - 1
    different = most_different(top, top)
    if different == 0:
        return 1, 0
    blocks, shared = different + 1, top - different // 2
    if different < 100:
        return blocks, math.ceil(math.log(MISS) / math.log(_chance_of_miss(blocks, different, shared)))
    while blocks > 16 and (blocks * 0.95) * math.exp(-different / (blocks * 0.95)) > -math.log(MISS):
        blocks = int(blocks * 0.95)
    return blocks, 1


def block_keys(shingles: np.ndarray) -> np.ndarray:
    """The join keys of a set: one for every filled block of its sketches, in each band that it can meet others in."""
    size = len(shingles)
    band = size.bit_length() - 1
    bands = [band, band + 1] if 100 * size >= MIN_PERCENT * 2 ** (band + 1) else [band]
    keys = []
    for b in bands:
        blocks, sketches = sketch_shape(b)
        for k in range(sketches):
            seed = np.uint64((((b << 8) + k + 1) * 0x9E3779B97F4A7C15) % 2**64)
            spread = np.sort(mixed(shingles + seed))
            place = ((spread >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
            first = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
            parity = np.bitwise_xor.reduceat(mixed(spread), first)
            keys.append(mixed(parity + mixed(place[first] + seed)))
    return np.concatenate(keys) if keys else np.zeros(0, dtype=np.uint64)


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """A sketch in which every shingle flips one bit; from ``PARITY_WORDS`` 64-bit words on it grows with the set."""
    size = max(64 * PARITY_WORDS, 4 << len(shingles).bit_length())
    bits = np.bincount((shingles >> np.uint64(7)).astype(np.int64) % size, minlength=size) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def set_name(shingles: np.ndarray) -> int | None:
    """A 64-bit name that equal sets share; none for the empty set."""
    return int(mixed(shingles).sum().view(np.int64)) if len(shingles) else None


def _lists(parts: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum([len(p) for p in parts]))).astype(np.int32)
    values = np.concatenate(parts).view(np.int64) if parts else np.zeros(0, dtype=np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


#: Texts of a batch are worked on in blocks of about this many bytes.
_BLOCK_BYTES = 2_000_000


def _text_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[np.ndarray]]]:
    """The first column's values and the second's shingle sets, in blocks of bounded size."""
    for batch in batches:
        ids, sets, held = [], [], 0
        for i, text in zip(batch.column(0), batch.column(1)):
            raw = b"" if not text.is_valid else text.as_buffer().to_pybytes()
            ids.append(i.as_py())
            sets.append(shingle_hashes(raw, SHINGLE_WORDS))
            held += len(raw)
            if held > _BLOCK_BYTES:
                yield ids, sets
                ids, sets, held = [], [], 0
        if ids:
            yield ids, sets


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: set[int | None] = {None}
    for ids, sets in _text_blocks(batches):
        names = [set_name(s) for s in sets]
        new = [name not in seen and not seen.add(name) for name in names]
        wide = [parity_sketch(s) for s in sets]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(ids, pa.int64()),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array(names, pa.int64()),
                _lists([np.bitwise_xor.reduce(w.reshape(-1, PARITY_WORDS)) for w in wide]),
                _lists(wide),
                _lists([block_keys(s) if first else s[:0] for s, first in zip(sets, new)]),
            ],
            ["key", "n_shingles", "node", "parity", "wide", "blocks"],
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, sets in _text_blocks(batches):
        yield pa.RecordBatch.from_arrays([pa.array([set_name(s) for s in sets], pa.int64()), _lists(sets)], ["node", "shingles"])


def sketch(docs: DataFrame, key: str) -> DataFrame:
    """Per row of ``docs``: key, number of shingles, the set's name, its parity sketch in two widths and its block keys.

    Of equal sets in one task only the first has block keys.
    """
    return docs.select(F.col(key).cast("long"), F.col("text").cast("string")).mapInArrow(
        _sketches, "key long, n_shingles long, node long, parity array<long>, wide array<long>, blocks array<long>"
    )


def _meetings(sketches: DataFrame) -> DataFrame:
    """(block, node) of every block that at least two different sets share."""
    order = Window.partitionBy("block").orderBy("node")
    placed = sketches.filter("node is not null").select(F.explode("blocks").alias("block"), "node")
    beside = placed.select("block", "node", F.lag("node").over(order).alias("before"), F.lead("node").over(order).alias("after"))
    return beside.filter("before <> node or after <> node").select("block", "node").distinct()


def _busiest_partners(meetings: DataFrame) -> DataFrame:
    """Pairs (a, b) of every node with the busiest node of each block it is in.

    The text that a group was copied from meets most others, so a group of n
    copies gives a few times n pairs instead of n squared.
    """
    sizes = meetings.groupBy("block").agg(F.count(F.lit(1)).alias("size"))
    busy = meetings.join(sizes, "block").groupBy("node").agg(F.sum("size").alias("busy"))
    hubs = meetings.join(busy, "node").groupBy("block").agg(F.max(F.struct("busy", "node"))["node"].alias("hub"))
    pairs = meetings.join(hubs, "block").filter("node <> hub")
    return pairs.select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct()


def _may_link(a: str, b: str) -> Column:
    """Whether sizes and sketches leave room for the least similarity that links."""
    size_a, size_b, both = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles"), F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles")
    near = lambda distance: distance * (100 + MIN_PERCENT) <= both * (100 - MIN_PERCENT)
    distance = F.lit(0)
    for k in range(PARITY_WORDS):
        distance = distance + F.bit_count(F.get(f"{a}.parity", F.lit(k)).bitwiseXOR(F.get(f"{b}.parity", F.lit(k))))
    # Sets of similar size have sketches of one length, or of twice the other's.
    at_length = lambda x, y: F.when(F.size(f"{x}.wide") > F.size(f"{y}.wide"), F.col(f"{x}.folded")).otherwise(F.col(f"{x}.wide"))
    flips = F.zip_with(at_length(a, b), at_length(b, a), lambda p, q: F.bit_count(p.bitwiseXOR(q)))
    return near(F.abs(size_a - size_b)) & near(distance) & near(F.aggregate(flips, F.lit(0), lambda total, n: total + n))


def _linked(pairs: DataFrame, docs: DataFrame, sketches: DataFrame, key: str) -> DataFrame:
    """The pairs (a, b) of nodes whose sets are as similar as asked, by exact comparison.

    Only the texts of documents in a pair are read again and shuffled.
    """
    nodes = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    keys = saved(sketches.join(nodes, "node").groupBy("node").agg(F.min("key").alias("key")), "compared")
    wanted = keys.select("key").distinct()
    bits = key_filter(wanted.select(F.xxhash64("key").alias("h")))
    near = docs.select(F.col(key).cast("long").alias("id"), F.col("text").cast("string").alias("text")).filter(passes(F.xxhash64("id"), bits))
    texts = near.join(wanted, near["id"].eqNullSafe(wanted["key"]), "left_semi")
    # A repeated key may stand for several texts, so sets are matched by name.
    sets = texts.mapInArrow(_sets, "node long, shingles array<long>").join(nodes, "node").dropDuplicates(["node"])
    sets = saved(sets, "shingle-sets")
    side = lambda c: sets.select(F.col("node").alias(c), F.col("shingles").alias(f"set_{c}"))
    sized = pairs.join(side("a"), "a").join(side("b"), "b")
    common = sized.select("a", "b", F.size(F.array_intersect("set_a", "set_b")).alias("both"), (F.size("set_a") + F.size("set_b")).alias("sum"))
    return saved(common.filter(100 * F.col("both") >= MIN_PERCENT * (F.col("sum") - F.col("both"))).select("a", "b"), "near-links")


def link_documents(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """(key, n_shingles, component_id) for every row of ``docs``, which has an integer ``key`` and a ``text``.

    ``component_id`` is the smallest key that a document reaches by links,
    its own included.  A null text or one without words has no shingles and
    is linked with nothing.  Equal texts are always linked; rows that share a
    key but not a text keep their own components.
    """
    sketches = saved(sketch(docs, key), "sketches")
    meetings = saved(_meetings(sketches), "meetings")
    nodes = sketches.select("node", "n_shingles", "parity", "wide").join(meetings.select("node").distinct(), "node", "left_semi")
    half = (F.size("wide") / 2).cast("int")
    folded = F.zip_with(F.slice("wide", 1, half), F.slice("wide", half + 1, half), lambda p, q: p.bitwiseXOR(q))
    nodes = saved(nodes.dropDuplicates(["node"]).withColumn("folded", folded), "met-sets")

    first = _busiest_partners(meetings).alias("p").join(nodes.alias("x"), F.col("p.a") == F.col("x.node"))
    first = first.join(nodes.alias("y"), F.col("p.b") == F.col("y.node")).filter(_may_link("x", "y")).select("p.a", "p.b")
    links = _linked(saved(first, "pairs"), docs, sketches, key)
    parts = connected_components(links)

    # What the first comparison left apart: members of one block in different components.
    placed = meetings.join(parts, "node", "left").select("block", "node", F.coalesce("root", "node").alias("root"))
    split = placed.groupBy("block").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low < high")
    apart = saved(placed.join(split.select("block"), "block", "left_semi").join(nodes, "node"), "apart")
    further = apart.alias("x").join(
        apart.alias("y"), (F.col("x.block") == F.col("y.block")) & (F.col("x.node") < F.col("y.node")) & (F.col("x.root") != F.col("y.root")) & _may_link("x", "y")
    )
    further = saved(further.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct(), "pairs")
    more = _linked(further, docs, sketches, key)
    if not more.isEmpty():
        parts = connected_components(more.union(parts.select(F.col("node").alias("a"), F.col("root").alias("b"))))

    placed = sketches.select("key", "n_shingles", "node").join(parts, "node", "left")
    placed = placed.select("key", "n_shingles", F.coalesce("root", "node").alias("root"))
    smallest = placed.filter("root is not null").groupBy("root").agg(F.min("key").alias("first"))
    return placed.join(smallest, "root", "left").select(
        F.col("key").alias(key), "n_shingles", F.coalesce("first", "key").alias("component_id")
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document of ``documents``."""
    return link_documents(read_table(spark, folder, "documents"))
