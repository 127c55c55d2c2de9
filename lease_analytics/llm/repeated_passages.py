"""Find passages that a corpus holds more than once, and remove them.

A byte is removed if it lies in a string of ``PASSAGE_BYTES`` bytes that also
starts anywhere else, in the same text or in another one.

Passages are compared with an enhanced suffix array: suffixes in order, each with
the length of the prefix it shares with the one before.  A scan with a stack
walks the tree of common-prefix intervals, and an interval whose suffixes don't
all follow the same byte is a maximal repeat with all its occurrences.

One array can't hold a large corpus, so texts first meet by content.  Every string
of the passage length is filed under one anchor, the stretch of ``ANCHOR_BYTES``
bytes in it with the smallest hash.  Equal strings share their anchor, so only
texts around equal anchors can repeat each other.  The strings that follow one
another under the same anchor form a context of a few hundred bytes.

* Equal contexts are counted by hash.  A context that occurs twice is repeated
  from end to end, however many copies there are.
* Different contexts with the same anchor go to one task, each of them once, and
  are compared there by suffix array.
* An anchor with more than ``CROWD`` different contexts would overfill a task.  Its
  strings are counted by hash instead, which gives the same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lease_analytics.llm.common import read_table, saved
from lease_analytics.llm.hashing import mixed

PASSAGE_BYTES = 200
ANCHOR_BYTES = 64
#: Most different contexts of an anchor that one task compares, about 1.5 MB.
CROWD = 5_000
#: Texts are cut into contexts, and contexts compared, in blocks of about this many bytes.
_TEXT_BLOCK, _CONTEXT_BLOCK = 3_000_000, 2_000_000

_BYTE_VALUES = mixed(np.arange(301, 557, dtype=np.uint64))
_MULTIPLIER = 0x9E3779B97F4A7C15


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.cumprod(steps)


def find_contexts(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """(text, first, last, anchor, context) of every context.

    ``first`` and ``last`` are the starts of the first and the last string of
    the passage length in it; ``anchor`` and ``context`` are hashes.
    """
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    n = len(data)
    lengths = np.array([len(text) for text in texts], dtype=np.int64)
    if n < PASSAGE_BYTES or lengths.max() < PASSAGE_BYTES:
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(5))
    inverse = _powers(pow(_MULTIPLIER, -1, 1 << 64), n)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers(_MULTIPLIER, n), out=sums[1:])
    grams = mixed((sums[ANCHOR_BYTES:] - sums[:-ANCHOR_BYTES]) * inverse[: n - ANCHOR_BYTES + 1])
    # The smallest hash within each string, with its place; the first one on a tie.
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    width, reach = PASSAGE_BYTES - ANCHOR_BYTES + 1, 1
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    ends = np.cumsum(lengths)
    text = np.repeat(np.arange(len(texts)), np.maximum(lengths - PASSAGE_BYTES + 1, 0))
    counts = np.maximum(lengths - PASSAGE_BYTES + 1, 0)
    start = np.arange(len(text)) + np.repeat(ends - lengths - np.cumsum(counts) + counts, counts)
    place = (least[start] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.append(True, (place[1:] != place[:-1]) | (text[1:] != text[:-1])))
    first, last = start[new], start[np.append(new[1:], len(start)) - 1]
    until = last + PASSAGE_BYTES
    context = mixed((sums[until] - sums[first]) * inverse[first] + (until - first).astype(np.uint64))
    text = text[new]
    begin = (ends - lengths)[text]
    return text, first - begin, last - begin, grams[place[new]].view(np.int64), context.view(np.int64)


def _ranks(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1].astype(np.int32)


def suffix_array(contexts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(suffix, shared, before) for the suffixes of at least the passage length, in order.

    ``suffix`` is a place in the contexts joined by one byte each.  ``shared`` is
    the length of the prefix that a suffix shares with the next one, ``before``
    the byte in front of it, -1 at the start of a context.
    """
    sizes = np.array([len(context) for context in contexts])
    ends = np.cumsum(sizes + 1) - 1
    total, longest = int(ends[-1]) + 1, int(sizes.max())
    # Bytes count from 1, and 0 ends a context.  The padding is longer than any stretch that is looked at.
    data = np.zeros(total + 4 * longest, dtype=np.int64)
    data[:total] = np.frombuffer(b"\0".join(contexts) + b"\0", dtype=np.uint8)
    data[:total] += 1
    data[ends] = 0
    two = data[:-1] << 9 | data[1:]
    three = two[:-1] << 9 | data[2:]
    # Ranks of the stretches of 7, 14, 28... bytes at every place.
    levels, size = [_ranks(two[:-5] << 45 | two[2:-3] << 27 | three[4:])], 7
    while 2 * size < longest:
        last = levels[-1].astype(np.int64)
        levels.append(_ranks(last[:-size] * len(data) + last[size:]))
        size *= 2
    starts = np.repeat(ends - sizes, sizes - PASSAGE_BYTES + 1)
    starts += np.arange(len(starts)) - np.repeat(np.cumsum(sizes - PASSAGE_BYTES + 1) - (sizes - PASSAGE_BYTES + 1), sizes - PASSAGE_BYTES + 1)
    last = levels[-1].astype(np.int64)
    suffix = starts[np.argsort(last[starts] * len(data) + last[starts + size], kind="stable")]
    shared = np.zeros(len(suffix) - 1, dtype=np.int64)
    for names in reversed(levels):
        shared += size * (names[suffix[:-1] + shared] == names[suffix[1:] + shared])
        size //= 2
    for _ in range(6):
        shared += data[suffix[:-1] + shared] == data[suffix[1:] + shared]
    left = ends[np.searchsorted(ends, suffix)] - suffix
    before = data[suffix - 1]
    return suffix, np.minimum(shared, np.minimum(left[:-1], left[1:])), np.where(before > 0, before, -1)


def maximal_repeats(shared: np.ndarray, before: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(length, first, last) of every maximal repeat of at least the passage length.

    Its occurrences are the suffixes ``first`` to ``last``.  They share no longer
    prefix, and don't all follow the same byte.
    """
    long = np.flatnonzero(shared >= PASSAGE_BYTES)
    for stretch in np.split(long, np.flatnonzero(np.diff(long) > 1) + 1):
        if not len(stretch):
            continue
        low = int(stretch[0])
        heights = [*shared[stretch].tolist(), 0]
        stack: list[tuple[int, int, int]] = []  # open intervals: length, first suffix, byte in front or -1 for several
        for place, (height, byte) in enumerate(zip(heights, before[low : low + len(heights)].tolist()), low):
            first = place
            while stack and stack[-1][0] > height:
                length, first, front = stack.pop()
                byte = byte if byte == front else -1
                if byte < 0:
                    yield length, first, place
            if stack and stack[-1][0] == height:
                length, first, front = stack.pop()
                byte = byte if byte == front else -1
            if height:
                stack.append((height, first, byte))


def repeated_spans(contexts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(context, start, end) of the stretches of different contexts that lie in a repeat, in order."""
    suffix, shared, before = suffix_array(contexts)
    length = np.zeros(len(suffix), dtype=np.int64)
    for size, first, last in maximal_repeats(shared, before):
        np.maximum(length[first : last + 1], size, out=length[first : last + 1])
    begins = np.cumsum([0, *(len(context) + 1 for context in contexts)])
    covered = np.zeros(begins[-1] + 1, dtype=np.int64)
    repeated = length > 0
    covered[suffix[repeated]] += 1
    np.subtract.at(covered, suffix[repeated] + length[repeated], 1)
    edges = np.diff((np.cumsum(covered) > 0).astype(np.int8), prepend=0)
    start, end = np.flatnonzero(edges > 0), np.flatnonzero(edges < 0)
    context = np.searchsorted(begins, start, side="right") - 1
    return context, start - begins[context], end - begins[context]


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names, first = batch.column(0).to_numpy(), 0
        texts: list[bytes] = []
        held = 0
        for k, text in enumerate(batch.column(1), 1):
            texts.append(text.as_buffer().to_pybytes() if text.is_valid else b"")
            held += len(texts[-1])
            if held > _TEXT_BLOCK or k == len(names):
                text_of, *columns = find_contexts(texts)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (names[first:k][text_of], *columns)], ["name", "first", "last", "anchor", "context"])
                texts, held, first = [], 0, k


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of texts repeated in contexts with the same anchor; rows come in the order of their anchors."""

    def spans(rows: pa.Table) -> pa.RecordBatch:
        context, start, end = repeated_spans(rows["bytes"].to_pylist())
        first = rows["first"].to_numpy()[context]
        return pa.RecordBatch.from_arrays([rows["name"].combine_chunks().take(pa.array(context)), pa.array(first + start), pa.array(first + end)], ["name", "start", "end"])

    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        if held.nbytes > _CONTEXT_BLOCK:
            # All but the last anchor are complete.
            anchors = held["anchor"].to_numpy()
            cut = int(np.argmax(anchors == anchors[-1]))
            if cut:
                yield spans(held.slice(0, cut))
                held = held.slice(cut).combine_chunks()
    if held is not None and held.num_rows:
        yield spans(held)


def _texts_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted``, one row per ``name``, with the ``bytes`` of a text of that name."""
    texts = docs.select(F.xxhash64("text").alias("name"), F.encode("text", "UTF-8").alias("bytes"))
    return texts.join(wanted, "name").dropDuplicates(["name"])


def find_passages(docs: DataFrame) -> DataFrame:
    """(name, spans) of every text with a repeated passage.

    ``name`` is ``xxhash64(text)``, which equal texts share.  ``spans`` are
    (start, end) in bytes; they may overlap and come in no order.
    """
    docs = docs.select(F.col("text").cast("string").alias("text"))
    long = docs.filter(F.octet_length("text") >= PASSAGE_BYTES)
    contexts = long.select(F.xxhash64("text"), F.encode("text", "UTF-8")).mapInArrow(
        _contexts, "name long, first long, last long, anchor long, context long"
    )
    contexts = saved(contexts.withColumns({c: F.col(c).cast("int") for c in ("first", "last")}), "contexts")
    place = F.struct("name", "first", "last", "anchor")
    distinct = saved(contexts.groupBy("context").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("at")).select("context", "n", "at.*"), "distinct-contexts")

    copied = contexts.join(distinct.filter("n > 1").select("context"), "context", "left_semi")
    copied = copied.select("name", F.col("first").alias("start"), (F.col("last") + PASSAGE_BYTES).alias("end"))

    shared = distinct.groupBy("anchor").agg(F.count(F.lit(1)).alias("crowd"), F.min("n").alias("least")).filter("crowd > 1 and least = 1")
    wanted = distinct.join(shared.select("anchor", "crowd"), "anchor")
    wanted = wanted.groupBy("name").agg(F.collect_list(F.struct("anchor", "crowd", "first", "last")).alias("wanted"))
    cut = F.transform("wanted", lambda w: F.struct(w["anchor"].alias("anchor"), w["crowd"].alias("crowd"), w["first"].alias("first"), F.substring("bytes", w["first"] + 1, w["last"] - w["first"] + PASSAGE_BYTES).alias("bytes")))
    pieces = saved(_texts_of(docs, wanted).select("name", F.inline(cut)), "compared-contexts")
    few = pieces.filter(F.col("crowd") <= CROWD).select("anchor", "name", "first", "bytes")
    alike = few.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_compared, "name long, start long, end long")

    strings = F.transform(F.sequence(F.lit(1), F.length("bytes") - PASSAGE_BYTES + 1), lambda i: F.xxhash64(F.substring("bytes", i, PASSAGE_BYTES)))
    many = pieces.filter(F.col("crowd") > CROWD).select("name", "first", F.posexplode(strings).alias("place", "string"))
    twice = many.groupBy("string").count().filter("count > 1").select("string")
    start = F.col("first") + F.col("place")
    crowded = many.join(twice, "string", "left_semi").select("name", start.alias("start"), (start + PASSAGE_BYTES).alias("end"))

    spans = copied.unionByName(alike).unionByName(crowded)
    return spans.groupBy("name").agg(F.collect_list(F.struct(F.col("start").cast("int").alias("start"), F.col("end").cast("int").alias("end"))).alias("spans"))


def _without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        merged, kept = [], []
        for text, spans in zip(batch.column("bytes").to_pylist(), batch.column("spans")):
            runs: list[dict] = []
            if spans.is_valid:
                ends = spans.values.flatten()
                start, end = (column.to_numpy() for column in ends)
                order = np.argsort(start, kind="stable")
                start, end = start[order], np.maximum.accumulate(end[order])
                new = np.flatnonzero(np.append(True, start[1:] > end[:-1]))
                runs = [{"start": a, "end": b} for a, b in zip(start[new].tolist(), end[np.append(new[1:] - 1, len(end) - 1)].tolist())]
                cuts = [0, *(place for run in runs for place in run.values()), len(text)]
                text = b"".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2]))
            merged.append(runs)
            kept.append(text)
        yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("n_bytes"), pa.array(merged, span), pa.array(kept, pa.binary())], ["key", "n_bytes", "removed", "kept"])


def remove_passages(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """(key, n_bytes, removed, kept) for every row of ``docs``, which has a ``key`` and a ``text``.

    ``removed`` lists the (start, end) of the longest runs of removed bytes, in
    order, and ``kept`` the other bytes of the text in UTF-8; a cut may fall
    within a character.  A null text is an empty one.  Repeated rows count as
    two texts, and null keys each keep their row.  Other columns are not read.
    """
    text = F.encode(F.coalesce(F.col("text").cast("string"), F.lit("")), "UTF-8")
    rows = docs.select(F.col(key).alias("key"), F.xxhash64(F.col("text").cast("string")).alias("name"), text.alias("bytes"))
    found = rows.join(find_passages(docs), "name", "left").select("key", F.length("bytes").cast("long").alias("n_bytes"), "bytes", "spans")
    schema = T.StructType.fromDDL("n_bytes long, removed array<struct<start:int,end:int>>, kept binary")
    return found.mapInArrow(_without_spans, T.StructType([T.StructField("key", docs.schema[key].dataType), *schema.fields])).withColumnRenamed("key", key)


def passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated passages takes from and leaves of every document of ``documents``."""
    found = remove_passages(read_table(spark, folder, "documents"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["start"])
    return found.select("doc_id", "n_bytes", n_removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
