"""Find stretches of a text that repeat with a fixed period, and keep one period of each.

A run is a stretch of consecutive words that are the same ``period`` words
apart, at least two periods and ``MIN_WORDS`` words long, and as long as its
period allows on both sides.  The period is the smallest one that fits.

The words of a text get a dictionary of basic factors: for every power of two
m, each position has a name that equal stretches of m words share.  A run whose
period lies between m and 2m holds such a stretch twice, that period apart, so
nearby occurrences of a name propose all periods there are.  Occurrences closer
than m/2 form arithmetic progressions; of a progression only the first and the
last occurrence propose anything, which keeps the proposals few even in a text
that is one word over and over.  Each proposal is then extended to both sides
by comparing names, longest stretches first.

Every text is searched whole, in one task.  Names need 4 bytes per word for each
power of two up to the text's longest repeated stretch.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Least length of a run in words.
MIN_WORDS = 12
#: Texts are searched together in blocks of about this many bytes.
_BLOCK_BYTES = 8_000_000

RUNS = T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")]))


def _shared_names(keys: np.ndarray) -> np.ndarray:
    """A name from 0 on for keys that occur more than once; -1 for the others."""
    _, names, sizes = np.unique(keys, return_inverse=True, return_counts=True)
    return np.where(sizes[names] > 1, names, -1).astype(np.int32)


def basic_factors(words: np.ndarray) -> list[np.ndarray]:
    """For each k the names of the stretches of 2**k words at every position, -1 where one occurs once.

    The arrays have one entry more than there are words, always -1.
    """
    n = len(words)
    levels = [np.append(_shared_names(words), np.int32(-1))]
    while (levels[-1] >= 0).any():
        last, half = levels[-1], 1 << (len(levels) - 1)
        longer = np.full(n + 1, -1, dtype=np.int32)
        at = np.flatnonzero((last[:-half] >= 0) & (last[half:] >= 0))
        if len(at):
            longer[at] = _shared_names(last[at].astype(np.int64) * (n + 1) + last[at + half])
        levels.append(longer)
    return levels[:-1]


def _agreement(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
    """How many words agree from positions a and b on: to the right (``step`` 1), or to the left of them (-1)."""
    total = np.zeros(len(a), dtype=np.int64)
    for k in range(len(levels) - 1, -1, -1):
        x, y = (a + total, b + total) if step > 0 else (a - total - (1 << k), b - total - (1 << k))
        names = levels[k][np.maximum(x, 0)]
        total += ((x >= 0) & (names >= 0) & (names == levels[k][np.maximum(y, 0)])).astype(np.int64) << k
    return total


def _proposals(words: np.ndarray, names: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(position, period) pairs that stretches of ``size`` words propose, for periods of ``size`` to 2 * size - 1."""
    at = np.flatnonzero(names >= 0)
    at = at[np.argsort(names[at], kind="stable")]
    name = names[at]
    fresh = np.append(True, (name[1:] != name[:-1]) | (2 * np.diff(at) > size))
    chain = np.cumsum(fresh) - 1
    first = np.flatnonzero(fresh)
    last = np.append(first[1:], len(at)) - 1
    # Every occurrence with the first of each later progression, and the last occurrences with each other.
    for left, edge in ((np.arange(len(at)), first), (last, last)):
        for later in count(1):
            left = left[chain[left] + later < len(first)]
            right = edge[chain[left] + later]
            near = (name[left] == name[right]) & (at[first[chain[right]]] - at[left] < 2 * size)
            left, right = left[near], right[near]
            if not len(left):
                break
            start, period = at[left], at[right] - at[left]
            fits = (period >= size) & (period < 2 * size)
            if edge is first:
                fits &= (start == 0) | (words[start - 1] != words[start - 1 + period])
            yield start[fits], period[fits]


def find_runs(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every run of at least two periods, by start and period; ``words`` are integers."""
    levels = basic_factors(words)
    found = [pair for k, names in enumerate(levels) for pair in _proposals(words, names[:-1], 1 << k)]
    if not found:
        return (np.zeros(0, dtype=np.int64),) * 3
    at, period = (np.concatenate(part) for part in zip(*found))
    start = at - _agreement(levels, at, at + period, -1)
    end = at + period + _agreement(levels, at, at + period, 1)
    whole = end - start >= 2 * period
    start, end, period = start[whole], end[whole], period[whole]
    # A multiple of a run's period gives the same stretch again.
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    new = np.append(True, (start[1:] != start[:-1]) | (end[1:] != end[:-1]))[: len(start)]
    start, end, period = start[new], end[new], period[new]
    order = np.lexsort((period, start))
    return start[order], (end - start)[order], period[order]


def _named_words(texts: list[list[bytes]]) -> np.ndarray:
    """The words of several texts as one array in which texts share no name; each text ends with a name of its own."""
    names: list[np.ndarray] = []
    used = 0
    for words in texts:
        known: defaultdict[bytes, int] = defaultdict(count(used).__next__)
        names.append(np.fromiter(map(known.__getitem__, words), dtype=np.int64, count=len(words)))
        used += len(known) + 1
        names.append(np.array([used - 1]))
    return np.concatenate(names)


def _searched(keys: pa.Array, texts: list[bytes]) -> pa.RecordBatch:
    split = [text.split() for text in texts]  # at the same six characters as SPACES
    begins = np.cumsum([0, *(len(words) + 1 for words in split)])
    start, length, period = find_runs(_named_words(split))
    long = length >= MIN_WORDS
    start, length, period = start[long], length[long], period[long]
    dropped = np.zeros(begins[-1] + 1, dtype=np.int64)
    np.add.at(dropped, start + period, 1)
    np.add.at(dropped, start + length, -1)
    dropped = np.cumsum(dropped) > 0
    first = np.searchsorted(start, begins)
    collapsed = []
    for words, begin, some in zip(split, begins, np.diff(first)):
        if some:
            keep = np.flatnonzero(~dropped[begin : begin + len(words)])
            words = [words[k] for k in keep]
        collapsed.append(b" ".join(words))
    start = start - np.repeat(begins[:-1], np.diff(first))
    runs = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (start, length, period)], ["start", "length", "period"])
    columns = [
        keys,
        pa.array([len(words) for words in split], pa.int64()),
        pa.ListArray.from_arrays(pa.array(first, pa.int32()), runs),
        pa.array(collapsed, pa.binary()).cast(pa.string()),
    ]
    return pa.RecordBatch.from_arrays(columns, ["key", "n_words", "runs", "collapsed"])


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        first, texts, held = 0, [], 0
        for text in batch.column(1):
            texts.append(text.as_buffer().to_pybytes() if text.is_valid else b"")
            held += len(texts[-1])
            if held > _BLOCK_BYTES:
                yield _searched(batch.column(0).slice(first, len(texts)), texts)
                first, texts, held = first + len(texts), [], 0
        if texts:
            yield _searched(batch.column(0).slice(first), texts)


def search(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """(key, n_words, runs, collapsed) for every row of ``docs``, which has a ``key`` and a ``text``.

    ``runs`` lists (start, length, period) in words, by start and period.
    ``collapsed`` is the text without the words that repeat a run's first
    period, the others joined by one space.  A null text is an empty one; it
    has no words and no runs.  Repeated rows and null keys each keep their row,
    and other columns of ``docs`` are not read.
    """
    schema = T.StructType(
        [
            T.StructField("key", docs.schema[key].dataType),
            T.StructField("n_words", T.LongType()),
            T.StructField("runs", RUNS),
            T.StructField("collapsed", T.StringType()),
        ]
    )
    found = docs.select(F.col(key).alias("key"), F.col("text").cast("string").alias("text")).mapInArrow(_search, schema)
    return found.withColumnRenamed("key", key)


def summary(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per document its number of runs, its longest run, and digests of all runs and of the collapsed text.

    The longest run is the one with the most words; on a tie the one that
    starts first, then the one with the smaller period.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    listed = F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise("")
    found = search(docs, key).withColumn("longest", longest)
    return found.select(
        key,
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
