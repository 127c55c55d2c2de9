"""Language identification by rank-order profiles of character n-grams.

A language's profile lists its most frequent n-grams of one to three letters
in order.  A document's own list is compared with every profile: each n-gram
costs the number of places by which the two ranks differ, or the full length
of a profile that lacks it.  The language with the least total wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lease_analytics.llm.common import bucket_of, read_table, unused_name

PROFILE_SIZE = 300
UNKNOWN = "und"
FOLDS, HELD_OUT_FOLD = 4, 2
#: Code points below this have a table of letters; those above are looked at one by one.
_TABLE = 0x20000
#: N-grams are counted in blocks of about this many.
_GRAMS_TOGETHER = 1_000_000


@cache
def _letters() -> np.ndarray:
    """For every code point its lower-case letter, or 0 if it isn't a letter."""
    chars = map(chr, range(_TABLE))
    return np.array([ord(c.lower()[0]) if c.isalpha() else 0 for c in chars], dtype=np.int64)


def ngrams(text: str) -> np.ndarray:
    """Every n-gram of one to three letters, as a number; a word's edges count as one character."""
    points = np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32).astype(np.int64)
    letters = _letters()[np.minimum(points, _TABLE - 1)]
    for point in np.unique(points[points >= _TABLE]).tolist():
        letters[points == point] = point if chr(point).isalpha() else 0
    padded = np.concatenate(([0], letters, [0]))
    padded = padded[np.concatenate(([True], (padded[1:] != 0) | (padded[:-1] != 0)))]
    ones = padded[padded != 0]
    twos = padded[:-1] | padded[1:] << 21
    threes = (padded[:-2] | padded[1:-1] << 21 | padded[2:] << 42)[padded[1:-1] != 0]
    return np.concatenate((ones, twos, threes)) if len(ones) else ones


def _ranked(grams: np.ndarray) -> np.ndarray:
    """The most frequent n-grams, most frequent first, ties by number."""
    found, counts = np.unique(grams, return_counts=True)
    return found[np.argsort(-counts, kind="stable")[:PROFILE_SIZE]]


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the n-grams of each language, summed over blocks of texts."""
    for batch in batches:
        by_lang: dict[str, list[np.ndarray]] = {}
        held = 0
        for k, (lang, text) in enumerate(zip(batch.column(0), batch.column(1)), 1):
            by_lang.setdefault(lang.as_py(), []).append(ngrams(text.as_py()))
            held += len(by_lang[lang.as_py()][-1])
            if held < _GRAMS_TOGETHER and k < batch.num_rows:
                continue
            for name, parts in by_lang.items():
                grams, counts = np.unique(np.concatenate(parts), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(grams), pa.string()), pa.array(grams), pa.array(counts)], ["lang", "gram", "n"])
            by_lang, held = {}, 0


def learn_profiles(labelled: DataFrame) -> dict[str, list[int]]:
    """Language: its ``PROFILE_SIZE`` most frequent n-grams, over all rows of ``labelled`` (lang, text).

    The driver receives only the profiles: a few hundred numbers per language.
    """
    known = labelled.filter("lang is not null and text is not null").select("lang", "text")
    counts = known.mapInArrow(_counted, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= PROFILE_SIZE)
    profiles: dict[str, list[int]] = {}
    for row in top.orderBy("lang", "rank").collect():
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


def identify(docs: DataFrame, profiles: dict[str, list[int]], keep_text: bool = True) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``; it needs a ``text`` and keeps its other columns.

    Without ``keep_text`` the text is left out, so that each one goes to Python once and doesn't come back.

    ``score`` is 1 for a text that ranks its n-grams as the profile does and 0
    for one that shares none.  A null text, one without letters, and any text
    when nothing was learned, are ``und`` with score 0.
    """
    names = sorted(profiles)
    grams = np.unique(np.array([g for p in profiles.values() for g in p], dtype=np.int64))
    ranks = np.full((len(grams), len(names)), -1, dtype=np.int64)
    for k, name in enumerate(names):
        ranks[np.searchsorted(grams, profiles[name]), k] = np.arange(len(profiles[name]))

    source = unused_name(docs, "text")

    def nearest(text: str | None) -> tuple[str, float]:
        own = _ranked(ngrams(text)) if text and names else ()
        if not len(own):
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
        theirs = np.where((grams[at] == own)[:, None], ranks[at], -1)
        places = np.where(theirs < 0, PROFILE_SIZE, np.abs(theirs - np.arange(len(own))[:, None])).sum(axis=0)
        best = int(places.argmin())
        return names[best], 1.0 - float(places[best]) / (PROFILE_SIZE * len(own))

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [nearest(t.as_py()) for t in batch.column(batch.schema.get_field_index(source))]
            kept = [batch.column(i) for i, n in enumerate(batch.schema.names) if n != source]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                [*[n for n in batch.schema.names if n != source], "lang_pred", "score"],
            )

    others = docs.drop("lang_pred", "score")
    sent = others.withColumn(source, F.col("text")) if keep_text else others.withColumnRenamed("text", source)
    schema = sent.drop(source).schema.add("lang_pred", "string").add("score", "double")
    return sent.mapInArrow(predicted, schema)


def in_held_out_fold(key: str = "doc_id"):
    """Whether a document is kept out of learning."""
    return bucket_of(F.col(key), FOLDS) == HELD_OUT_FOLD


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    profiles = learn_profiles(docs.filter(~in_held_out_fold()))
    keyed = docs.select("doc_id", in_held_out_fold().alias("held_out"), "text")
    return identify(keyed, profiles, keep_text=False).select("doc_id", "held_out", "lang_pred", "score")
