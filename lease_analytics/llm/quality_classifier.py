"""Score document quality by the votes of similar labelled documents.

Labelled documents become latent-semantic vectors: weighted counts of
character pairs, and how much of the text repeats itself, reduced by a
truncated singular value decomposition.  Every document is compared with all of them by exact cosine products in blocks,
and its nearest neighbours vote with their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lease_analytics.llm.common import bucket_of, read_table
from lease_analytics.llm.hashing import shingle_hashes, word_hashes

FOLDS, HELD_OUT_FOLD = 5, 0
#: Labelled documents that the vectors are learned from, at most; it bounds what is broadcast.
MAX_LABELLED = 2000
DIMENSIONS = 48
NEIGHBOURS = 15
#: Similarities are raised to this power, so that close neighbours outvote distant ones.
SHARPNESS = 8
THRESHOLD = 0.3
_CLASSES = 64
_PAIRS = _CLASSES**2
_STEPS = 8
_BLOCK = 256


def _byte_classes() -> np.ndarray:
    """A class below ``_CLASSES`` for each byte: letters alone, capitals, digits and non-ASCII bytes together."""
    classes = np.zeros(256, dtype=np.int64)
    classes[97:123] = np.arange(1, 27)
    classes[65:91], classes[48:58], classes[128:] = 27, 28, 29
    marks = [b for b in range(9, 127) if not (classes[b] or 14 <= b < 32)]
    classes[marks] = 30 + np.arange(len(marks)) % (_CLASSES - 30)
    return classes


_CLASS_OF = _byte_classes()


def terms(text: str | None) -> np.ndarray:
    """Damped counts of the adjacent character pairs of a whole text, then its repetition in ``_STEPS`` steps.

    The share of three-word windows that occurred before fills as many steps
    as it is large, so that texts with similar shares have similar steps.
    """
    raw = (text or "").encode("utf-8", "replace")
    classes = _CLASS_OF[np.frombuffer(raw, dtype=np.uint8)]
    pairs = np.log1p(np.bincount(classes[:-1] * _CLASSES + classes[1:], minlength=_PAIRS))
    windows = max(1, len(word_hashes(raw)) - 2)
    repeated = 1 - len(shingle_hashes(raw, 3)) / windows if raw else 0.0
    return np.concatenate((pairs, repeated * _STEPS > np.arange(_STEPS) + 0.5)).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _weighted(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Pairs scaled to length 1, so that a text's length doesn't count, beside the steps of repetition."""
    return np.hstack((_unit(rows[:, :_PAIRS] * weights), rows[:, _PAIRS:] / np.float32(_STEPS**0.5)))


@dataclass
class Neighbours:
    """Labelled latent-semantic vectors: at most ``MAX_LABELLED`` of ``DIMENSIONS`` numbers."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def latent(self, counts: np.ndarray) -> np.ndarray:
        return _unit(_weighted(counts, self.weights) @ self.axes)

    def score(self, texts: list[str | None]) -> np.ndarray:
        """The weighted share of label 1 among each text's neighbours; for a text too short to compare, among all."""
        out = np.full(len(texts), float(self.labels.mean()) if len(self.labels) else 0.5)
        for start in range(0, len(texts) if len(self.labels) else 0, _BLOCK):
            counts = np.array([terms(t) for t in texts[start : start + _BLOCK]])
            cosines = self.latent(counts) @ self.vectors.T
            k = min(NEIGHBOURS, cosines.shape[1])
            nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
            votes = np.maximum(np.take_along_axis(cosines, nearest, axis=1), 0.0) ** SHARPNESS
            total = votes.sum(axis=1)
            some = (total > 0) & counts.any(axis=1)
            out[start : start + len(counts)][some] = (votes * self.labels[nearest]).sum(axis=1)[some] / total[some]
        return np.clip(out, 0.0, 1.0)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [terms(t).tobytes() for t in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.binary())], ["label", "counts"])


def learn(docs: DataFrame, labels: DataFrame) -> Neighbours:
    """Vectors of at most ``MAX_LABELLED`` rows of ``labels`` (doc_id, label), chosen by a hash of their id."""
    chosen = labels.filter("label is not null and doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(MAX_LABELLED)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.col("label").cast("int"), "text")
    rows = texts.mapInArrow(_counted, "label int, counts binary").limit(2 * MAX_LABELLED).collect()
    if not rows:
        nothing = np.zeros((0, DIMENSIONS), dtype=np.float32)
        return Neighbours(np.ones(_PAIRS, np.float32), np.zeros((_PAIRS + _STEPS, DIMENSIONS), np.float32), nothing, np.zeros(0))
    rows.sort(key=lambda r: (r["label"], bytes(r["counts"])))
    counts = np.array([np.frombuffer(r["counts"], dtype=np.float32) for r in rows])
    weights = np.log((1 + len(counts)) / (1 + (counts[:, :_PAIRS] > 0).sum(axis=0))).astype(np.float32) + 1
    weighted = _weighted(counts, weights)
    values, left = np.linalg.eigh(weighted @ weighted.T)
    keep = np.argsort(-values)[:DIMENSIONS]
    keep = keep[values[keep] > 1e-6]
    axes = (weighted.T @ left[:, keep] / np.sqrt(values[keep])).astype(np.float32)
    return Neighbours(weights, axes, _unit(weighted @ axes), np.array([r["label"] for r in rows], dtype=np.float64))


def score_texts(docs: DataFrame, neighbours: Neighbours) -> DataFrame:
    """``docs`` (a ``text`` and other columns) with ``score`` in place of the text.

    Null and empty texts get the share of label 1 among all labelled texts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(neighbours)
    names = [c for c in docs.columns if c not in ("text", "score")]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.score(batch.column(len(names)).to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores, pa.float64())], [*names, "score"])

    return docs.select(*names, "text").mapInArrow(scored, docs.select(*names).schema.add("score", "double"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    held_out = bucket_of(F.col("doc_id"), FOLDS) == HELD_OUT_FOLD
    labels = read_table(spark, folder, "labels").filter(~held_out).select("doc_id", F.col("quality").alias("label"))
    scored = score_texts(docs.select("doc_id", held_out.alias("held_out"), "text"), learn(docs, labels))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
