"""Find licence notices with a trained paragraph classifier.

A logistic regression over hashed words and word pairs gives each paragraph
a licence family or ``unknown``.  It is trained on usual wordings that are
shortened and surrounded by words of the corpus.  Its confidence is then
calibrated on examples that it has not seen, and a prediction only counts if
the paragraph also holds most words of one of the family's wordings.  That
comparison also tells related licences apart, by the words in which they
differ, and drops notices that deny a licence.  SPDX tags are read as written.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lease_analytics.llm.common import read_table
from lease_analytics.llm.hashing import mixed, placed_words
from lease_analytics.llm.license_notices import DENIALS, GRANTS, IDENTIFIERS, MARKS, NOTICES, OTHER, RELATED

UNKNOWN = "unknown"
#: The training examples are surrounded by words of so many documents, and of so many characters of each, at most.
BACKGROUND_DOCUMENTS, BACKGROUND_CHARACTERS = 200, 4000
EXAMPLES_PER_FAMILY = 300
#: A line of at most so many words is read as a whole.
LINE_WORDS = 64
#: Paragraphs are read in pieces of this length.  They overlap by more words than any wording has, so each lies within one.
PIECE_WORDS, PIECE_STEP = 40, 16
MIN_SIMILARITY = 0.7
#: A denial may stand so many words before the notice.
DENIAL_REACH = 3
_TAG = re.compile(r"SPDX-License-Identifier:[ \t]*([\w.+()-]+(?:[ \t]+(?:AND|OR|WITH)[ \t]+[\w.+()-]+)*)")
_FEATURES = 1 << 15
_EDGES = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _cut(first: np.ndarray, total: int) -> np.ndarray:
    """(first word, word after the last) of overlapping pieces of the stretches that begin at ``first``."""
    lengths = np.diff(first, append=total)
    pieces = 1 + np.maximum(0, -((PIECE_WORDS - lengths) // PIECE_STEP))
    within = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    begin = np.repeat(first, pieces) + PIECE_STEP * within
    return np.stack((begin, np.minimum(begin + PIECE_WORDS, np.repeat(first + lengths, pieces))))


def _placed(text: str) -> tuple[bytes, np.ndarray, np.ndarray]:
    """A text's bytes, the hashes of its words, and the byte where each starts."""
    raw = text.encode("utf-8", "replace")
    return raw, *placed_words(raw, _EDGES)


def _pieces(raw: bytes, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first word of every piece to judge, the word after its last, and whether the piece is a whole line.

    A notice may fill a line of its own or be wrapped over several, so both
    lines and paragraphs are read.  A line without words ends a paragraph.
    """
    breaks = np.flatnonzero(np.frombuffer(raw, dtype=np.uint8) == 10)
    step = np.diff(np.searchsorted(breaks, starts), prepend=-2)
    lines = np.flatnonzero(step > 0)
    ends = np.append(lines[1:], len(starts))
    whole = ends - lines <= LINE_WORDS
    cut = _cut(np.flatnonzero(step > 1), len(starts))
    first, end = np.concatenate((np.stack((lines, ends))[:, whole], cut), axis=1)
    return first, end, np.arange(len(first)) < whole.sum()


def _sums(weights: np.ndarray, words: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """For each piece the sum of its words' and word pairs' weights over the root of its length."""
    pairs = mixed(words[:-1] * np.uint64(3) + words[1:])
    rows = weights[(words % np.uint64(_FEATURES)).astype(np.int64)]
    joined = weights[(pairs % np.uint64(_FEATURES)).astype(np.int64)]
    rows[:-1] += joined
    # Pieces overlap, so words are summed between all edges first.
    edges = np.unique(np.concatenate((first, end)))
    sums = np.zeros((len(edges), weights.shape[1]))
    np.cumsum(np.add.reduceat(rows, edges[:-1]), axis=0, out=sums[1:], dtype=np.float64)
    found = sums[np.searchsorted(edges, end)] - sums[np.searchsorted(edges, first)]
    inner = end < len(words)
    found[inner] -= joined[end[inner] - 1]  # the pair across the piece's end
    return found / np.sqrt(end - first)[:, None]


def _stretch(piece: np.ndarray, wording: np.ndarray) -> tuple[int, int]:
    """Where in a piece a wording stands: the run of as many words that holds most of its words."""
    same = np.unique(wording)[:, None] == piece
    held = [same[:, i : i + len(wording)].any(axis=1).sum() for i in range(max(1, len(piece) - len(wording) + 1))]
    begin = int(np.argmax(held))
    shared = np.flatnonzero(same[:, begin : begin + len(wording)].any(axis=0))
    return begin + int(shared[0]), begin + int(shared[-1]) + 1


def _word(word: str) -> int:
    return int(_placed(word)[1][0])


def _marks(words: np.ndarray) -> frozenset[str]:
    """What the words say that tells related licences apart."""
    return frozenset(_MARKS[w] for w in words.tolist() if w in _MARKS)


def _denied(words: np.ndarray) -> bool:
    """Whether the words deny a grant, as in "is not licensed under"."""
    grants = np.flatnonzero(np.isin(words, _GRANTS))
    return any(np.isin(words[max(0, k - DENIAL_REACH) : k], _DENIALS).any() for k in grants)


def _compared(piece: np.ndarray, licenses: list[str]) -> tuple[float, str, int]:
    """The wording that shares most of its words with a piece: that share, its licence and its number."""
    alike, _, name, k = max((np.isin(np.unique(t), piece).mean(), len(t), n, i) for n in licenses for i, t in enumerate(TEMPLATES[n]))
    return float(alike), name, k


def _confirmed(words: np.ndarray, first: int, end: int, family: str) -> tuple[float, str, int, int] | None:
    """(similarity, licence, first word, word after the last) of the notice in a piece, if it states one of a family."""
    related = next((group for group in RELATED if family in group), [family])
    piece = words[first:end]
    alike, name, wording = _compared(piece, related)
    if alike < MIN_SIMILARITY:
        return None
    a, b = _stretch(piece, TEMPLATES[name][wording])
    if _denied(words[max(0, first + a - DENIAL_REACH) : first + b]):
        return None
    if len(related) > 1:
        stated = _marks(piece[a:b])
        meant = [n for n in related if _marks(np.concatenate(TEMPLATES[n])) == stated]
        if not meant:
            return None
        alike, name, wording = _compared(piece, meant)
        if alike < MIN_SIMILARITY:
            return None
        a, b = _stretch(piece, TEMPLATES[name][wording])
    return alike, name, first + a, first + b


def _tags(text: str) -> list[dict]:
    """The licences named by SPDX tags; those of no known family are left out."""
    out = []
    for tag in _TAG.finditer(text):
        for name in re.finditer(r"[\w.+-]+", tag[1]):
            family = next((f for start, f in IDENTIFIERS.items() if name[0].startswith(start)), None)
            if family:
                begin = tag.start() if name.start() == 0 else tag.start(1) + name.start()
                out.append({"family": family, "start": begin, "end": tag.start(1) + name.end(), "probability": 1.0, "similarity": 1.0})
    return out


@dataclass
class LicenseModel:
    """Weights of every feature and family, a temperature and a threshold for the family's probability."""

    families: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.5

    def probabilities(self, words: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        scores = (_sums(self.weights, words, first, end) + self.bias) / self.temperature
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def notices(self, text: str | None) -> list[dict]:
        """The confirmed licence notices of a text, with the characters that they span."""
        if not text:
            return []
        raw, words, starts = _placed(text)
        if not len(words):
            return []
        first, end, whole = _pieces(raw, starts)
        chances = self.probabilities(words, first, end)
        best, chance = chances.argmax(axis=1), chances.max(axis=1)
        found = []
        for k in np.flatnonzero((best > 0) & (chance >= self.threshold)):
            notice = _confirmed(words, int(first[k]), int(end[k]), self.families[best[k]])
            if notice:
                alike, family, a, b = notice
                if whole[k]:
                    a, b = int(first[k]), int(end[k])
                found.append((float(chance[k]), alike, family, a, b))
        tags = _tags(text)
        out = list(tags)
        for chance, alike, family, a, b in _merged(found):
            until = starts[b] if b < len(words) else len(raw)
            span = raw[starts[a] : until].decode("utf-8", "replace").rstrip()
            begin = len(raw[: starts[a]].decode("utf-8", "replace"))
            if not any(t["start"] < begin + len(span) and begin < t["end"] and t["family"] == family for t in tags):
                out.append({"family": family, "start": begin, "end": begin + len(span), "probability": chance, "similarity": alike})
        return sorted(out, key=lambda n: (n["start"], n["end"]))


def _merged(found: list[tuple]) -> list[tuple]:
    """(probability, similarity, family, first word, word after the last) of notices found in several pieces, each once.

    Overlapping finds of one family are one notice.  Where families differ
    about mostly the same words, the most probable one holds.
    """
    kept: list[tuple] = []
    for chance, alike, family, a, b in sorted(found, key=lambda x: (-x[0], x[3], x[4])):
        shared = [min(b, x[4]) - max(a, x[3]) for x in kept]
        if any(x[2] != family and 2 * n > min(b - a, x[4] - x[3]) for x, n in zip(kept, shared)):
            continue
        same = [x for x, n in zip(kept, shared) if x[2] == family and n > 0]
        kept = [x for x in kept if x not in same]
        same.append((chance, alike, family, a, b))
        kept.append((max(x[0] for x in same), max(x[1] for x in same), family, min(x[3] for x in same), max(x[4] for x in same)))
    return sorted(kept, key=lambda x: x[3:])


TEMPLATES = {family: [_placed(t)[1] for t in texts] for family, texts in NOTICES.items()}
#: The classifier's families: related licences count as the first of them.
FAMILIES = [name for name in NOTICES if not any(name in group[1:] for group in RELATED)]
_MARKS = {_word(word): mark for word, mark in MARKS.items()}
_DENIALS, _GRANTS = (np.array([_word(w) for w in words], dtype=np.uint64) for words in (DENIALS, GRANTS))


def _examples(background: list[str], rng: np.random.Generator) -> tuple[list[str], np.ndarray]:
    """Texts of one paragraph and their family's number, 0 for none."""
    fill = [w for text in background for w in text.split()[:500]] or ["the", "of", "and"]
    around = lambda most: [fill[i] for i in rng.integers(len(fill), size=rng.integers(0, most + 1))]
    texts, labels = [], []
    groups = [next((group for group in RELATED if name in group), [name]) for name in FAMILIES]
    for label, wordings in enumerate([OTHER, *([w for name in group for w in NOTICES[name]] for group in groups)]):
        for k in range(EXAMPLES_PER_FAMILY):
            words = wordings[k % len(wordings)].split()
            kept = [w for w in words if rng.random() > 0.08]
            texts.append(" ".join([*around(12), *kept, *around(12)]))
            labels.append(label)
    for _ in range(4 * EXAMPLES_PER_FAMILY):
        texts.append(" ".join([fill[0], *around(50)]))
        labels.append(0)
    return texts, np.array(labels)


def train(background: list[str], seed: int = 7) -> LicenseModel:
    """Fit the regression on four fifths of the examples and calibrate it on the rest."""
    rng = np.random.default_rng(seed)
    texts, labels = _examples(sorted(background), rng)
    families = [UNKNOWN, *FAMILIES]
    order = rng.permutation(len(texts))
    cut = len(order) * 4 // 5

    def joined(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        parts = [_placed(texts[i])[1][:LINE_WORDS] for i in rows]
        return np.concatenate(parts), np.concatenate(([0], np.cumsum([len(p) for p in parts])[:-1]))

    words, first = joined(order[:cut])
    truth = np.eye(len(families), dtype=np.float32)[labels[order[:cut]]]
    model = LicenseModel(families, np.zeros((_FEATURES, len(families)), dtype=np.float32), np.zeros(len(families), dtype=np.float32))
    lengths = np.diff(first, append=len(words))
    end = first + lengths
    pairs = mixed(words[:-1] * np.uint64(3) + words[1:])
    inner = np.delete(np.arange(len(pairs)), first[1:] - 1)
    of_row = np.repeat(np.arange(len(first)), lengths)
    at = np.concatenate((words, pairs[inner])) % np.uint64(_FEATURES)
    rows = np.concatenate((of_row, of_row[inner]))
    for _ in range(120):
        error = (truth - model.probabilities(words, first, end)) / len(first)
        model.bias += 2.0 * error.sum(axis=0)
        scaled = error / np.sqrt(lengths)[:, None]
        for k in range(len(families)):
            model.weights[:, k] += 40.0 * np.bincount(at.astype(np.int64), scaled[rows, k], minlength=_FEATURES)
        model.weights *= 0.9999

    words, first = joined(order[cut:])
    end = np.append(first[1:], len(words))
    unseen = labels[order[cut:]]
    losses = {}
    for temperature in np.linspace(0.3, 3.0, 28):
        model.temperature = float(temperature)
        losses[model.temperature] = -np.log(model.probabilities(words, first, end)[np.arange(len(unseen)), unseen] + 1e-12).mean()
    model.temperature = min(losses, key=losses.get)
    chances = model.probabilities(words, first, end)
    wrong = chances[:, 1:].max(axis=1)[unseen == 0]
    # Unknown paragraphs pass in one of a hundred cases at most, before the comparison with the wordings.
    model.threshold = float(max(0.5, np.quantile(wrong, 0.99)))
    return model


def scan(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """``docs`` (a ``text`` and other columns) with its licence ``notices`` in place of the text; none for a null text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = [c for c in docs.columns if c not in ("text", "notices")]
    fields = [("family", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float64()), ("similarity", pa.float64())]

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.notices(t.as_py()) for t in batch.column(len(names))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, pa.list_(pa.struct(fields)))], [*names, "notices"])

    notice = "array<struct<family:string,start:int,end:int,probability:double,similarity:double>>"
    schema = docs.select(*names).withColumn("notices", F.lit(None).cast(notice)).schema
    return docs.select(*names, "text").mapInArrow(scanned, schema)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence families stated in every document, and where."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    chosen = docs.filter("text is not null").select(F.xxhash64("doc_id").alias("h"), F.substring("text", 1, BACKGROUND_CHARACTERS).alias("text"))
    # The documents are chosen first, so that tasks send no other texts.
    last = max((r["h"] for r in chosen.select("h").orderBy("h").limit(BACKGROUND_DOCUMENTS).collect()), default=0)
    background = [r["text"] for r in chosen.filter(F.col("h") <= last).orderBy("h", "text").limit(BACKGROUND_DOCUMENTS).collect()]
    found = scan(docs, train(background))
    return found.select("doc_id", F.array_sort(F.array_distinct(F.col("notices.family"))).alias("licenses"), "notices")
