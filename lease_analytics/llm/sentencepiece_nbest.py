"""Encode texts into the pieces of a SentencePiece vocabulary, with the N best segmentations.

A text is a lattice of pieces.  A forward Viterbi pass gives each position
the score of the best way to reach it.  Those scores are an exact estimate
for an A* search that runs backwards from the end, so it meets segmentations
in order of their score and expands nothing else.

No piece has a space after another character, so a text falls into units
(a word with the spaces before it) that can be segmented one by one.  Each
worker keeps the units that it has met; the N best segmentations of the text
then differ from the best one only in its N-1 least certain units.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lease_analytics.llm.common import read_table, unused_name

N_BEST = 3
#: How much worse than the worst piece a character outside the vocabulary is.
UNKNOWN_PENALTY = 10.0
#: Units that a worker remembers before it starts anew.
REMEMBERED = 200_000
#: Units of which it remembers the N best segmentations.
_WAYS_REMEMBERED = 50_000
_TEXTS_TOGETHER = 100
#: Longer units are rare and segmented one by one.
_LONGEST_TOGETHER = 40
_SPACE = "▁"
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _codes(units: list[str]) -> np.ndarray:
    """The code points of units of one length, a row for each character position."""
    points = np.frombuffer("".join(units).encode("utf-32-le", "replace"), dtype=np.uint32)
    return np.ascontiguousarray(points.reshape(len(units), -1).T).astype(np.uint64) + np.uint64(1)


class _Numbered(dict):
    """Numbers units in the order in which they are first looked up."""

    def __missing__(self, unit: str) -> int:
        self[unit] = number = len(self)
        return number

    def all_of(self, units: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, units), dtype=np.int64, count=len(units))


class Vocabulary:
    """The pieces and scores of a model file, and segmentation by them."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.pieces: dict[str, tuple[int, float]] = {}
        self.bytes: dict[int, int] = {}
        self.texts: list[bytes] = []
        for i in range(model.get_piece_size()):
            piece, plain = model.id_to_piece(i), b""
            if model.is_byte(i):
                plain = bytes([int(piece[3:5], 16)])
                self.bytes[plain[0]] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                shown = piece.replace(_SPACE, " ")
                self.pieces[shown] = (i, model.get_score(i))
                plain = shown.encode()
            self.texts.append(plain)
        if len(self.bytes) < 256 or any(" " in p.lstrip(" ") for p in self.pieces):
            raise ValueError("the vocabulary needs a piece for every byte and none with a space inside")
        self.longest = max(map(len, self.pieces))
        # Scores are log probabilities or negative ranks; the model's own marks for unused pieces lie far below.
        self.unknown = min(score for _, score in self.pieces.values() if score > -1e8) - UNKNOWN_PENALTY
        alone = "".join(c for c in "\t\n\r" if not any(c in p for p in self.pieces))
        self.unit = re.compile(rf"[{alone}]| *[^ {alone}]+| +" if alone else r" *[^ ]+| +")
        #: By the first bits of a hash, whether a longer piece may begin with it, and whether it may be a piece.
        self.begun = np.zeros(1 << 20, dtype=bool)
        self.table = self._hashed_pieces()
        self.maybe = np.zeros(1 << 20, dtype=bool)
        self.maybe[self.table[0] >> np.uint64(44)] = True
        #: By the first bits of a hash, the first piece that doesn't come before them.
        self.nearest = np.minimum(np.searchsorted(self.table[0] >> np.uint64(44), np.arange(1 << 20, dtype=np.uint64)), len(self.table[0]) - 1)
        #: By code point plus one, whether a character is a piece.
        self.single = np.zeros(0x110001, dtype=bool)
        self.single[[ord(p) + 1 for p in self.pieces if len(p) == 1]] = True
        self.forget()

    def edges(self, unit: str, end: int) -> Iterator[tuple[int, tuple[int, ...], float]]:
        """(start, piece ids, score) of every way to reach ``end`` in one step."""
        for start in range(max(0, end - self.longest), end):
            if found := self.pieces.get(unit[start:end]):
                yield start, found[:1], found[1]
        if unit[end - 1] not in self.pieces:
            yield end - 1, tuple(self.bytes[b] for b in unit[end - 1].encode("utf-8", "replace")), self.unknown

    def forward(self, unit: str) -> tuple[list[float], list, list[float]]:
        """For every position the best score, the step that gives it, and the second-best score."""
        best, step, second = [0.0], [None], [-1e300]
        for end in range(1, len(unit) + 1):
            ways = heapq.nlargest(2, ((best[start] + score, start, ids) for start, ids, score in self.edges(unit, end)))
            best.append(ways[0][0])
            step.append(ways[0][1:])
            second.append(ways[1][0] if len(ways) > 1 else -1e300)
        return best, step, second

    def best(self, unit: str) -> tuple[tuple[int, ...], float, float]:
        """The best segmentation of a unit, its score, and how much worse the next one is."""
        scores, step, second = self.forward(unit)
        at, parts, gap = len(unit), [], 1e300
        while at:
            gap = min(gap, scores[at] - second[at])
            at, ids = step[at]
            parts.append(ids)
        return tuple(i for ids in reversed(parts) for i in ids), scores[-1], gap

    def _hashed_pieces(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of the pieces in order, with their ids and scores."""
        by_length: dict[int, list[str]] = {}
        for piece in self.pieces:
            by_length.setdefault(len(piece), []).append(piece)
        hashes, found = [], []
        for pieces in by_length.values():
            total = np.zeros(len(pieces), dtype=np.uint64)
            for k, row in enumerate(_codes(pieces)):
                self.begun[total >> np.uint64(44)] |= k > 0
                total = (total + row) * _MULTIPLIER
            hashes.append(total)
            found += [self.pieces[p] for p in pieces]
        keys = np.concatenate(hashes)
        order = np.argsort(keys)
        ids, scores = np.array([f[0] for f in found]), np.array([f[1] for f in found])
        return keys[order], ids[order], scores[order]

    def forget(self) -> None:
        """Start anew with no remembered units."""
        self.known = _Numbered()
        self.place = np.zeros(0, dtype=np.int64)
        self.flat, self.ends = np.zeros(0, dtype=np.int32), np.zeros(1, dtype=np.int64)
        self.scores, self.gaps = np.zeros(0), np.zeros(0)
        self.ways: dict[str, list[tuple[float, tuple[int, ...]]]] = {}

    def _remember(self, units: list[str], flat: np.ndarray, lengths: np.ndarray, scores: np.ndarray, gaps: np.ndarray) -> None:
        self.place[self.known.all_of(units)] = np.arange(len(units)) + len(self.scores)
        self.flat = np.concatenate((self.flat, flat.astype(np.int32)))
        self.ends = np.concatenate((self.ends, self.ends[-1] + np.cumsum(lengths)))
        self.scores, self.gaps = np.concatenate((self.scores, scores)), np.concatenate((self.gaps, gaps))

    def numbers(self, texts: list[list[str]]) -> list[np.ndarray]:
        """Where the segmentation of each unit of each text is kept, after learning those not met before."""
        met = len(self.known)
        rows = [self.known.all_of(units) for units in texts]
        self.place = np.concatenate((self.place, np.zeros(len(self.known) - met, dtype=np.int64)))
        self._learn(list(islice(self.known, met, None)))
        return [self.place[r] for r in rows]

    def _learn(self, units: list[str]) -> None:
        """Segment new units: the forward pass over all units of one length at once."""
        by_length: dict[int, list[str]] = {}
        for unit in units:
            by_length.setdefault(len(unit), []).append(unit)
        slow = []
        for length, group in by_length.items():
            if length > _LONGEST_TOGETHER or len(group) < 20:
                slow += group
            else:
                slow += self._learn_together(length, group)
        if slow:
            ids, scores, gaps = zip(*map(self.best, slow))
            lengths = np.array([len(i) for i in ids])
            self._remember(slow, np.fromiter(chain.from_iterable(ids), dtype=np.int32), lengths, np.array(scores), np.array(gaps))

    def _learn_together(self, length: int, group: list[str]) -> list[str]:
        """Remember the units of ``group``, all of one length; returns those with characters outside the vocabulary."""
        keys, ids, scores = self.table
        codes = _codes(group)
        odd = ~self.single[codes].all(axis=0)
        rest = [u for u, o in zip(group, odd.tolist()) if o]
        if rest:
            group, codes = [u for u, o in zip(group, odd.tolist()) if not o], np.ascontiguousarray(codes[:, ~odd])
        n = len(group)
        if not n:
            return rest
        best = np.full((length + 1, n), -1e300)
        second, came, by = best.copy(), np.zeros((length + 1, n), dtype=np.int32), np.zeros((length + 1, n), dtype=np.int32)
        best[0] = 0.0
        every = np.arange(n)
        for start in range(length):
            open_ones, total = every, np.zeros(n, dtype=np.uint64)
            for end in range(start + 1, length + 1):
                total = (total + (codes[end - 1] if len(open_ones) == n else codes[end - 1, open_ones])) * _MULTIPLIER
                top = total >> np.uint64(44)
                near = np.flatnonzero(self.maybe[top])
                looked = total[near]
                at = self.nearest[top[near]]
                # Few pieces share their first bits, so hardly any look further.
                behind = np.flatnonzero(keys[at] < looked)
                while len(behind := behind[at[behind] < len(keys) - 1]):
                    at[behind] += 1
                    behind = behind[keys[at[behind]] < looked[behind]]
                hit = keys[at] == looked
                rows, at = open_ones[near[hit]], at[hit]
                score, before = best[start, rows] + scores[at], best[end, rows]
                better = score > before
                second[end, rows] = np.where(better, before, np.maximum(second[end, rows], score))
                rows, at = rows[better], at[better]
                best[end, rows], came[end, rows], by[end, rows] = score[better], start, ids[at]
                longer = np.flatnonzero(self.begun[top])
                open_ones, total = open_ones[longer], total[longer]
                if not len(open_ones):
                    break
        # Walk back along the best steps of all units together.
        place, gap, steps = np.full(n, length), np.full(n, 1e300), []
        while place.any():
            gap = np.where(place > 0, np.minimum(gap, best[place, every] - second[place, every]), gap)
            steps.append(np.where(place > 0, by[place, every], -1))
            place = came[place, every]
        path = np.array(steps[::-1]).T
        self._remember(group, path[path >= 0], (path >= 0).sum(axis=1), best[length], gap)
        return rest

    def n_best(self, unit: str, n: int) -> list[tuple[float, tuple[int, ...]]]:
        """The ``n`` best segmentations of a unit by A* search from its end, best first.

        The agenda holds links back to the pieces behind, not copies of them.
        """
        scores, _, _ = self.forward(unit)
        agenda, out, pushed = [(-scores[-1], 0, len(unit), 0.0, None)], [], count(1)
        while agenda and len(out) < n:
            total, _, at, behind, way = heapq.heappop(agenda)
            if not at:
                ids: list[int] = []
                while way:
                    piece, way = way
                    ids += piece
                out.append((-total, tuple(ids)))
                continue
            for start, piece, score in self.edges(unit, at):
                heapq.heappush(agenda, (-(scores[start] + score + behind), next(pushed), start, score + behind, (piece, way)))
        return out

    def encode_all(self, texts: list[str], n: int = 1) -> list[tuple[np.ndarray, float, list]]:
        """For each text the best segmentation, its score, and the next ``n`` - 1.

        Each of those is its score and the units that it segments otherwise,
        as (place of the unit in the text, piece ids).
        """
        if len(self.known) > REMEMBERED:
            self.forget()
        split = [self.unit.findall(" " + text) if text else [] for text in texts]
        return [self._combined(units, rows, n) for units, rows in zip(split, self.numbers(split))]

    def _combined(self, units: list[str], rows: np.ndarray, n: int) -> tuple[np.ndarray, float, list]:
        """The ``n`` best segmentations of a text from those of its units."""
        if not units:
            return np.zeros(0, dtype=np.int32), 0.0, []
        lengths = self.ends[rows + 1] - self.ends[rows]
        until = np.cumsum(lengths)
        ids = self.flat[np.repeat(self.ends[rows + 1] - until, lengths) + np.arange(until[-1])]
        total, gaps = float(self.scores[rows].sum()), self.gaps[rows]
        ways = [(0.0, [])]
        few = min(n - 1, len(units))
        for k in np.argpartition(gaps, few - 1)[:few].tolist() if few else []:
            best = tuple(ids[until[k] - lengths[k] : until[k]].tolist())
            options = [(score - self.scores[rows[k]], way) for score, way in self._ways_of(units[k], n) if way != best]
            longer = ways + [(lost + less, [*changed, (k, way)]) for lost, changed in ways for less, way in options]
            ways = heapq.nlargest(n, longer, key=lambda w: w[0])
        others = [(total + float(lost), sorted(changed)) for lost, changed in ways if changed]
        return ids, total, others[: n - 1]

    def _ways_of(self, unit: str, n: int) -> list[tuple[float, tuple[int, ...]]]:
        """``n_best`` of a unit, remembered if it is short."""
        if len(unit) > _LONGEST_TOGETHER:
            return self.n_best(unit, n)
        if len(self.ways) >= _WAYS_REMEMBERED:
            self.ways.clear()
        if len(self.ways.get(unit, ())) < n:
            self.ways[unit] = self.n_best(unit, n)
        return self.ways[unit][:n]

    def decode(self, ids: np.ndarray) -> str:
        """The text of a sequence of pieces."""
        return b"".join(map(self.texts.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


def default_model() -> str:
    """The vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


_ENCODED = "pieces array<int>, score double, others array<struct<score:double,changes:array<struct<unit:int,pieces:array<int>>>>>, exact boolean"


def encode_texts(docs: DataFrame, model_file: str, n_best: int = N_BEST) -> DataFrame:
    """``docs`` with its ``text`` replaced by pieces.

    ``pieces`` is the best segmentation, ``score`` its score, ``others`` the
    next best as changes to it, and ``exact`` tells that decoding gives the
    text back.  A null text gives nulls, an empty one no pieces.  Columns of
    ``docs`` with one of these names are replaced.
    """
    spark = docs.sparkSession
    vocabulary = spark.sparkContext.broadcast(Vocabulary(model_file))
    names = [c.split(" ")[0] for c in _ENCODED.split(", ")]
    kept = docs.drop(*names)
    source = unused_name(docs, "text")
    schema = spark.createDataFrame([], _ENCODED).schema

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = vocabulary.value
        change = pa.struct([("unit", pa.int32()), ("pieces", pa.list_(pa.int32()))])
        other = pa.struct([("score", pa.float64()), ("changes", pa.list_(change))])
        for whole in batches:
            for first in range(0, whole.num_rows, _TEXTS_TOGETHER):
                batch = whole.slice(first, _TEXTS_TOGETHER)
                pieces, scores, others, exact = [], [], [], []
                texts = batch.column(batch.schema.get_field_index(source)).to_pylist()
                for text, (ids, score, ways) in zip(texts, own.encode_all([t or "" for t in texts], n_best)):
                    if text is None:
                        ids = score = ways = None
                    pieces.append(ids)
                    scores.append(score)
                    others.append(ways and [{"score": s, "changes": [{"unit": k, "pieces": p} for k, p in c]} for s, c in ways])
                    exact.append(None if text is None else own.decode(ids) == text)
                columns = [batch.column(i) for i, n in enumerate(batch.schema.names) if n != source]
                columns += [pa.array(pieces, pa.list_(pa.int32())), pa.array(scores, pa.float64()), pa.array(others, pa.list_(other)), pa.array(exact, pa.bool_())]
                yield pa.RecordBatch.from_arrays(columns, [*[n for n in batch.schema.names if n != source], *names])
        # Workers outlive the task and its successors may need their memory.
        own.forget()

    out = kept.drop("text").schema
    for field in schema.fields:
        out = out.add(field)
    return kept.withColumnRenamed("text", source).mapInArrow(encoded, out)


def encoded_documents(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Every document of ``documents`` as pieces, with the next best segmentations."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return encode_texts(docs, model_file or default_model()).withColumn("n_pieces", F.coalesce(F.size("pieces"), F.lit(0)))
