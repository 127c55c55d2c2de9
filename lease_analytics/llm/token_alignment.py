"""Align the tokens of two tokenizers over the same texts, and see which tokens stand for each other.

A byte-level BPE (first) and a SentencePiece model (second) both read a text
behind one space.  Wherever a token of each ends at the same byte, the texts are
cut into groups; every first token of a group is linked with every second token
of it.

Common ends are found by galloping: the shorter list of ends drives, and each of
its ends is looked up in the longer one by steps that double, then by binary
search within the last step.  The ranks of a common end in both lists tell which
tokens its group holds.

Neither tokenizer joins characters across the start of a word, so both end a
token there.  A task therefore aligns the words that are new to it, all in one
go, and puts texts together from aligned words.

How many documents link two tokens is counted over the whole corpus.  The counts
of the most frequent pairs, ``KNOWN_PAIRS`` at most, go to every task; documents
get the counts of all other pairs by a join, in which no pair is frequent.
"""

from __future__ import annotations

import json
import os
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lease_analytics.llm.common import read_table, saved

#: Most pairs whose counts are sent to every task, 17 bytes each.
KNOWN_PAIRS = 1_000_000
#: A task forgets its aligned words when it knows so many.
_WORDS_KEPT = 200_000
#: Texts are aligned together in blocks of about this many characters.
_BLOCK_SIZE = 2_000_000

#: Characters that are white space to both tokenizers, for use in a pattern's brackets.
_SPACE = r" \t-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A word with the white space before it.  A carriage return doesn't start one, because pieces such as ";\\r" end in it.
_WORD = re.compile(f"[{_SPACE}]*[^{_SPACE}]+(?:\r[{_SPACE}]*[^{_SPACE}]*)*|[{_SPACE}]+")
#: A piece that would join two words, or a word and the space before the text.
_JOINS_WORDS = re.compile(f"[^▁{_SPACE}](?!\r)[▁{_SPACE}]|▁(?!\r)[{_SPACE}]")
_BLANK_END = re.compile(f"[{_SPACE}]\\Z")


def common_ends(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """The places (i, j) with a[i] == b[j] of two ascending lists."""
    few, many = (a, b) if len(a) <= len(b) else (b, a)
    found, low = [], 0
    for i, end in enumerate(few):
        step = 1
        while low + step < len(many) and many[low + step] < end:
            step *= 2
        low = bisect_left(many, end, low + step // 2, min(low + step + 1, len(many)))
        if low == len(many):
            break
        if many[low] == end:
            found.append((i, low))
    return found if few is a else [(i, j) for j, i in found]


#: Where byte-level tokenizers cut a text before they join bytes.
_BYTE_LEVEL_CUTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_level_encoding(contents: bytes) -> tiktoken.Encoding:
    """The byte-level BPE of a tokenizer file in JSON; the strings of special tokens are ordinary text to it."""
    found = json.loads(contents)
    vocabulary, merges = found["model"]["vocab"], found["model"]["merges"]
    special = {token["content"] for token in found["added_tokens"]}
    merged = [vocabulary["".join(pair if isinstance(pair, list) else pair.split(" "))] for pair in merges]
    if found["pre_tokenizer"]["type"] != "ByteLevel" or merged != sorted(merged):
        raise ValueError("The first tokenizer must be a byte-level BPE whose ids rise in the order of its merges")
    # Printable characters stand for their own byte, those from U+0100 on for the other bytes.
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(sorted(set(range(256)) - set(plain)))}
    ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in vocabulary.items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=_BYTE_LEVEL_CUTS, mergeable_ranks=ranks, special_tokens={})


class Aligner:
    """Aligned words and, for each one, its tokens, groups and links.

    ``first`` is a tokenizer file in JSON, ``second`` a SentencePiece model,
    both as bytes.  A word whose tokens don't give its bytes back is ``broken``.
    A link has the first token's id in its upper and the second's in its lower
    32 bits.
    """

    def __init__(self, first: bytes, second: bytes) -> None:
        self.first = byte_level_encoding(first)
        self.second = sentencepiece.SentencePieceProcessor(model_proto=second)
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        if any(map(_JOINS_WORDS.search, pieces)):
            raise ValueError("The second tokenizer must end a piece before every word")
        self.second_bytes = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.names = list(map(str, range(max(self.first.n_vocab, len(pieces)))))
        self.forget()

    def forget(self) -> None:
        """Start anew, without any aligned word."""
        self.words: dict[str, int] = {}
        self.groups: list[str] = []
        self.broken: set[int] = set()
        self.sizes: list[np.ndarray] = [np.zeros((0, 4), dtype=np.int64)]
        self.links: list[np.ndarray] = [np.zeros(0, dtype=np.int64)]

    def rows(self, texts: list[str]) -> list[list[int]]:
        """The numbers of the words of each text; none if it is empty or a word is broken.

        The space before a text belongs to its first word, white space at its end to the last.
        """
        split = [_WORD.findall(" " + text) if text else [] for text in texts]
        ends = set()
        for words in split:
            if words and _BLANK_END.search(words[-1]):
                words[-2:] = ["".join(words[-2:])]
                ends.add(words[-1])
        new = {word for words in split for word in words if word not in self.words}
        self._learn(sorted(new - ends))
        for word in sorted(new & ends):
            self._learn([word])
        found = [[self.words[word] for word in words] for words in split]
        return [[] if self.broken and not self.broken.isdisjoint(rows) else rows for rows in found]

    def _learn(self, words: list[str]) -> None:
        """Align words as one text, behind a word that is left out again."""
        if not words:
            return
        text = " x" + "".join(words)
        a = self.first.encode_ordinary(text)
        b = self.second.encode(text[1:])
        bytes_a, bytes_b = self.first.decode_tokens_bytes(a), [self.second_bytes[i] for i in b]
        ends_a, ends_b = (list(accumulate(map(len, tokens))) for tokens in (bytes_a, bytes_b))
        common = np.array(common_ends(ends_a, ends_b)) + 1
        bounds = np.cumsum([2, *(len(word.encode()) for word in words)])
        until = np.array(ends_a)[common[:, 0] - 1]
        at = np.searchsorted(until, bounds)
        whole = b"".join(bytes_a) == text.encode() == b"".join(bytes_b) and np.array_equal(until[at], bounds)
        if not whole and len(words) > 1:
            self._learn(words[: len(words) // 2])
            self._learn(words[len(words) // 2 :])
            return
        number = len(self.groups)
        self.words.update(zip(words, range(number, number + len(words))))
        if not whole:
            self.broken.add(number)
            self.groups.append("")
            self.sizes.append(np.zeros((1, 4), dtype=np.int64))
            return
        first, second = np.array(a), np.array(b)
        starts, sizes = common[:-1], np.diff(common, axis=0)
        names_a, names_b = ([self.names[i] for i in ids] for ids in (a, b))
        cuts = common.tolist()
        groups = [",".join(names_a[i:k]) + "|" + ",".join(names_b[j:m]) for (i, j), (k, m) in zip(cuts, cuts[1:])]
        self.groups += [";".join(groups[i:j]) for i, j in pairwise(at.tolist())]
        # Every first token with all second tokens of its group.
        partners = np.repeat(sizes[:, 1], sizes[:, 0])
        ends = np.cumsum(partners)
        place = np.arange(partners.sum()) + np.repeat(np.repeat(starts[:, 1], sizes[:, 0]) - ends + partners, partners)
        self.links.append(np.repeat(first[common[0, 0] :], partners) << 32 | second[place])
        totals = np.column_stack((common, np.arange(len(common)), np.append(0, np.cumsum(sizes[:, 0] * sizes[:, 1]))))
        self.sizes.append(np.diff(totals[at], axis=0))

    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Per word its numbers of first tokens, second tokens, groups and links; and all words' links in a row."""
        self.sizes, self.links = [np.concatenate(self.sizes)], [np.concatenate(self.links)]
        return self.sizes[0], self.links[0]


def _gather(sizes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The places of the entries of ``rows`` in a table whose rows have ``sizes`` entries."""
    lengths = sizes[rows]
    until = np.cumsum(lengths)
    return np.repeat(np.cumsum(sizes)[rows] - until, lengths) + np.arange(lengths.sum())


def _aligned(aligner: Aligner, keys: pa.Array, texts: list[str]) -> pa.RecordBatch:
    found = aligner.rows(texts)
    sizes, links = aligner.tables()
    words = np.fromiter(chain.from_iterable(found), dtype=np.int64, count=sum(map(len, found)))
    ends = np.cumsum([0, *map(len, found)])
    totals = np.vstack((np.zeros((1, 4), dtype=np.int64), np.cumsum(sizes[words], axis=0)))[ends]
    pairs, number = np.unique(links, return_inverse=True)
    of_text = np.repeat(np.arange(len(texts)), np.diff(totals[:, 3]))
    found_pairs, times = np.unique(of_text * len(pairs) + number[_gather(sizes[:, 3], words)], return_counts=True)
    offsets = np.searchsorted(found_pairs, np.arange(len(texts) + 1) * len(pairs)).astype(np.int32)
    values = [pa.array(pairs[found_pairs % max(len(pairs), 1)]), pa.array(times.astype(np.int32))]
    columns = [keys, *(pa.array(column) for column in np.diff(totals, axis=0).T)]
    columns.append(pa.array([";".join([aligner.groups[r] for r in rows]) for rows in found], pa.string()))
    columns += [pa.ListArray.from_arrays(pa.array(offsets), part) for part in values]
    return pa.RecordBatch.from_arrays(columns, ["key", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"])


def align(docs: DataFrame, first_file: str, second_file: str, key: str = "doc_id") -> DataFrame:
    """Per row of ``docs``, which has a ``key`` and a ``text``: its tokens, groups and links.

    ``n_a`` and ``n_b`` count the tokens, ``n_groups`` the groups and ``n_links``
    the links.  ``groups`` lists the groups' token ids, as in ``5,6|7;8|9``.
    ``pairs`` has the distinct pairs of linked tokens, the first token's id in
    the upper and the second's in the lower 32 bits, and ``times`` their links.

    A null or empty text has no tokens.  Neither has one that either tokenizer
    can't give back byte by byte.  Other columns of ``docs`` are not read.
    """
    contents = []
    for path in (first_file, second_file):
        with open(path, "rb") as file:
            contents.append(file.read())
    files = docs.sparkSession.sparkContext.broadcast(contents)

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*files.value)
        for batch in batches:
            first, texts, held = 0, [], 0
            for text in batch.column(1):
                texts.append(text.as_py() or "")
                held += len(texts[-1])
                if held > _BLOCK_SIZE:
                    yield _aligned(aligner, batch.column(0).slice(first, len(texts)), texts)
                    first, texts, held = first + len(texts), [], 0
            if texts:
                yield _aligned(aligner, batch.column(0).slice(first), texts)
            if len(aligner.words) > _WORDS_KEPT:
                aligner.forget()

    schema = T.StructType.fromDDL("n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<int>")
    schema = T.StructType([T.StructField("key", docs.schema[key].dataType), *schema.fields])
    return docs.select(F.col(key).alias("key"), F.col("text").cast("string").alias("text")).mapInArrow(aligned, schema).withColumnRenamed("key", key)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(pair, n, best): how many rows of ``aligned`` hold a pair, and whether no other pair of its first token has more."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n"))
    # A first token has no more partners than the second vocabulary has pieces.
    of_first = Window.partitionBy(F.shiftright("pair", 32))
    return counts.select("pair", "n", (F.col("n") == F.max("n").over(of_first)).alias("best"))


def _split(counts: DataFrame, most: int) -> tuple[DataFrame, DataFrame]:
    """``counts`` as its most frequent pairs, ``most`` or fewer, and the others."""
    level = F.floor(F.log2("n") * 8)
    above, least = 0, 0
    for row in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):
        above += row["count"]
        if above > most:
            least = row["level"] + 1
            break
    return counts.filter(level >= least), counts.filter(level < least)


def _add_known_counts(aligned: DataFrame, known: DataFrame) -> DataFrame:
    """``aligned`` with the counts of ``known`` pairs summed up, and with only the other pairs left."""
    table = known.select("pair", "n", "best").toArrow()
    order = np.argsort(table["pair"].to_numpy())
    sent = aligned.sparkSession.sparkContext.broadcast([table[c].to_numpy()[order].astype(np.int64) for c in ("pair", "n", "best")])

    names = aligned.columns

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, best = (np.append(column, 0) for column in sent.value)
        for batch in batches:
            lists, times = batch.column("pairs"), batch.column("times").flatten().to_numpy()
            codes = lists.flatten().to_numpy()
            ends = np.append(0, np.cumsum(lists.value_lengths().to_numpy()))
            place = np.searchsorted(pairs[:-1], codes)
            found = (place < len(pairs) - 1) & (pairs[place] == codes)
            sums = [np.diff(np.append(0, np.cumsum(np.where(found, values[place] * times, 0)))[ends]) for values in (best, counts)]
            left = pa.array(np.append(0, np.cumsum(~found))[ends].astype(np.int32))
            rest = [pa.ListArray.from_arrays(left, pa.array(values[~found])) for values in (codes, times)]
            kept = [batch.column(name) for name in names[:-2]]
            yield pa.RecordBatch.from_arrays([*kept, *rest, *map(pa.array, sums)], [*names, "n_best", "count_sum"])

    return aligned.mapInArrow(summed, T.StructType([*aligned.schema.fields, T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType())]))


def agreement(docs: DataFrame, first_file: str, second_file: str, key: str = "doc_id", most_known: int = KNOWN_PAIRS) -> DataFrame:
    """The sizes that ``align`` gives, a digest of ``groups``, and how usual a row's links are.

    A pair's count is the number of rows of ``docs`` that hold it.  ``count_sum``
    adds the counts up over a row's links; ``n_best`` counts the links whose pair
    has the highest count of its first token, ties included.  Repeated rows and
    null keys each keep their row.
    """
    found = align(docs, first_file, second_file, key).withColumn("_row", F.monotonically_increasing_id())
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    sizes = ["n_a", "n_b", "n_groups", "n_links"]
    found = saved(found.select("_row", F.col(key).alias("_key"), *sizes, digest.alias("groups_sha256"), "pairs", "times"), "aligned")
    known, others = _split(saved(pair_counts(found), "token-pairs"), most_known)
    found = _add_known_counts(found, known)
    rare = found.select("_row", F.explode(F.arrays_zip("pairs", "times")).alias("p")).select("_row", "p.pairs", "p.times")
    rare = rare.join(others, rare["pairs"] == others["pair"])
    more = rare.groupBy("_row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"), F.sum(F.col("n") * F.col("times")).alias("more_sum")
    )
    best = F.col("n_best") + F.coalesce("more_best", F.lit(0))
    total = F.col("count_sum") + F.coalesce("more_sum", F.lit(0))
    return found.join(more, "_row", "left").select(
        F.col("_key").alias(key), *sizes, best.alias("n_best"), total.alias("count_sum"), "groups_sha256"
    )


def document_alignment(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies align in every document of ``documents``."""
    at = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, folder, "documents")
    return agreement(docs, os.path.join(at, "byte_bpe_50k.json"), os.path.join(at, "piece_bpe_32k.model"))
