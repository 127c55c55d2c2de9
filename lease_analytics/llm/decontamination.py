"""Find benchmark passages inside training documents with a prefix-filtered join.

An item is cut into windows of ten consecutive words (an item with fewer
words is one window).  A document can only hold a window if it holds the
window's rarest word, so that one word is the prefix that is joined.  Each
meeting of a document word with the same word of an item then fixes how the
two texts would have to line up, and the windows around it are compared word
by word.  Everything runs in built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lease_analytics.llm.common import key_filter, passes, read_table, saved, split_words

WINDOW = 10
#: Runs of ASCII letters, digits and non-ASCII characters are words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _folded(words: Column) -> Column:
    """Words with A-Z in lower case and all other characters as they are."""
    return F.transform(words, lambda w: F.translate(w, _UPPER, _LOWER))


def _hash(word: Column) -> Column:
    """Equal for words that differ at most in case, so it never separates equal folded words."""
    return F.xxhash64(F.lower(word))


def item_words(benchmark: DataFrame) -> DataFrame:
    """One row per word of every item: its place and the item's words around it."""
    words = benchmark.select(
        F.monotonically_increasing_id().alias("_item"), "item_id", _folded(split_words(F.col("text"), SEPARATORS)).alias("words")
    ).filter(F.size("words") > 0)
    return words.select("_item", "item_id", "words", F.posexplode("words").alias("at", "word")).select(
        "_item",
        "item_id",
        "at",
        "word",
        _hash(F.col("word")).alias("h"),
        F.least(F.size("words"), F.lit(WINDOW)).alias("width"),
        F.size("words").alias("n"),
        _around(F.col("words"), F.col("at")).alias("item_context"),
    )


def _around(words: Column, at: Column) -> Column:
    """The words from nine before place ``at`` (from 0) to nine after it."""
    start = F.greatest(at - (WINDOW - 1), F.lit(0))
    return F.slice(words, start + 1, at - start + WINDOW)


def rarest_words(items: DataFrame, docs: DataFrame) -> DataFrame:
    """Of every window, the place of the word that is rarest in ``docs``; one row per place."""
    bits = key_filter(items)
    known = F.filter(split_words(F.col("text"), SEPARATORS), lambda w: passes(_hash(w), bits))
    counts = docs.select(F.explode(F.transform(known, _hash)).alias("h")).groupBy("h").agg(F.count(F.lit(1)).alias("df"))
    counted = items.join(counts, "h", "left")
    windows = counted.withColumn(
        "start", F.explode(F.sequence(F.greatest(F.col("at") - F.col("width") + 1, F.lit(0)), F.least("at", F.col("n") - F.col("width"))))
    )
    rarest = windows.groupBy("_item", "start").agg(F.min_by("at", F.struct(F.coalesce("df", F.lit(0)), "h", "at")).alias("at"))
    return items.join(rarest.select("_item", "at").distinct(), ["_item", "at"])


def _matching_starts() -> Column:
    """Starts, relative to the shared word, of the item's windows that the document holds here.

    ``doc_before`` and ``item_before`` are the numbers of words kept before the
    shared word, so both contexts can be read at the same offset from it.
    """
    def same(s: Column) -> Column:
        theirs = F.slice("item_context", F.col("item_before") + s + 1, F.col("width"))
        ours = F.slice("doc_context", F.col("doc_before") + s + 1, F.col("width"))
        return (F.size(ours) == F.col("width")) & (ours == theirs)

    first = -F.least("doc_before", "item_before", F.col("width") - 1)
    return F.filter(F.sequence(first, F.lit(0)), same)


def find_items(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per document: its words, how many lie inside benchmark windows, and the items they come from.

    A null text has no words.  Repeated rows are searched one by one, items
    with a null or repeated id count by their id's text, and an empty
    benchmark leaves every document clean.
    """
    items = saved(item_words(benchmark), "benchmark-words")
    prefixes = saved(rarest_words(items, docs), "benchmark-prefixes")
    bits = key_filter(prefixes)
    words = F.col("_words")
    places = F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda i: passes(_hash(F.get(words, i)), bits))
    met = F.transform(places, lambda i: F.struct(i.alias("at"), _around(words, i).alias("context")))
    scanned = saved(
        docs.select(F.col(key), split_words(F.col("text"), SEPARATORS).alias("_words")).select(
            F.monotonically_increasing_id().alias("_row"),
            key,
            F.size(words).cast("long").alias("n_words"),
            F.when(F.size(words) > 0, met).alias("_met"),
        ),
        "benchmark-candidates",
    )
    found = scanned.select("_row", F.explode("_met").alias("m")).select(
        "_row",
        F.col("m.at").alias("doc_at"),
        F.least(F.col("m.at"), F.lit(WINDOW - 1)).alias("doc_before"),
        _folded(F.col("m.context")).alias("doc_context"),
    )
    found = found.withColumn("word", F.get("doc_context", F.col("doc_before")))
    sides = prefixes.select("word", "item_id", "width", "item_context", F.least("at", F.lit(WINDOW - 1)).alias("item_before"))
    hits = (
        found.join(sides, "word")
        .select("_row", "item_id", "doc_at", "width", _matching_starts().alias("starts"))
        .filter(F.size("starts") > 0)
    )
    spans = F.flatten(F.transform("starts", lambda s: F.sequence(F.col("doc_at") + s, F.col("doc_at") + s + F.col("width") - 1)))
    per_item = hits.select("_row", F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), F.array_distinct(spans).alias("at"))
    per_doc = per_item.groupBy("_row").agg(
        F.collect_set("item").alias("items"), F.size(F.array_distinct(F.flatten(F.collect_set("at")))).cast("long").alias("n_hit")
    )
    return scanned.select("_row", key, "n_words").join(per_doc, "_row", "left").select(
        key, "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.sort_array(F.coalesce("items", F.array().cast("array<string>"))).alias("items")
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of ``documents`` against every item of ``benchmark``."""
    found = find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
