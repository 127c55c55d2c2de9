"""Quality rules whose thresholds follow the corpus instead of fixed cutoffs.

Every document gets a few counts.  Their shares are summarised in one KLL
quantile sketch per language, source and signal; sketches merge, so a small
source falls back on its language, and a small language on the whole corpus.
A document is dropped when a share lies far outside the usual range of its
group, or when it fails one of two basic rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lease_analytics.llm.common import let, read_table, saved, split_words

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Signal: the least width that counts as usual spread, so that a group whose
#: documents hardly differ doesn't reject one for a single character.
SIGNALS = {"symbol_share": 0.01, "mark_share": 0.03, "upper_share": 0.04, "dup_line_share": 0.15, "repeat_share": 0.15}
FENCE = 3.0
MIN_GROUP_ROWS = 200
SKETCH_SIZE = 400

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _repeated_words(words: Column) -> Column:
    """Number of words inside a three-word window that the text holds twice or more.

    Windows are compared by 64-bit hash.  Sorting (hash, position) puts equal
    windows side by side, so the work stays near-linear in the text's length.
    """
    windows = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)),
    )

    def covered(ordered: Column) -> Column:
        twice = F.filter(
            ordered,
            lambda x, i: (F.get(ordered, i + 1)["h"] == x["h"]) | (F.get(ordered, i - 1)["h"] == x["h"]),
        )
        return F.size(F.array_distinct(F.flatten(F.transform(twice, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))))

    def count(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), let(ordered, covered)).otherwise(0)

    return let(windows, count)


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, lang, source) with its counts and the signals' shares, without the text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    left = lambda pattern: F.length(F.regexp_replace(text, pattern, "")).cast("long")
    counted = docs.select("doc_id", "lang", "source", "text", split_words(F.col("text")).alias("_words")).select(
        "doc_id",
        "lang",
        "source",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        left(r"[^#*$%&|<>]+").alias("n_symbols"),
        let(lines, lambda x: F.struct(F.size(x).alias("all"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup"))).alias("_lines"),
        _repeated_words(F.col("_words")).cast("long").alias("n_repeat_words"),
        left(r"[\p{L}\p{M}\p{N}\s]+").alias("_marks"),
        left(r"\P{Lu}+").alias("_upper"),
    )
    share = lambda a, b: F.when(b > 0, a / b).otherwise(0.0)
    return counted.select(
        "doc_id",
        "lang",
        "source",
        "n_words",
        "word_chars",
        "n_symbols",
        F.col("_lines.dup").cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        share(F.col("n_symbols"), F.col("word_chars")).alias("symbol_share"),
        share(F.col("_marks"), F.col("word_chars")).alias("mark_share"),
        share(F.col("_upper"), F.col("word_chars")).alias("upper_share"),
        share(F.col("_lines.dup"), F.col("_lines.all")).alias("dup_line_share"),
        share(F.col("n_repeat_words"), F.col("n_words")).alias("repeat_share"),
    )


def thresholds(measured: DataFrame) -> DataFrame:
    """Per (lang, source) the largest usual value of every signal.

    The fence is the median plus ``FENCE`` times the spread between the
    quartiles.  It comes from the group's own sketch when that saw at least
    ``MIN_GROUP_ROWS`` documents, else from its language's, else from all.
    """
    sketches = measured.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(s, SKETCH_SIZE).alias(s) for s in SIGNALS]
    )
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(s, SKETCH_SIZE).alias(s) for s in SIGNALS]]

    def fences(df: DataFrame, level: str) -> DataFrame:
        at = lambda s, q: F.kll_sketch_get_quantile_double(F.col(s), F.lit(q))
        limits = [
            (at(s, 0.5) + FENCE * F.greatest(at(s, 0.75) - at(s, 0.25), F.lit(width))).alias(s) for s, width in SIGNALS.items()
        ]
        return df.select(*[c for c in ("lang", "source") if c in df.columns], F.struct("n", *limits).alias(level))

    own = fences(sketches, "own")
    by_lang = fences(sketches.groupBy("lang").agg(*merged), "by_lang").withColumnRenamed("lang", "_lang")
    overall = fences(sketches.groupBy(F.lit(1).alias("_one")).agg(*merged), "overall")
    joined = own.join(by_lang, own["lang"].eqNullSafe(by_lang["_lang"])).withColumn("_one", F.lit(1))
    joined = joined.join(overall.withColumn("_one", F.lit(1)), "_one")
    pick = (
        F.when(F.col("own.n") >= MIN_GROUP_ROWS, F.col("own"))
        .when(F.col("by_lang.n") >= MIN_GROUP_ROWS, F.col("by_lang"))
        .otherwise(F.col("overall"))
    )
    return joined.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), pick.alias("_limit"))


def judge(docs: DataFrame) -> DataFrame:
    """One row per document: its counts, ``base_failed`` and ``kept``.

    Null, empty and short texts fail the basic rules; null languages and
    sources form groups of their own; repeated rows are judged one by one.
    """
    measured = saved(measure(docs), "quality-counts")
    limits = saved(thresholds(measured), "quality-limits")
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    usual = F.lit(True)
    for s in SIGNALS:
        usual = usual & (F.col(s) <= F.col(f"_limit.{s}"))
    matched = measured["lang"].eqNullSafe(limits["_lang"]) & measured["source"].eqNullSafe(limits["_source"])
    return measured.join(limits, matched).select(
        "doc_id", *_COUNTS, base_failed.alias("base_failed"), (~base_failed & usual).alias("kept"), *SIGNALS
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every document of the ``documents`` table."""
    return judge(read_table(spark, folder, "documents"))
