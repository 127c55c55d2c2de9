"""From raw documents to training tokens in five stages.

Each stage is a function of (spark, docs, folder).  Its result is written to
the session's shared folder and read back as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lease_analytics.llm import decontamination, language_id, ngram_join, quality_rules, sentencepiece_nbest
from lease_analytics.llm.common import read_table, row_name, saved, unused_name, without

#: Least agreement with a language's profile.  Prose reaches 0.4 and more.
MIN_LANGUAGE_SCORE = 0.2


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without documents that fail the quality rules."""
    verdicts = quality_rules.judge(docs.select(row_name(docs).alias("doc_id"), "text", "lang", "source"))
    return without(docs, row_name(docs), saved(verdicts.filter(~F.col("kept")).select(F.col("doc_id").alias("h")), "rejected"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without documents in no language that the labelled documents are written in."""
    profiles = language_id.learn_profiles(docs.filter(~language_id.in_held_out_fold()))
    known = (F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE)
    found = language_id.identify(docs.select(row_name(docs).alias("h"), "text"), profiles, keep_text=False)
    return without(docs, row_name(docs), saved(found.filter(~known).select("h"), "unknown-languages"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of every group of near copies; a null id comes last.

    Groups are of rows, not of ids, so documents that share an id or have none
    stay apart unless their texts are alike.  Rows equal in every column stay once.
    """
    named = docs.select(row_name(docs).alias("row"), "doc_id", "text")
    groups = saved(ngram_join.link_documents(named, "row"), "near-copies").join(named.select("row", "doc_id").distinct(), "row")
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"].alias("first"))
    others = groups.join(first, "component_id").filter("row <> first").select(F.col("row").alias("h"))
    single = without(docs, row_name(docs), saved(others.distinct(), "other-copies"))
    repeated = saved(named.groupBy("row").count().filter("count > 1").select(F.col("row").alias("h")), "repeated-rows")
    if repeated.isEmpty():
        return single
    h = unused_name(docs, "h")
    once = single.withColumn(h, row_name(docs)).join(repeated.select(F.col("h").alias(h)), h, "left_semi").dropDuplicates([h]).drop(h)
    return without(single, row_name(docs), repeated).unionByName(once)


def keep_unseen_by_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without documents that hold a passage of a benchmark item."""
    named = docs.select(row_name(docs).alias("row"), "text")
    found = decontamination.find_items(named, read_table(spark, folder, "benchmark"), key="row")
    return without(docs, row_name(docs), saved(found.filter("n_hit > 0").select(F.col("row").alias("h")), "contaminated"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document as the pieces of its best segmentation, with the next best."""
    return sentencepiece_nbest.encode_texts(docs, sentencepiece_nbest.default_model())


STAGES = [
    ("quality rules", keep_good_documents),
    ("language identification", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("benchmark decontamination", keep_unseen_by_benchmarks),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
