"""Every text job on tables without rows."""

import pytest

from lease_analytics.llm import (
    decontamination,
    language_id,
    license_scan,
    ngram_join,
    quality_rules,
    sentencepiece_nbest,
    sharding,
    url_rules,
)


@pytest.mark.parametrize(
    "job",
    [
        quality_rules.judge,
        ngram_join.link_documents,
        lambda docs: language_id.identify(docs, language_id.learn_profiles(docs)),
        lambda docs: decontamination.find_items(docs, docs.selectExpr("lang as item_id", "text")),
        lambda docs: sharding.assign_shards(docs.selectExpr("doc_id as row", "doc_id as link")),
        lambda docs: url_rules.judge_pages(docs.selectExpr("doc_id as page_id", "text as url"), docs.selectExpr("text as host", "text as path", "text as verdict")),
        lambda docs: sentencepiece_nbest.encode_texts(docs, sentencepiece_nbest.default_model()),
        lambda docs: license_scan.scan(docs, license_scan.train([])),
    ],
    ids=["rules", "near copies", "language", "benchmark", "shards", "urls", "pieces", "licenses"],
)
def test_no_rows_in_no_rows_out(documents, job):
    assert job(documents([])).collect() == []


def test_an_empty_benchmark_leaves_documents_clean(documents):
    items = documents([]).selectExpr("lang as item_id", "text")
    assert [r["n_hit"] for r in decontamination.find_items(documents(["a b c", None]), items).collect()] == [0, 0]
