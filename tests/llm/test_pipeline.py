import corpus_pipeline


def test_stages_remove_what_they_should(spark, scratch, documents, vocabulary, rng):
    prose = lambda n=120: " ".join(rng.choices(vocabulary, k=n))
    clean = [prose() for _ in range(30)]
    item = prose(25)
    texts = [*clean, clean[0], clean[1] + " end", prose() + " " + item + " " + prose(), "too short", None]
    documents(texts).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([("i", item)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = corpus_pipeline.run(spark, scratch).collect()
    assert sorted(r["doc_id"] for r in found) == list(range(30))
    assert all(r["exact"] for r in found)


def test_rows_with_shared_or_missing_ids_and_clashing_columns(spark, documents, vocabulary, rng):
    prose = lambda: " ".join(rng.choices(vocabulary, k=120))
    a, b, c = prose(), prose(), prose()
    rows = [(1, a), (2, a + " end"), (2, b), (None, c), (None, c + " end"), (None, c), (3, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "*", "'en' as lang", "'web' as source", "42.0D as score", "'x' as lang_pred", "'y' as _text", "'z' as h", "map('k', 1) as extra"
    )
    found = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    assert found.columns == docs.columns
    texts = [r["text"] for r in found.collect()]
    assert len(texts) == 5 and texts.count(None) == 2 and {a, b} < set(texts) and {c, c + " end"} & set(texts)

    good = corpus_pipeline.keep_known_languages(spark, docs.filter("text is not null"), "")
    assert good.columns == docs.columns and {r["score"] for r in good.collect()} == {42.0} and good.count() == 6
    assert corpus_pipeline.keep_good_documents(spark, docs, "").columns == docs.columns
    encoded = corpus_pipeline.encode(spark, docs, "").collect()
    assert len(encoded) == 8 and {r["_text"] for r in encoded} == {"y"}


def test_stages_without_rows(spark, scratch, documents):
    documents([]).selectExpr("cast(doc_id as string) as item_id", "text").write.parquet(f"{scratch}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents([]), scratch).collect() == []
