from lease_analytics.llm import quality_classifier


def test_learned_votes_separate_unseen_texts(spark, documents, vocabulary, rng):
    """Invented prose against invented lists of numbers and marks."""
    good = lambda: " ".join(rng.choices(vocabulary, k=rng.randint(20, 200))) + "."
    poor = lambda: " ".join(rng.choice(["$9.99", "###", "BUY", "1234", "||", ">>"]) for _ in range(rng.randint(20, 200)))
    texts = [good() if k % 2 else poor() for k in range(400)]
    docs = documents(texts)
    labels = spark.createDataFrame([(k, k % 2) for k in range(200)] + [(200, None), (9999, 1)], "doc_id long, label int")
    model = quality_classifier.learn(docs, labels)
    rows = docs.filter("doc_id >= 200").union(documents([None, "", "word", good() * 500], first=1000))
    found = {r["doc_id"]: r["score"] for r in quality_classifier.score_texts(rows, model).collect()}
    assert all((found[k] >= 0.5) == bool(k % 2) for k in range(200, 400))
    assert all(0 <= s <= 1 for s in found.values()) and found[1000] == found[1001] == 0.5


def test_without_labels_every_text_scores_the_same(spark, documents):
    model = quality_classifier.learn(documents(["a b"]), spark.createDataFrame([], "doc_id long, label int"))
    assert [r["score"] for r in quality_classifier.score_texts(documents(["a b", None]), model).collect()] == [0.5, 0.5]
