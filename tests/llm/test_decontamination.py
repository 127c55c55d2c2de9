import re

from lease_analytics.llm import decontamination

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def expected(text, items):
    """Every window of every item looked for at every place."""
    words, hit, ids = words_of(text), set(), set()
    for name, item in items:
        own = words_of(item)
        n = min(10, len(own))
        for start in range(len(own) - n + 1 if n else 0):
            for at in range(len(words) - n + 1):
                if words[at : at + n] == own[start : start + n]:
                    hit.update(range(at, at + n))
                    ids.add(name or "")
    return len(words), len(hit), sorted(ids)


def test_equals_a_plain_search(spark, documents, vocabulary, rng):
    few = vocabulary[:4]
    items = [(f"i{k}", " ".join(rng.choices(few if k % 2 else vocabulary, k=rng.randint(8, 30)))) for k in range(12)]
    items += [("short", "Only three words"), ("one", "éclair"), ("none", " .. "), ("null", None), (None, "a nameless item of five"), ("i0", items[0][1])]
    texts = []
    for k in range(60):
        words = rng.choices(few if k % 3 == 0 else vocabulary, k=rng.randint(0, 60))
        part = words_of(rng.choice(items)[1])
        at = rng.randint(0, len(words))
        cut = rng.randint(0, 3)
        texts.append(rng.choice([" ", ", ", "\n"]).join(words[:at] + part[cut:] + words[at:]))
    texts += [None, "", "ÉCLAIR", "an éclair", "ONLY THREE-WORDS", texts[0], " ".join(few * 5000)]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = {r["doc_id"]: r for r in decontamination.find_items(documents(texts), benchmark).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts[:-1]):
        row = found[i]
        assert (row["n_words"], row["n_hit"], row["items"]) == expected(text, items), text
