from lease_analytics.llm import ngram_join


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(texts):
    """Every pair compared, links followed from the smallest id on."""
    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if a and sets[j] and 100 * both >= 75 * (len(a) + len(sets[j]) - both):
                low, high = sorted((top(i), top(j)))
                root[high] = low
    return [(len(s), top(i)) for i, s in enumerate(sets)]


def changed(words, vocabulary, rng, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = rng.choice(vocabulary)
    return words


def test_equals_all_pairs(documents, vocabulary, rng):
    passage = rng.choices(vocabulary, k=60)
    texts = [None, "", " \n", "one", "One", "a b c d e", "a b c d e f"]
    for size in (6, 9, 14, 22, 40, 75, 150, 400):
        base = rng.choices(vocabulary, k=size)
        texts += [" ".join(changed(base, vocabulary, rng, rng.randint(0, 1 + size // 25))) for _ in range(9)]
        chain = base
        for _ in range(5):
            chain = changed(chain, vocabulary, rng, max(1, size // 50))
            texts.append(" ".join(chain).upper())
    texts += [" ".join(passage + rng.choices(vocabulary, k=rng.randint(15, 60))) for _ in range(40)]
    rng.shuffle(texts)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.link_documents(documents(texts)).collect()}
    assert [found[i] for i in range(len(texts))] == components(texts)


def test_repeated_rows_and_shared_keys(documents, vocabulary, rng):
    a, b = (" ".join(rng.choices(vocabulary, k=40)) for _ in range(2))
    rows = documents([a, b]).union(documents([a, a], first=0)).union(documents([b], first=7))
    found = sorted(map(tuple, ngram_join.link_documents(rows).select("doc_id", "component_id").collect()))
    assert found == [(0, 0), (0, 0), (1, 0), (1, 1), (7, 1)]
