import re
from collections import Counter

from lease_analytics.llm import quality_rules

WORD = r"[^\x20\x09-\x0D]+"


def counts(text):
    """The same counts, written plainly."""
    text = text or ""
    words = re.findall(WORD, text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    twice = {w for w, n in Counter(windows).items() if n > 1}
    inside = {i + k for i, w in enumerate(windows) if w in twice for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(WORD, x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


def test_counts_and_basic_rules(documents, rng):
    pieces = ["a", "bb", "Ünï", "#x", "<b>", "😀", "c d", "\n", "\n", "\t", " ", "\r\n", " "]
    texts = ["".join(rng.choice(pieces) + rng.choice([" ", "", "\n"]) for _ in range(rng.randint(0, 200))) for _ in range(60)]
    texts += [None, "", " ", "one", "a b c a b c", "w " * 30_000, texts[0]]
    found = {r["doc_id"]: r for r in quality_rules.judge(documents(texts)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        row = found[i]
        own = counts(text)
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == own, text
        assert row["base_failed"] == (own[0] < 50 or 100 * own[4] > 50 * own[0])
        assert not (row["kept"] and row["base_failed"])


def test_thresholds_follow_the_group(documents, vocabulary, rng):
    """A source full of code keeps its symbols; the same text stands out among prose."""
    prose = [" ".join(rng.choices(vocabulary, k=80)) for _ in range(250)]
    code = [" ".join(w + rng.choice(["#", "$", "<>", "%"]) for w in rng.choices(vocabulary, k=80)) for _ in range(250)]
    rows = documents(prose + code[:1], source="books").union(documents(code, source="code", first=1000))
    rows = rows.union(documents([prose[0]], lang=None, source=None, first=5000))
    kept = {r["doc_id"]: r["kept"] for r in quality_rules.judge(rows).collect()}
    assert not kept.pop(250)
    assert all(kept.values())
