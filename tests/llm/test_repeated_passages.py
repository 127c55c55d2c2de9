from collections import Counter

import numpy as np
import pytest

from lease_analytics.llm import repeated_passages


def kept_bytes(texts, size=repeated_passages.PASSAGE_BYTES):
    """Every text without the bytes of strings that start twice, by listing all strings."""
    raw = [(t or "").encode() for t in texts]
    counts = Counter(text[i : i + size] for text in raw for i in range(len(text) - size + 1))
    out = []
    for text in raw:
        keep = np.ones(len(text), dtype=bool)
        for i in range(len(text) - size + 1):
            if counts[text[i : i + size]] > 1:
                keep[i : i + size] = False
        out.append(bytes(np.frombuffer(text, dtype=np.uint8)[keep]))
    return out


@pytest.mark.parametrize("crowd", [repeated_passages.CROWD, 2])
def test_equals_a_list_of_all_strings(documents, vocabulary, rng, monkeypatch, crowd):
    monkeypatch.setattr(repeated_passages, "CROWD", crowd)
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    passage, other = prose(60), prose(45)
    texts = [prose(80) for _ in range(10)]
    texts += [f"{prose(20)} {passage[rng.randrange(150) :]} {prose(20)}" for _ in range(8)]
    texts += [f"{prose(5)} {other}{passage}", f"{other} {prose(9)} {other}", texts[0], texts[1][:-1] + "ü", texts[2][:199], texts[3][:200]]
    texts += [None, "", "x" * 199, "y" * 200, "ab" * 3000, "\0" * 300, passage, passage]
    rng.shuffle(texts)
    found = {r["doc_id"]: r for r in repeated_passages.remove_passages(documents(texts)).collect()}
    assert [bytes(found[i]["kept"]) for i in range(len(texts))] == kept_bytes(texts)
    for i, text in enumerate(texts):
        assert found[i]["n_bytes"] - sum(end - start for start, end in found[i]["removed"]) == len(found[i]["kept"])


def test_null_keys_and_no_rows(documents, vocabulary, rng):
    text = " ".join(rng.choices(vocabulary, k=80))
    rows = documents([text, text]).selectExpr("cast(null as long) as doc_id", "text", "1 as spans", "'x' as name")
    assert [(r["doc_id"], bytes(r["kept"])) for r in repeated_passages.remove_passages(rows).collect()] == [(None, b"")] * 2
    assert repeated_passages.remove_passages(documents([])).collect() == []


def test_repeats_have_all_their_occurrences(monkeypatch):
    monkeypatch.setattr(repeated_passages, "PASSAGE_BYTES", 3)
    contexts = [b"xabcd", b"yabcd", b"zabce"]
    suffix, shared, before = repeated_passages.suffix_array(contexts)
    groups = {(size, tuple(sorted(suffix[a : b + 1].tolist()))) for size, a, b in repeated_passages.maximal_repeats(shared, before)}
    assert groups == {(4, (1, 7)), (3, (1, 7, 13))}
