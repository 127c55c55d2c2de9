import random

import numpy as np
import pytest

from lease_analytics.llm import periodic_runs


def every_run(words):
    """All (start, length, period), by trying every period everywhere."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start >= period:
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


@pytest.mark.parametrize("letters", [1, 2, 3, 5])
def test_finds_every_run(letters):
    rng = random.Random(letters)
    for _ in range(300):
        part = [rng.randrange(letters) for _ in range(rng.randint(1, 9))]
        words = (part * 8)[: rng.randint(0, 50)] + [rng.randrange(letters) for _ in range(rng.randint(0, 30))]
        words += words[::-1] if rng.random() < 0.3 else []
        assert list(zip(*map(np.ndarray.tolist, periodic_runs.find_runs(np.array(words, dtype=np.int64))))) == every_run(words)


def test_rows_keep_one_period_of_each_run(spark):
    """Odd rows: no text, no words, one word over and over, equal rows, null keys and a clashing column."""
    line = "a b c d e f"
    texts = [None, "", " \n", "x " * 100_000, f"start {line} {line}\t{line} a b end", "A a " * 5, "A a " * 5]
    rows = spark.createDataFrame([(i or None, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    found = sorted(periodic_runs.search(rows).collect(), key=lambda r: r["doc_id"] or 0)
    assert [r["n_words"] for r in found] == [0, 0, 0, 100_000, 22, 10, 10]
    assert [[tuple(run) for run in r["runs"]] for r in found] == [[], [], [], [(0, 100_000, 1)], [(1, 20, 6)], [], []]
    assert [r["collapsed"] for r in found] == ["", "", "", "x", f"start {line} end", "A a A a A a A a A a", "A a A a A a A a A a"]
    first = periodic_runs.summary(rows.filter("doc_id = 4")).first()
    assert (first["n_runs"], first["start"], first["length"], first["period"], first["exponent_milli"]) == (1, 1, 20, 6, 3333)
    assert periodic_runs.summary(rows.filter("false")).collect() == []
