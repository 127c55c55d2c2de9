import numpy as np
import pytest
from pyspark.sql import functions as F

from lease_analytics.llm import sentencepiece_nbest as nbest


@pytest.fixture(scope="module")
def pieces():
    return nbest.Vocabulary(nbest.default_model())


def every_way(pieces, text):
    """All segmentations of a short text into known pieces, best first."""
    if not text:
        return [(0.0, ())]
    out = []
    for n in range(1, len(text) + 1):
        if found := pieces.pieces.get(text[:n]):
            out += [(found[1] + score, (found[0], *ids)) for score, ids in every_way(pieces, text[n:])]
    return sorted(out, reverse=True)


@pytest.mark.parametrize("unit", [" better", "lease", " naïve", "aaaaaa", " x"])
def test_search_meets_segmentations_in_order(pieces, unit):
    every, found = every_way(pieces, unit), pieces.n_best(unit, 6)
    assert [s for s, _ in found] == pytest.approx([s for s, _ in every[:6]])
    assert len({ids for _, ids in found}) == len(found)
    ids, score, gap = pieces.best(unit)
    assert score == pytest.approx(every[0][0]) and pieces.decode(np.array(ids)) == unit[1:]
    if len(every) > 1:
        assert gap == pytest.approx(every[0][0] - every[1][0])


def test_best_ways_of_a_text_combine_its_units(pieces):
    text = "we let it"
    every = every_way(pieces, " " + text)
    ((_, score, others),) = pieces.encode_all([text], 4)
    assert [score, *[s for s, _ in others]] == pytest.approx([s for s, _ in every[:4]])


def test_texts_come_back(documents, vocabulary, rng):
    texts = ["", " ", "  two  spaces ", "tab\tand\r\nline\n\n", "日本語 and 😀 \u0000", "ｆｕｌｌ", " ".join(rng.choices(vocabulary, k=20_000)), "x" * 3000, None]
    rows = documents(texts).withColumn("score", F.lit("old"))
    found = sorted(nbest.encode_texts(rows, nbest.default_model()).collect(), key=lambda r: r["doc_id"])
    assert [r["exact"] for r in found] == [True] * (len(texts) - 1) + [None]
    assert found[0]["pieces"] == [] and found[-1]["pieces"] is None
