import random

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Builds documents from texts; ids count from 0, language and source may be given."""

    def build(texts, lang="en", source="web", first=0):
        rows = [(first + i, t, lang, source, None if t is None else len(t)) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")

    return build


@pytest.fixture()
def rng():
    return random.Random(5)


@pytest.fixture(scope="session")
def vocabulary():
    """Invented words, enough of them that two random texts share no passage."""
    maker = random.Random(1)
    return ["".join(maker.choice("abcdefghilmnoprstuv") for _ in range(maker.randint(2, 9))) for _ in range(3000)]
