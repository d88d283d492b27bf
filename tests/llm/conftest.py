import random

import pytest

WORDS = "the of and harbour crane shift quay rope ship cargo night early lost found été niño größe".split()


def _text(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", ",", ".\n", "'s"]) for _ in range(words))


@pytest.fixture()
def make_text():
    """Made-up prose: ``make_text(seed, words)``."""
    return lambda seed, words: _text(random.Random(seed), words)


@pytest.fixture()
def odd_docs(spark, make_text):
    """A few invented documents with nulls, empties, repeats, a long text and extra columns whose names clash."""
    texts = [None, "", " ", "\n\t ", "a", "a  b", "a b", "A B", make_text(1, 40), make_text(1, 40), make_text(2, 20_000), "x" * 50_000]
    rows = [(k, t, "one", 1, "x") for k, t in enumerate(texts)]
    rows += [(None, "no id", None, None, None), rows[8], (90, None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, keep_id string, component_id int, m string")
