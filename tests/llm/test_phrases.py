import random
import re
from collections import Counter

import numpy as np
import pytest

from quayside.llm.phrases import collocations, count_pairs

SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _plain(rows, least, most):
    """The same phrases by counting every phrase of every text."""
    out = []
    for lang in {lang or "und" for lang, _ in rows}:
        f, n = Counter(), 0
        for other, text in rows:
            if (other or "und") != lang:
                continue
            for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(SMALL)):
                words = re.findall("[^\x20\x09]+", piece)
                n += len(words)
                f.update(tuple(words[k:k + size]) for size in (1, 2, 3, 4) for k in range(len(words) - size + 1))
        kept = {p: c for p, c in f.items() if len(p) > 1 and c >= least}
        inside = {p[i:j] for p, c in kept.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and 100 * c >= 80 * f[p[i:j]]}
        scored = []
        for p, a in kept.items():
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            if p not in inside:
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, r, p.decode(), -a, left, right, n, -s) for r, (s, a, p, left, right) in enumerate(sorted(scored)[:most], 1)]
    return sorted(out)


def _rows(seed, n):
    rng = random.Random(seed)
    words = ["Kai", "kran", "über", "the", "ÖL", "a b", "x-1", "rope", "Tau"]
    sets = [" ".join(rng.choices(words, k=rng.randint(2, 5))) for _ in range(8)]
    text = lambda: rng.choice([" ", "\t ", ", ", "\n", "\x0c"]).join(rng.choice(sets + words) for _ in range(rng.randint(0, 30)))
    return [(rng.choice(["de", "de", "en", None]), text()) for _ in range(n)] + [("de", None), ("fr", ""), ("en", "...  ,")]


@pytest.mark.parametrize("ranked", [1 << 18, 5, 0])
def test_phrases_match_plain_counts(spark, ranked):
    rows = _rows(1, 300)
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    want = _plain(rows, 10, 60)
    assert len(want) > 50
    assert sorted(map(tuple, collocations(docs, least=10, most=60, ranked=ranked).collect())) == want


def test_pairs_counted_by_address_and_by_sorting():
    rng = np.random.default_rng(1)
    first, second = (rng.geometric(0.05, 20_000) for _ in range(2))
    first[::7] += 1 << 62
    want = Counter(zip(first.tolist(), second.tolist()))
    for dense in (1, 500, 10**9):
        assert {(a, b): c for a, b, c in zip(*(v.tolist() for v in count_pairs(first, second, 64, side=8, dense=dense)))} == want


def test_texts_without_phrases(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
    assert collocations(spark.createDataFrame([("en", "alone"), (None, None)], "lang string, text string")).count() == 0
