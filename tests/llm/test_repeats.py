import random
from collections import Counter

import pytest

from quayside.llm.repeats import remove_repeats, segments


def _plain(texts, length):
    found = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    for text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if found[text[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(text, gone) if not g)
        yield len(text), len(text) - len(kept), sum(a and not b for a, b in zip(gone, b"\0" + bytes(gone[:-1]))), kept


def test_segments_hold_every_start_once(make_text):
    for text in [b"", b"x" * 199, b"x" * 200, b"ab" * 400, make_text(1, 400).encode()]:
        starts = [s + k for s, _, n, _, _ in segments(text) for k in range(n)]
        assert starts == list(range(max(0, len(text) - 199)))


@pytest.mark.parametrize("length, bucket_rows", [(200, 4096), (120, 4096), (200, 3), (200, 0)])
def test_equals_brute_force(spark, make_text, length, bucket_rows):
    rng = random.Random(length)
    shared = [make_text(k, rng.randint(15, 90)) for k in range(12)]
    texts = [None, "", "x" * 1500, "The " * 300, "é" * 150, "ab" * 100, "ab" * 99]
    for k in range(60):
        parts = [make_text(1000 + 10 * k + j, rng.randint(0, 50)) for j in range(3)]
        cut = rng.choice(shared)
        texts.append(parts[0] + cut[rng.randint(0, 40) : rng.randint(150, 400)] + parts[1] + rng.choice(shared) + parts[2])
    texts += [texts[20], texts[21] + "!", "!" + texts[22], texts[23][:300] + "?" + texts[23][300:]]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)] + [(None, "x" * 500, 1)], "doc_id long, text string, start int")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(docs.repartition(3), length, bucket_rows).collect()}
    assert got == dict(enumerate(_plain([(t or "").encode() for t in texts], length)))
    assert remove_repeats(docs.limit(0)).count() == 0


def test_different_texts_of_an_id_keep_their_own_bytes(spark, make_text):
    shared, other = make_text(1, 80), make_text(2, 80)
    docs = spark.createDataFrame([(1, shared), (1, other), (2, shared)], "doc_id long, text string")
    kept = sorted((r.doc_id, bytes(r.kept).decode()) for r in remove_repeats(docs).collect())
    assert kept == [(1, ""), (1, other), (2, "")]
