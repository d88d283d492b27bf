import random

import pytest
from xxhash import xxh64_intdigest

from quayside.llm.components import connected_components
from quayside.llm.simhash import fingerprint, fingerprint_links, near_duplicates


def _plain_fingerprint(text, k=3):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    hashes = [xxh64_intdigest(" ".join(words[i : i + k]).encode(), 42) for i in range(max(1, len(words) - k + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _classes(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for i, a in enumerate(nodes):
        for b in nodes[i + 1 :]:
            if linked(a, b):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {n: find(n) for n in nodes}


def test_fingerprint(make_text):
    for text in [None, "", " \n", "One", "one TWO", "É É É é", make_text(3, 500)]:
        assert fingerprint(text) == _plain_fingerprint(text)


@pytest.mark.parametrize("max_bits", [1, 2, 3, 4])
def test_all_close_fingerprints_are_connected(spark, max_bits):
    rng = random.Random(max_bits)
    found = {0}
    for _ in range(12):
        centre = rng.getrandbits(64)
        for _ in range(8):
            centre ^= sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5)))
            found.add(centre)
        block = rng.randrange(4) * 16  # all differing bits in one block
        found.add(centre ^ sum(1 << b for b in rng.sample(range(block, block + 16), 3)))
    signed = sorted(f - (1 << 64) if f >> 63 else f for f in found)
    links = fingerprint_links(spark.createDataFrame([(f,) for f in signed], "fingerprint long"), max_bits)

    def near(a, b):
        return ((a ^ b) & (2**64 - 1)).bit_count() <= max_bits

    assert all(near(r.a, r.b) for r in links.collect())
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert {f: got.get(f, f) for f in signed} == _classes(signed, near)


def test_documents(spark, odd_docs, make_text):
    near = make_text(5, 3000)
    more = spark.createDataFrame([(50, near), (51, near + " end"), (52, near.upper())], "doc_id long, text string")
    docs = odd_docs.select("doc_id", "text").union(more)
    rows = [(r.doc_id, _plain_fingerprint(r.text)) for r in docs.collect() if r.doc_id is not None]
    by_doc = dict(rows)
    classes = _classes(sorted(by_doc), lambda a, b: (by_doc[a] ^ by_doc[b]).bit_count() <= 3)
    got = sorted((r.doc_id, r.fingerprint & (2**64 - 1), r.component_id) for r in near_duplicates(docs).collect())
    assert got == sorted((d, f, classes[d]) for d, f in rows)


def test_components_of_chains_stars_and_loops(spark):
    chain = [(k, k + 1) for k in range(40)]
    edges = [*chain, (100, 100), (200, 300), (300, 200), (400, 300), (None, 1), *[(500, k) for k in range(501, 560)]]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    expected = {k: 0 for k in range(41)} | {200: 200, 300: 200, 400: 200} | {k: 500 for k in range(500, 560)}
    assert found == expected
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
