import numpy as np

from quayside.llm.neighbours import nearest


def test_recall_and_order(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(600, 16)) * rng.uniform(0.5, 2, (600, 1))
    vectors[100:160] = vectors[100]  # copies of one vector
    odd = [(1000, None), (1020, [0.0] * 16), (1040, [float("nan")] * 16), (1060, [1.0]), (None, [1.0] * 16)]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + odd
    found = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), every=20, k=20).collect()
    hits = 0
    for query in range(0, 600, 20):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        got = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in got] == list(range(1, 21))
        assert np.allclose([r.score for r in got], scores[[r.vec_id for r in got]])
        hits += len({r.vec_id for r in got} & set(np.lexsort((np.arange(600), -scores))[:20].tolist()))
    assert len(found) == 600 and hits >= 0.9 * 600
    assert nearest(spark.createDataFrame([], "vec_id long, embedding array<double>"), every=20).count() == 0
