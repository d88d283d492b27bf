import numpy as np
import pytest

from quayside.llm.sharding import Shuffle, numbered, sharded, write_shards


@pytest.mark.parametrize("n", [1, 2, 3, 10, 97, 1024, 5003])
def test_the_shuffle_is_a_permutation_and_can_be_undone(n):
    numbers = np.arange(n)
    for seed in (0, 7):
        places = Shuffle(n, seed).place(numbers)
        assert sorted(places) == list(range(n))
        assert (Shuffle(n, seed).number(places) == numbers).all()
    if n > 1000:
        other = Shuffle(n, 1).place(numbers)
        assert (places == other).mean() < 0.01 and abs(np.corrcoef(numbers, places)[0, 1]) < 0.1


def test_large_numbers_stay_in_range():
    n = 10**13 + 7
    numbers = np.array([0, 1, 12345678901, n - 1])
    places = Shuffle(n).place(numbers)
    assert ((0 <= places) & (places < n)).all() and (Shuffle(n).number(places) == numbers).all()


def _placed(df):
    return sorted(((r.shard, r.slot, r.doc_id) for r in df.collect()), key=str)


def test_shards_of_odd_documents(spark, odd_docs):
    out = sharded(odd_docs, ["doc_id", "text"], 4)
    rows = out.collect()
    assert len(rows) == odd_docs.count() and set(odd_docs.columns) < set(out.columns)
    by_shard = {}
    for r in rows:
        by_shard.setdefault(r.shard, []).append(r.slot)
    sizes = [len(s) for s in by_shard.values()]
    assert len(by_shard) == 4 and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in by_shard.values())
    assert sorted(map(str, (r.text for r in rows))) == sorted(map(str, (r.text for r in odd_docs.collect())))
    assert _placed(sharded(odd_docs.repartition(7), ["doc_id", "text"], 4)) == _placed(out)


def test_slots_can_be_computed(spark, scratch):
    docs = spark.range(1000).withColumnRenamed("id", "doc_id").selectExpr("doc_id", "'x' AS slot", "1 AS shard")
    out = sharded(docs.repartition(5), ["doc_id"], 8, seed=3)
    place = Shuffle(1000, 3).place(np.arange(1000))
    assert {(r.doc_id, r.shard, r.slot) for r in out.collect()} == {(k, p % 8, p // 8) for k, p in enumerate(place.tolist())}
    write_shards(out, f"{scratch}/shards")
    one = spark.read.parquet(f"{scratch}/shards/shard=3")
    assert sorted(r.slot for r in one.collect()) == list(range(125))


def test_empty_and_equal_rows(spark):
    assert sharded(spark.createDataFrame([], "doc_id long"), ["doc_id"], 4).count() == 0
    same = spark.createDataFrame([(None,)] * 50 + [(1,)] * 50, "doc_id long").repartition(6)
    assert sorted(r.row_number for r in numbered(same, ["doc_id"]).collect()) == list(range(100))
