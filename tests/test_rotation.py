import datetime as dt

import pytest
from pyspark.sql import functions as F

from oracle import assert_matches
from quayside.operators import rotation as rot
from quayside.plans import plain_sql
from quayside.plans import rotation
from quayside.sources import PoolTables

ROTATION_JOBS = [
    "shift_slots", "shift_demand", "queue_positions", "vacancy_eligibility",
    "shift_demand_calendar", "turn_pointer_calendar", "shift_call_list", "call_list_uptake", "rotation_fairness",
]


@pytest.mark.parametrize("name", ROTATION_JOBS)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_plain_sql(spark, data_root, name, folder):
    root = f"{data_root}/{folder}"
    assert_matches(getattr(rotation, name)(spark, root), root, plain_sql(name))


def test_turn_pointer_of_lists_with_demand(spark):
    day, other = dt.date(2015, 10, 1), dt.date(2015, 10, 2)
    demand = spark.createDataFrame([(1, 3), (2, 1), (4, 2), (None, 5)], "cambio int, vagas long")
    pointers = spark.createDataFrame([
        (day, 1, 1, 1, 70, 700), (day, 1, 1, 1, 70, 700),  # stored twice
        (day, 1, 2, 1, None, 800),
        (day, 1, 3, 1, 90, 900),                           # its list has no demand
        (day, 1, None, 1, 10, 100),                        # no list, though slots without a list are open
        (day, 1, 2, 2, 81, 801), (day, 2, 1, 1, 71, 701), (other, 1, 1, 1, 72, 702),  # another round, shift and day
        (None, 1, 1, 1, 73, 703), (day, None, 1, 1, 74, 704), (day, 1, 1, None, 75, 705),
    ], "data date, parede int, cambio int, chamada int, numero int, matricula long")
    got = rot.turn_pointer(pointers, demand, day, 1).collect()
    assert sorted(map(tuple, got)) == [(1, 70, 700), (1, 70, 700), (2, None, 800)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_turn_pointers_of_a_roll_call_are_those_of_the_calendar(spark, data_root, folder):
    root, day = f"{data_root}/{folder}", dt.date(2015, 10, 1)
    calendar = rotation.turn_pointer_calendar(spark, root).where((F.col("data") == F.lit(day)) & (F.col("parede") == 1))
    want = sorted(map(tuple, calendar.select("cambio", "numero", "matricula").collect()))
    assert want and sorted(map(tuple, rotation.turn_pointer(spark, root, day, 1).collect())) == want


def test_ranking_does_not_depend_on_block_size(spark):
    rows = [(1, n, m) for n, m in [(5, 20), (5, 10), (7, 30), (7, 30), (9000, 1), (12, 40), (3, 50)]]
    rows += [(2, 4, 60), (2, 1, 70)]
    places = spark.createDataFrame(rows, "cambio int, numero int, matricula long")
    want = sorted(tuple(r) for r in rot.ranked_list(places, block=1_000_000).collect())
    for block in (1, 2, 3, 4096):
        assert sorted(tuple(r) for r in rot.ranked_list(places, block=block).collect()) == want
    by_list = {}
    for c, n, m, r in want:
        by_list.setdefault(c, []).append((r, n, m))
    assert [x[1:] for x in sorted(by_list[1])] == [(3, 50), (5, 10), (5, 20), (7, 30), (7, 30), (12, 40), (9000, 1)]


def test_call_list_stops_at_the_end_of_the_queue(spark):
    places = spark.createDataFrame([(1, n, 100 + n) for n in (10, 20, 30)], "cambio int, numero int, matricula long")
    calls = spark.createDataFrame([(1, 20, 5), (1, 31, 2), (1, 1, 1)], "cambio int, numero int, vagas long")
    got = sorted((r.numero, r.vaga, r.place_numero) for r in rot.called_places(calls, places, block=7).collect())
    assert got == [(1, 1, 10), (20, 1, 20), (20, 2, 30)]


def test_reversed_range_is_an_error(spark, sf001):
    with pytest.raises(ValueError):
        rotation.shift_call_list(spark, sf001, dt.date(2015, 10, 2), dt.date(2015, 10, 1))


def test_call_list_laws(spark, sf001):
    calls = rotation.shift_call_list(spark, sf001)
    demand = rotation.shift_demand_calendar(spark, sf001)
    per_call = calls.groupBy("dia", "periodo", "cambio").agg(
        F.count(F.lit(1)).alias("m"), F.max("vaga").alias("top"), F.min("vaga").alias("low"))
    bad = per_call.join(demand, ["dia", "periodo", "cambio"]).filter(
        (F.col("m") > F.col("vagas")) | (F.col("top") != F.col("m")) | (F.col("low") != 1))
    assert bad.count() == 0


def test_a_place_stored_many_times_takes_consecutive_ranks(spark):
    rows = [(1, 5, 50)] * 40 + [(1, 3, 30), (1, 9, 90), (1, 5, 10)]
    places = spark.createDataFrame(rows, "cambio int, numero int, matricula long")
    ranked = sorted((r.r, r.numero, r.matricula) for r in rot.ranked_list(places, block=4).collect())
    assert [r for r, _, _ in ranked] == list(range(1, 44))
    assert ranked[:3] == [(1, 3, 30), (2, 5, 10), (3, 5, 50)]
    assert ranked[-1] == (43, 9, 90) and all(m == 50 for _, _, m in ranked[2:42])
    calls = spark.createDataFrame([(1, 5, 3), (1, 6, 2)], "cambio int, numero int, vagas long")
    got = sorted((r.numero, r.vaga, r.place_matricula) for r in rot.called_places(calls, places, block=4).collect())
    assert got == [(5, 1, 10), (5, 2, 50), (5, 3, 50), (6, 1, 90)]


def test_eligibility_and_queue_laws(spark, sf001):
    elig = rotation.vacancy_eligibility(spark, sf001)
    places = rot.list_places(PoolTables(spark, sf001).cambios)
    per_start = {(r.cambio, r.numero): r.total for r in
                 elig.groupBy("cambio", "numero").agg(F.sum("n").alias("total")).collect()}
    lengths = {}
    for p in places.collect():
        for (c, k) in per_start:
            if p.cambio == c and p.numero >= k:
                lengths[(c, k)] = lengths.get((c, k), 0) + 1
    assert per_start and all(t == min(5, lengths.get(key, 0)) for key, t in per_start.items())
    assert elig.filter("n < 0").count() == 0
    queue = [(r.vaga, r.numero) for r in rotation.queue_positions(spark, sf001, 1, 0).orderBy("vaga").collect()]
    assert [v for v, _ in queue] == list(range(1, len(queue) + 1))
    assert all(a[1] <= b[1] for a, b in zip(queue, queue[1:]))
