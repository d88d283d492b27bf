"""Attendance status and pointer replay against brute-force versions on small made-up tables."""

import datetime as dt

from quayside import schemas
from quayside.operators import rotation as rot
from quayside.operators.occurrences import current_occurrences

D1, D2 = dt.date(2015, 10, 1), dt.date(2015, 10, 2)
T = dt.datetime


def _brute_replay(pointers, places, demand, taken):
    out = {}
    by_list = {}
    for c, n, m in sorted(places):
        by_list.setdefault(c, []).append((n, m))
    for c in {p[2] for p in pointers}:
        calls = sorted({p for p in pointers if p[2] == c})
        for prev, cur in zip(calls, calls[1:]):
            queue = sorted(by_list.get(c, []))
            s = sum(1 for n, _ in queue if n < prev[3])
            called = max(0, min(demand.get((prev[0], prev[1], c), 0), len(queue) - s))
            passed = max((k + 1 for k in range(called) if (*prev[:3], queue[s + k][1]) in taken), default=0)
            r = s + passed + 1
            if r > len(queue):
                r = 1
            expected = queue[r - 1] if queue else (None, None)
            out[(cur[0], cur[1], c)] = (called, passed, expected[0], expected[1],
                                        int(expected == (cur[3], cur[4])))
    return out


def test_pointer_replay_matches_brute_force(spark):
    places = [(1, n, 100 + n) for n in (3, 5, 5, 8, 13)] + [(2, 1, 7)]
    pointers = [
        (D1, 1, 1, 5, 105), (D1, 2, 1, 13, 113), (D1, 3, 1, 1, 103), (D2, 1, 1, 8, 108), (D2, 1, 1, 8, 108),
        (D1, 1, 2, 1, 7), (D1, 2, 2, 1, 7), (D1, 1, 3, 4, 9),
    ]
    demand = {(D1, 1, 1): 3, (D1, 2, 1): 9, (D1, 3, 1): 3, (D1, 1, 2): 1, (D1, 1, 3): 5}
    # On day 1, worker 108 is called in shift 1 but absent; 999 takes a slot without being called.
    taken = {(D1, 1, 1, 105), (D1, 1, 1, 999), (D1, 2, 1, 113), (D1, 3, 1, 103), (D1, 3, 1, 105), (D1, 1, 2, 7)}
    cambios = spark.createDataFrame([(c, 1, n, m) for c, n, m in places] + [(1, 2, 1, 999)], schemas.CAMBIOS)
    agulhado = spark.createDataFrame([(d, p, c, 1, n, m) for d, p, c, n, m in pointers], schemas.AGULHADO)
    demand_df = spark.createDataFrame([(d, p, c, v) for (d, p, c), v in demand.items()],
                                      "dia date, periodo int, cambio int, vagas long")
    slots = spark.createDataFrame(sorted(taken), "dia date, periodo int, cambio int, matricula long")
    got = {(r.data, r.parede, r.cambio): (r.called, r.passed, r.expected_numero, r.expected_matricula, r.consistent)
           for r in rot.turn_pointer_replay(agulhado, cambios, demand_df, slots, block=4).collect()}
    assert got == _brute_replay(pointers, places, demand, taken)
    assert got[(D1, 2, 1)][:3] == (3, 2, 8)  # the absent worker is next
