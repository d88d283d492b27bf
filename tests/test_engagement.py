import datetime as dt

import pytest

from oracle import duck_rows
from quayside import schemas
from quayside.plans import analytics
from quayside.sinks.engagement import EngagementSummaries

D = dt.date


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_span_of_months_within_five_percent(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    got = {(r.first_day, r.last_day): r.workers_est for r in analytics.engaged_workers_any_range(spark, root).collect()}
    _, engaged = duck_rows(root, """
        SELECT DISTINCT CAST(dia AS DATE), matricula FROM reqfuncao JOIN requisicao USING (requisicao)
        WHERE matricula IS NOT NULL AND visualizaquadro = 1 AND cancelado = 0""")
    assert len(got) == 300
    for (first, last), estimate in got.items():
        exact = len({worker for day, worker in engaged if first <= day <= last})
        assert abs(estimate - exact) <= 0.05 * exact


def test_new_days_late_slots_and_repeats(spark, scratch):
    requests = spark.createDataFrame(
        [(1, D(2015, 1, 1), 1, 0), (2, D(2015, 1, 2), 1, 0), (3, D(2015, 1, 2), 1, 1), (4, D(2015, 1, 3), 1, 0)], schemas.REQUISICAO)
    slot = lambda k, request, worker, shown=1: (k, request, 1, worker, None, shown)
    slots = spark.createDataFrame(
        [slot(1, 1, 7), slot(1, 1, 7), slot(2, 1, 8), slot(3, 2, 7), slot(4, 2, None), slot(5, 2, 9, 0), slot(6, 3, 10), slot(7, 4, 11)],
        schemas.REQFUNCAO)
    spans = spark.createDataFrame(
        [(D(2015, 1, a), D(2015, 1, b)) for a, b in [(1, 1), (1, 2), (2, 2), (1, 3), (5, 9), (3, 1), (1, 1)]], "first_day date, last_day date")
    stored = EngagementSummaries(spark, f"{scratch}/engaged")
    counts = lambda: {(r.first_day.day, r.last_day.day): round(r.workers_est) for r in stored.distinct_workers(spans).collect()}
    assert set(counts().values()) == {0}
    stored.add_new_days(slots, requests.where("requisicao < 4"))
    assert counts() == {(1, 1): 2, (1, 2): 2, (2, 2): 1, (1, 3): 2, (5, 9): 0, (3, 1): 0}
    for _ in range(2):  # the second time there is nothing new
        stored.add_new_days(slots, requests)
        assert stored.table.read().count() == 3
    assert counts()[1, 3] == 3
    for _ in range(2):  # a late slot, delivered twice
        stored.add(spark.createDataFrame([slot(8, 1, 12)], schemas.REQFUNCAO), requests)
        assert (counts()[1, 1], counts()[2, 2], counts()[1, 3]) == (3, 1, 4)
