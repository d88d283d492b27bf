import math

import pytest

from oracle import assert_matches, duck_rows
from quayside.plans import analytics, plain_sql, scorecard

EXACT_JOBS = [
    "hours_by_worker_month", "function_demand_by_month", "late_settled_slots", "occurrences_by_group_month",
    "safety_class_roster", "open_occurrences_as_of", "occurrence_current_state", "orphan_occurrence_slots",
    "orphan_slot_requests", "list_number_ties", "pointer_consistency_check", "double_booking_check",
    "management_totals", "accident_rates",
]


@pytest.mark.parametrize("name", EXACT_JOBS)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_plain_sql(spark, data_root, name, folder):
    root = f"{data_root}/{folder}"
    assert_matches(getattr(analytics, name)(spark, root), root, plain_sql(name))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_category_summary(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    workers = {}
    for r in scorecard.worker_scorecard(spark, root).collect():
        workers.setdefault(r.categoria, []).append(r)
    got = {r.categoria: r for r in scorecard.scorecard_category_summary(spark, root).collect()}
    assert {c: r[1] for c, r in got.items()} == {c: len(rows) for c, rows in workers.items()}


def test_engaged_workers_within_five_percent(spark, sf001):
    est = {(r.funcao, r.ano, r.mes): r.workers_est for r in analytics.engaged_workers_approx(spark, sf001).collect()}
    _, exact = duck_rows(sf001, """
        SELECT funcao, year(calculado), month(calculado), count(DISTINCT matricula)
        FROM reqfuncao WHERE matricula IS NOT NULL AND calculado IS NOT NULL GROUP BY ALL""")
    assert set(est) == {(f, y, m) for f, y, m, _ in exact}
    for f, y, m, n in exact:
        assert abs(est[(f, y, m)] - n) <= 0.05 * n


def test_hours_quantiles_ranks(spark, sf001):
    got = analytics.hours_quantiles_approx(spark, sf001).collect()
    hours = scorecard.active_workers(spark, sf001).select("matricula", "categoria")
    by_month = {}
    for year, month in [(2014, 1), (2015, 3), (2015, 12)]:
        per_worker = scorecard.hours_worked(spark, sf001, year, month).join(hours, "matricula")
        for r in per_worker.collect():
            by_month.setdefault((r.categoria, year, month), []).append(r.horatrabalhadas)
    checked = 0
    for r in got:
        values = by_month.get((r.categoria, r.ano, r.mes))
        if values is None:
            continue
        values.sort()
        assert r.workers == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(values) + 1
        checked += 1
    assert checked == len(by_month)
    assert len(got) == 24 * hours.select("categoria").distinct().count()
