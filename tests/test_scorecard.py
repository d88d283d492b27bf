import pytest
from quayside.plans import scorecard

SCORECARD_JOBS = [
    "active_workers", "occurrences_in_period", "engagement_count",
    "sanction_count", "equipment_sanction_count", "medical_block_days", "qualification_pct",
    "multifunction_list_count", "no_show_count", "hours_worked", "accident_count",
    "social_security_leave_count", "safety_course_pct",
]


def test_scorecard_joins_the_single_indicators(spark, odd):
    card = {r.matricula: r.asDict() for r in scorecard.worker_scorecard(spark, odd).collect()}
    for name in SCORECARD_JOBS[2:]:  # the first two list workers and occurrences
        single = getattr(scorecard, name)(spark, odd)
        indicator = [c for c in single.columns if c != "matricula"][-1]
        assert {r.matricula: r[indicator] for r in single.collect()} == {m: r[indicator] for m, r in card.items()}, name


def test_stored_months_are_those_asked_for(spark, sf0001, odd, scratch):
    scorecard.scorecard_all_months(spark, sf0001, (2015, 1), (2015, 3), folder=scratch)
    for root in (sf0001, odd):
        got = scorecard.scorecard_all_months(spark, root, (2015, 2), (2015, 2), folder=scratch)
        one = scorecard.worker_scorecard(spark, root, 2015, 2)
        shared = [c for c in one.columns if c in got.columns]
        assert {(r.ano, r.mes) for r in got.select("ano", "mes").distinct().collect()} == {(2015, 2)}
        assert sorted(map(str, got.select(shared).collect())) == sorted(map(str, one.select(shared).collect()))


def test_rerunning_one_month_leaves_the_others(spark, sf001, scratch):
    from quayside.sinks import scorecards
    from quayside.sources import PoolTables
    import datetime as dt
    table = scorecards.scorecard_table(spark, scratch + "/cards")
    tables = PoolTables(spark, sf001)
    scorecards.backfill(table, tables, (2015, 1), (2015, 3), dt.date(2015, 10, 26))
    files = lambda month: sorted(table.read([2015 * 12 + month - 1]).inputFiles())
    before = {m: files(m) for m in (1, 2, 3)}
    scorecards.backfill(table, tables, (2015, 2), (2015, 2), dt.date(2015, 10, 26))
    assert (files(1), files(3)) == (before[1], before[3]) and not set(files(2)) & set(before[2])
    assert table.read().groupBy("mes").count().count() == 3
