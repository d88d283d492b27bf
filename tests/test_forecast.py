import datetime as dt
import math

import pytest

from quayside.operators import forecast
from quayside.plans import rotation

LAST = dt.date(2015, 12, 3)


def test_better_than_repeating_the_last_four_weeks(spark, sf001):
    errors = rotation.shift_demand_forecast_errors(spark, sf001).collect()
    assert errors and all(r.shifts == 28 * 4 for r in errors)
    assert sum(r.forecast_error for r in errors) <= sum(r.repeat_error for r in errors)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_shift_ahead_once(spark, data_root, folder):
    rows = rotation.shift_demand_forecast(spark, f"{data_root}/{folder}").collect()
    lists = {r.cambio for r in rotation.shift_demand_calendar(spark, f"{data_root}/{folder}").where("cambio IS NOT NULL AND dia <= '2015-12-03'").collect()}
    days = [LAST + dt.timedelta(days=k) for k in range(1, 29)]
    assert sorted((r.dia, r.periodo, r.cambio) for r in rows) == [(d, p, c) for d in days for p in (1, 2, 3, 4) for c in sorted(lists)]
    assert all(r.vagas_est >= 0 and math.isfinite(r.vagas_est) for r in rows)


def test_weekly_pattern_and_late_start(spark):
    day = lambda back: LAST - dt.timedelta(days=back)
    steady = [(day(k), 1, 1, 5 + day(k).weekday()) for k in range(200)]
    raised = [(day(k), 2, 2, 40 if k < 112 else 3) for k in range(300)]  # a lasting change: recent weeks count more
    new = [(day(1), 3, 3, 8), (day(0), 3, 3, 4), (day(0), None, 3, 9), (day(0), 1, None, 9)]
    later = [(day(-3), 1, 1, 1000), (day(-3), 1, 4, 7)]  # after the last known day
    demand = spark.createDataFrame(steady + raised + new + later, "dia date, periodo int, cambio int, vagas long")
    got = {(r.dia, r.periodo, r.cambio): r.vagas_est for r in forecast.shift_demand_forecast(demand, LAST).collect()}
    assert len(got) == 28 * 4 * 3
    for k in range(1, 29):
        assert got[day(-k), 1, 1] == pytest.approx(5 + day(-k).weekday()) and got[day(-k), 2, 1] == 0
        assert got[day(-k), 2, 2] > 35
        assert got[day(-k), 3, 3] == {day(1).weekday(): 8, day(0).weekday(): 4}.get(day(-k).weekday(), 6)
    assert forecast.shift_demand_forecast(demand.limit(0), LAST).count() == 0
