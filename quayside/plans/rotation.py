"""Rotation jobs over a folder of tables: shift demand, turn pointers and call lists."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.config import (
    DEFAULT_DEMAND_DAY,
    DEFAULT_LAST_KNOWN_DAY,
    DEFAULT_POINTER_DAY,
    DEFAULT_QUEUE_FROM,
    DEFAULT_QUEUE_LIST,
    DEFAULT_RANGE_FIRST,
    DEFAULT_RANGE_LAST,
    DEFAULT_SHIFT,
    DEFAULT_SPAN_FIRST,
    DEFAULT_SPAN_LAST,
    DEFAULT_VACANCIES,
)
from quayside.functions.expressions import month_first_day, month_last_day
from quayside.functions.spreading import deal, tasks_for
from quayside.operators import forecast
from quayside.operators import rotation as rot
from quayside.session import work_folder
from quayside.sources import PoolTables


def shift_slots(spark: SparkSession, root: str, day: dt.date = DEFAULT_DEMAND_DAY, shift: int = DEFAULT_SHIFT,
                categories: Iterable[int] | None = None) -> DataFrame:
    """Visible slots on live requests of one day and shift, with their rotation list."""
    t = PoolTables(spark, root)
    return rot.shift_slots(t.requisicao, t.reqfuncao, t.funcao, day, shift, categories)


def shift_demand(spark: SparkSession, root: str, day: dt.date = DEFAULT_DEMAND_DAY, shift: int = DEFAULT_SHIFT,
                 categories: Iterable[int] | None = None) -> DataFrame:
    """Vacancies per rotation list for one day and shift."""
    return rot.shift_demand(shift_slots(spark, root, day, shift, categories))


def turn_pointer(spark: SparkSession, root: str, day: dt.date = DEFAULT_POINTER_DAY, shift: int = DEFAULT_SHIFT,
                 categories: Iterable[int] | None = None) -> DataFrame:
    """Round-1 pointers of the lists with demand at one roll call."""
    t = PoolTables(spark, root)
    demand = rot.shift_demand(rot.shift_slots(t.requisicao, t.reqfuncao, t.funcao, day, shift, categories))
    return rot.turn_pointer(t.agulhado, demand, day, shift)


def queue_positions(spark: SparkSession, root: str, cambio: int = DEFAULT_QUEUE_LIST,
                    from_numero: int = DEFAULT_QUEUE_FROM) -> DataFrame:
    """A list's round-1 members from a queue number onward."""
    return rot.queue_positions(PoolTables(spark, root).cambios, cambio, from_numero)


def vacancy_eligibility(spark: SparkSession, root: str, day: dt.date = DEFAULT_POINTER_DAY,
                        shift: int = DEFAULT_SHIFT, vagas: int = DEFAULT_VACANCIES) -> DataFrame:
    """Places each list member holds among the first vacancies from each pointer of a roll call."""
    t = PoolTables(spark, root)
    return rot.vacancy_eligibility(t.agulhado, t.cambios, day, shift, vagas)


def shift_demand_calendar(spark: SparkSession, root: str, categories: Iterable[int] | None = None) -> DataFrame:
    """Vacancies per list for every day and shift."""
    t = PoolTables(spark, root)
    return rot.demand_calendar(rot.calendar_slots(t.requisicao, t.reqfuncao, t.funcao, categories))


def turn_pointer_calendar(spark: SparkSession, root: str, categories: Iterable[int] | None = None) -> DataFrame:
    """Round-1 pointers of lists with demand, for every roll call."""
    t = PoolTables(spark, root)
    demand = rot.demand_calendar(rot.calendar_slots(t.requisicao, t.reqfuncao, t.funcao, categories))
    return rot.turn_pointer_calendar(t.agulhado, demand)


def shift_call_list(spark: SparkSession, root: str, first: dt.date = DEFAULT_RANGE_FIRST,
                    last: dt.date = DEFAULT_RANGE_LAST, categories: Iterable[int] | None = None) -> DataFrame:
    """Everyone within the vacancies of each list, for every shift of a date range."""
    t = PoolTables(spark, root)
    slots = rot.calendar_slots(t.requisicao, t.reqfuncao, t.funcao, categories, first=first, last=last)
    return rot.shift_call_list(rot.demand_calendar(slots), t.agulhado, t.cambios, first, last)


def call_list_uptake(spark: SparkSession, root: str, first: dt.date = DEFAULT_RANGE_FIRST,
                     last: dt.date = DEFAULT_RANGE_LAST, categories: Iterable[int] | None = None) -> DataFrame:
    """Whether each called worker took a visible slot of that list in that shift."""
    t = PoolTables(spark, root)
    slots = rot.calendar_slots(t.requisicao, t.reqfuncao, t.funcao, categories, first=first, last=last)
    calls = rot.shift_call_list(rot.demand_calendar(slots), t.agulhado, t.cambios, first, last)
    taken = rot.calendar_slots(t.requisicao, t.reqfuncao, t.funcao, first=first, last=last, every_category=True)
    return rot.call_list_uptake(calls, taken)


def turn_pointer_replay(spark: SparkSession, root: str, categories: Iterable[int] | None = None) -> DataFrame:
    """Replay every list's pointer roll call by roll call and compare with the stored pointers."""
    t = PoolTables(spark, root)
    demand = rot.demand_calendar(rot.calendar_slots(t.requisicao, t.reqfuncao, t.funcao, categories))
    taken = rot.calendar_slots(t.requisicao, t.reqfuncao, t.funcao, every_category=True)
    return rot.turn_pointer_replay(t.agulhado, t.cambios, demand, taken)


def rotation_fairness(spark: SparkSession, root: str, first: tuple[int, int] = DEFAULT_SPAN_FIRST,
                      last: tuple[int, int] = DEFAULT_SPAN_LAST, categories: Iterable[int] | None = None) -> DataFrame:
    """Per list and month: members, members engaged, slots held, and the least and most any member held."""
    t = PoolTables(spark, root)
    held = deal(t.reqfuncao, tasks_for(t.reqfuncao), "requisicao")
    slots = rot.calendar_slots(t.requisicao, held, t.funcao, categories,
                               first=month_first_day(*first), last=month_last_day(*last))
    return rot.rotation_fairness(slots, t.cambios, first, last)


def _stored_calendar(spark: SparkSession, root: str, last: dt.date | None, categories: Iterable[int] | None) -> DataFrame:
    """The demand calendar up to ``last``, computed once: the forecast reads it several times."""
    t = PoolTables(spark, root)
    requests = t.requisicao if last is None else t.requisicao.where(F.col("dia") <= F.lit(last))
    work_folder(spark)  # a local session without a checkpoint folder gets one
    return rot.demand_calendar(rot.calendar_slots(requests, t.reqfuncao, t.funcao, categories)).checkpoint()


def shift_demand_forecast(spark: SparkSession, root: str, last: dt.date = DEFAULT_LAST_KNOWN_DAY, days: int = 28,
                          categories: Iterable[int] | None = None) -> DataFrame:
    """Expected vacancies per list for every shift of the ``days`` after the last known day."""
    return forecast.shift_demand_forecast(_stored_calendar(spark, root, last, categories), last, days)


def shift_demand_forecast_errors(spark: SparkSession, root: str, last: dt.date = DEFAULT_LAST_KNOWN_DAY, days: int = 28,
                                 categories: Iterable[int] | None = None) -> DataFrame:
    """How far off the forecast was, per list, beside repeating the vacancies of ``days`` days before."""
    demand = _stored_calendar(spark, root, None, categories)
    return forecast.forecast_errors(forecast.shift_demand_forecast(demand, last, days), demand, days)
