"""Reviews of idle list members, absences and shifts without a break, over a folder of tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from quayside.config import DEFAULT_AS_OF, DEFAULT_SPAN_FIRST, DEFAULT_SPAN_LAST
from quayside.operators import stretches
from quayside.sources import PoolTables


def idle_list_members(spark: SparkSession, root: str, first: tuple[int, int] = DEFAULT_SPAN_FIRST,
                      last: tuple[int, int] = DEFAULT_SPAN_LAST) -> DataFrame:
    """Rotation-list members without work on their list for three or more months in a row."""
    t = PoolTables(spark, root)
    return stretches.idle_list_members(t.cambios, t.funcao, t.reqfuncao, t.requisicao, first, last)


def absence_spells(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Continuous absences per worker, so that no day counts twice."""
    t = PoolTables(spark, root)
    return stretches.absence_spells(stretches.current_absences(t.ocorrencia, t.grupo), as_of)


def blocked_engagements(spark: SparkSession, root: str) -> DataFrame:
    """Slots given to workers who were on leave or medically blocked that day."""
    t = PoolTables(spark, root)
    return stretches.blocked_engagements(t.reqfuncao, t.requisicao, stretches.current_absences(t.ocorrencia, t.grupo))


def back_to_back_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of shifts that a worker was engaged for without a free shift in between."""
    t = PoolTables(spark, root)
    return stretches.back_to_back_shifts(t.reqfuncao, t.requisicao)


def rolling_hours_check(spark: SparkSession, root: str, limit: int = 44, days: int = 7) -> DataFrame:
    """Fatigue check: workers with more than ``limit`` hours in any ``days`` days in a row."""
    t = PoolTables(spark, root)
    return stretches.rolling_hours_check(t.reqfuncao, t.requisicao, limit, days)
