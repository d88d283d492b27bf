"""Monthly analytics over the whole history: hours, demand, late settlements, occurrence kinds.

Every job here is a scan, a filter and one grouped aggregate keyed by
month (plus a worker, function or kind), so Spark aggregates partially
before the shuffle and a hot key (function 101 holds a tenth of all
slots) never reaches one task whole.  Distinct counts use Spark's
two-phase distinct aggregation; the approximate versions use
HyperLogLog++ and Greenwald-Khanna sketches, which merge partial
sketches instead of shuffling values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.config import RULES, PoolRules
from quayside.functions.expressions import (
    col_month_index,
    day_difference,
    index_month,
    index_year,
    month_index,
    settled_month_index,
    ts_ntz,
)
from quayside.functions.spreading import deal, tasks_for
from quayside.operators.scorecard import active_workers


def _year_month(mi: str = "mi") -> list:
    return [index_year(F.col(mi)).alias("ano"), index_month(F.col(mi)).alias("mes")]


def settled_slots_by_month(reqfuncao: DataFrame) -> DataFrame:
    """Slots with a worker, keyed by the report month their ``calculado`` falls in.

    Columns ``matricula, mi``; rows settled after 00:00 of a month's last
    day belong to no month and are dropped.
    """
    return (
        reqfuncao.filter(F.col("matricula").isNotNull() & F.col("calculado").isNotNull())
        .select("matricula", settled_month_index(F.col("calculado")).alias("mi"))
        .filter(F.col("mi").isNotNull())
    )


def hours_by_worker_month(reqfuncao: DataFrame, rules: PoolRules = RULES) -> DataFrame:
    """Slots and hours per worker and report month over the whole slot table."""
    counts = settled_slots_by_month(reqfuncao).groupBy("matricula", "mi").agg(F.count(F.lit(1)).alias("slots"))
    return counts.select(
        "matricula", *_year_month(), "slots", (F.col("slots") * rules.hours_per_slot).alias("horas")
    )


def function_demand_by_month(reqfuncao: DataFrame, requisicao: DataFrame) -> DataFrame:
    """Visible slots on live requests and how many were filled, per function and month of the request day."""
    live = requisicao.filter(F.col("cancelado") == 0).select("requisicao", col_month_index(F.col("dia")).alias("mi"))
    return (
        reqfuncao.filter(F.col("visualizaquadro") == 1)
        .select("requisicao", "funcao", "matricula")
        .join(live, "requisicao", "inner")
        .groupBy("funcao", "mi")
        .agg(F.count(F.lit(1)).alias("slots"), F.count("matricula").alias("filled"))
        .select("funcao", *_year_month(), "slots", "filled")
    )


def late_settled_slots(reqfuncao: DataFrame, requisicao: DataFrame) -> DataFrame:
    """Slots per month of the request day, and those settled in a later calendar month."""
    days = requisicao.select("requisicao", col_month_index(F.col("dia")).alias("mi"))
    return (
        reqfuncao.filter(F.col("calculado").isNotNull())
        .select("requisicao", col_month_index(F.col("calculado")).alias("settled"))
        .join(days, "requisicao", "inner")
        .groupBy("mi")
        .agg(F.count(F.lit(1)).alias("slots"), F.count_if(F.col("settled") > F.col("mi")).alias("late"))
        .select(*_year_month(), "slots", "late")
    )


def occurrences_by_group_month(current: DataFrame) -> DataFrame:
    """Current occurrences per kind and month of ``inicio``: count, distinct workers, still open."""
    return (
        current.select("grupo", "matricula", "termino", col_month_index(F.col("inicio")).alias("mi"))
        .groupBy("grupo", "mi")
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.count_distinct("matricula").alias("workers"),
            F.count_if(F.col("termino").isNull()).alias("open"),
        )
        .select("grupo", *_year_month(), "occurrences", "workers", "open")
    )


def engaged_workers_approx(reqfuncao: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct workers per function and calendar month of ``calculado`` (HyperLogLog++)."""
    return (
        reqfuncao.filter(F.col("matricula").isNotNull() & F.col("calculado").isNotNull())
        .select("funcao", "matricula", col_month_index(F.col("calculado")).alias("mi"))
        .groupBy("funcao", "mi")
        .agg(F.approx_count_distinct("matricula", relative_sd).cast("double").alias("workers_est"))
        .select("funcao", *_year_month(), "workers_est")
    )


def hours_quantiles_approx(trabalhador: DataFrame, reqfuncao: DataFrame, first: tuple[int, int],
                           last: tuple[int, int], accuracy: int = 10_000, rules: PoolRules = RULES) -> DataFrame:
    """Approximate median and 90th percentile of monthly hours of the active workers of each category.

    Every active worker counts in every month of the range, with 0 hours
    when the worker settled no slot, so ``workers`` is exact.
    """
    lo, hi = month_index(*first), month_index(*last)
    if hi < lo:
        raise ValueError("the last month precedes the first")
    workers = active_workers(trabalhador).select(
        "matricula", "categoria", F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("mi")
    )
    slots = (
        settled_slots_by_month(reqfuncao)
        .filter(F.col("mi").between(lo, hi))
        .groupBy("matricula", "mi")
        .agg(F.count(F.lit(1)).alias("slots"))
    )
    hours = (F.coalesce(F.col("slots"), F.lit(0)) * rules.hours_per_slot).cast("long")
    return (
        workers.join(slots, ["matricula", "mi"], "left")
        .select("categoria", "mi", hours.alias("h"))
        .groupBy("categoria", "mi")
        .agg(
            F.count(F.lit(1)).alias("workers"),
            F.percentile_approx("h", 0.5, accuracy).cast("long").alias("p50"),
            F.percentile_approx("h", 0.9, accuracy).cast("long").alias("p90"),
        )
        .select("categoria", *_year_month(), "workers", "p50", "p90")
    )


def safety_class_roster(curso: DataFrame, curso_turma: DataFrame, curso_turma_alunos: DataFrame,
                        rules: PoolRules = RULES) -> DataFrame:
    """Workplace-safety classes with their enrolments and distinct enrolled workers."""
    courses = curso.filter(F.col("tipocurso") == rules.safety_course_type).select("curso")
    classes = curso_turma.join(courses, "curso", "left_semi").select("curso_turma", "curso", "inicio")
    enrolled = curso_turma_alunos.groupBy("curso_turma").agg(
        F.count(F.lit(1)).alias("enrolments"), F.count_distinct("matricula").alias("workers")
    )
    return classes.join(enrolled, "curso_turma", "left").select(
        "curso_turma", "curso", "inicio",
        F.coalesce(F.col("enrolments"), F.lit(0)).alias("enrolments"),
        F.coalesce(F.col("workers"), F.lit(0)).alias("workers"),
    )



def management_totals(trabalhador: DataFrame, reqfuncao: DataFrame, requisicao: DataFrame, first: int, last: int) -> DataFrame:
    """Engagements and distinct workers by category, function and month, with all subtotals.

    Engagements follow the scorecard's rules for month indices ``first..last``.  They are first
    counted per worker, function and month, so that only these counts are repeated for the eight
    groupings.  A flag is 1 where its dimension is totalled.
    """
    live = requisicao.filter(F.col("cancelado") == 0).select("requisicao")
    tasks = tasks_for(reqfuncao)
    settled = (
        reqfuncao.filter((F.col("visualizaquadro") == 1) & F.col("matricula").isNotNull())
        .select("requisicao", "matricula", "funcao", settled_month_index(F.col("calculado")).alias("mi"))
        .filter(F.col("mi").between(first, last))
    )
    counted = (
        deal(deal(settled, tasks, "requisicao").join(live, "requisicao"), tasks, "matricula", "funcao", "mi")
        .groupBy("matricula", "funcao", "mi").agg(F.count(F.lit(1)).alias("n"))
        .join(active_workers(trabalhador).select("matricula", "categoria"), "matricula")
    )
    flag = {c: F.grouping(c).cast("int") for c in ("categoria", "funcao", "mi")}
    return counted.cube("categoria", "funcao", "mi").agg(
        flag["categoria"].alias("all_categories"), flag["funcao"].alias("all_functions"), flag["mi"].alias("all_months"),
        F.sum("n").alias("engagements"), F.count_distinct("matricula").alias("workers"),
    ).select("categoria", "funcao", *_year_month(), "all_categories", "all_functions", "all_months", "engagements", "workers")


def accident_rates(reqfuncao: DataFrame, requisicao: DataFrame, current: DataFrame, as_of: dt.date, rules: PoolRules = RULES) -> DataFrame:
    """Accidents and days lost per million hours worked, by function and month of the request's day.

    ``current`` has the current occurrences; days of open ones run to ``as_of``.  An accident counts
    where its slot was worked, whoever it names.
    """
    live = requisicao.filter(F.col("cancelado") == 0).select("requisicao", col_month_index(F.col("dia")).alias("mi"))
    tasks = tasks_for(reqfuncao)
    held = deal(reqfuncao.filter(F.col("matricula").isNotNull()).select("cfuncao", "requisicao", "funcao"), tasks, "requisicao")
    slots = deal(held.join(live, "requisicao").select("cfuncao", "funcao", "mi"), tasks, "cfuncao").distinct()
    days = F.greatest(day_difference(F.col("inicio"), F.coalesce("termino", ts_ntz(as_of))), F.lit(0))
    accidents = current.filter((F.col("grupo") == rules.accident_group) & F.col("cfuncao").isNotNull()).groupBy("cfuncao").agg(
        F.count(F.lit(1)).alias("accidents"), F.sum(days).alias("lost_days"))
    sums = slots.join(accidents, "cfuncao", "left").groupBy("funcao", "mi").agg(
        (F.count(F.lit(1)) * rules.hours_per_slot).alias("horas"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("accidents", "lost_days")])
    rate = lambda c: F.col(c) * F.lit(1e6) / F.col("horas")
    return sums.select("funcao", *_year_month(), "horas", "accidents", "lost_days",
                       rate("accidents").alias("accident_rate"), rate("lost_days").alias("severity_rate"))
