"""Unbroken stretches in workers' histories: idle months, absences and shifts without a break.

Every job first reduces its rows to distinct months, days or shifts per worker.  The windows that
join these to stretches therefore hold at most one worker's calendar, however many rows the
worker has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.config import RULES, PoolRules
from quayside.functions.expressions import col_month_index, index_month, index_year, month_first_day, month_index, month_last_day, prune_to_months
from quayside.functions.spreading import deal, tasks_for
from quayside.operators.occurrences import current_occurrences
from quayside.operators.rotation import list_places, listed_functions


def _month_start(index: Column) -> Column:
    return F.make_date(index_year(index), index_month(index), F.lit(1))


def idle_list_members(cambios: DataFrame, funcao: DataFrame, reqfuncao: DataFrame, requisicao: DataFrame,
                      first: tuple[int, int], last: tuple[int, int], least_months: int = 3,
                      rules: PoolRules = RULES) -> DataFrame:
    """Main-round list members without work on their list for ``least_months`` or more months in a row.

    A month counts as worked when the member holds a visible slot of one of the list's functions
    on an uncancelled request of that month.  Columns: ``cambio, matricula, first_month,
    last_month, months``, one row per stretch.
    """
    lo, hi = month_index(*first), month_index(*last)
    if hi < lo:
        raise ValueError("the last month precedes the first")
    from_day, to_day = month_first_day(*first), month_last_day(*last)
    members = list_places(cambios, rules).select("cambio", "matricula").distinct()
    requests = prune_to_months(requisicao, "dia_mes", from_day, to_day).filter(
        (F.col("cancelado") == 0) & F.col("dia").between(F.lit(from_day), F.lit(to_day))
    ).select("requisicao", col_month_index(F.col("dia")).alias("mi"))
    worked = (
        prune_to_months(reqfuncao, "dia_mes", from_day, to_day)
        .filter((F.col("visualizaquadro") == 1) & F.col("matricula").isNotNull())
        .select("requisicao", "funcao", "matricula")
        .join(requests, "requisicao", "inner")
        .join(listed_functions(funcao), "funcao", "inner")
        .select("cambio", "matricula", "mi")
        .distinct()
        .join(members, ["cambio", "matricula"], "left_semi")
    )
    # The months just outside the range close the first and last stretch of every member.
    edges = members.select("cambio", "matricula", F.explode(F.array(F.lit(lo - 1), F.lit(hi + 1))).alias("mi"))
    following = F.lead("mi").over(Window.partitionBy("cambio", "matricula").orderBy("mi"))
    return (
        worked.unionByName(edges)
        .withColumn("months", following - F.col("mi") - 1)
        .filter(F.col("months") >= least_months)
        .select("cambio", "matricula", _month_start(F.col("mi") + 1).alias("first_month"),
                _month_start(F.col("mi") + F.col("months")).alias("last_month"), F.col("months").cast("int").alias("months"))
    )


def current_absences(ocorrencia: DataFrame, grupo: DataFrame, rules: PoolRules = RULES) -> DataFrame:
    """Current social-security leaves and medical-certificate blocks of known workers, by calendar day."""
    blocks = grupo.filter((F.col("aso") == 1) & (F.col("grupo") != rules.social_security_group)).select(
        "grupo", F.lit(1).alias("block"))
    current = current_occurrences(ocorrencia, ("matricula", "grupo", "inicio", "termino"))
    return (
        current.filter(F.col("matricula").isNotNull())
        .join(blocks, "grupo", "left")
        .filter((F.col("grupo") == rules.social_security_group) | (F.col("block") == 1))
        .select("ocorrencia", "matricula", F.col("inicio").cast("date").alias("first_day"),
                F.col("termino").cast("date").alias("last_day"))
    )


def absence_spells(absences: DataFrame, as_of: dt.date) -> DataFrame:
    """Continuous absences per worker: those that share a day or follow each other are one spell.

    ``absences`` is :func:`current_absences` output; open ones last until ``as_of``.  Columns:
    ``matricula, first_day, last_day, days, occurrences, still_open`` (1 or 0).
    """
    by_start = (
        absences.withColumn("open", F.col("last_day").isNull().cast("int"))
        .withColumn("last_day", F.coalesce("last_day", F.lit(as_of)))
        .filter(F.col("first_day") <= F.col("last_day"))
        .groupBy("matricula", "first_day")
        .agg(F.max("last_day").alias("last_day"), F.count(F.lit(1)).alias("n"), F.max("open").alias("open"))
    )
    earlier = Window.partitionBy("matricula").orderBy("first_day").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy("matricula").orderBy("first_day").rowsBetween(Window.unboundedPreceding, 0)
    covered = F.max("last_day").over(earlier)
    return (
        by_start.withColumn("begins", (covered.isNull() | (F.col("first_day") > F.date_add(covered, 1))).cast("int"))
        .withColumn("spell", F.sum("begins").over(so_far))
        .groupBy("matricula", "spell")
        .agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"),
             F.sum("n").alias("occurrences"), F.max("open").alias("still_open"))
        .select("matricula", "first_day", "last_day", (F.datediff("last_day", "first_day") + 1).alias("days"),
                "occurrences", "still_open")
    )


def blocked_engagements(reqfuncao: DataFrame, requisicao: DataFrame, absences: DataFrame) -> DataFrame:
    """Slots on uncancelled requests held by workers who were absent that day.

    The days on which an absence starts and ends don't count, since the worker may have worked
    before or after.  Slots meet the absences of their worker and month only.  Columns: ``cfuncao,
    matricula, funcao, dia, periodo, absences``.
    """
    tasks, last = tasks_for(reqfuncao), requisicao.agg(F.max("dia")).first()[0]
    until = F.least(F.coalesce("last_day", F.lit(last)), F.lit(last))
    by_month = absences.filter(F.col("first_day") < until).withColumn(
        "mi", F.explode(F.sequence(col_month_index(F.col("first_day")), col_month_index(until))))
    requests = requisicao.filter(F.col("cancelado") == 0).select("requisicao", "dia", "periodo", col_month_index(F.col("dia")).alias("mi"))
    held = deal(reqfuncao.filter(F.col("matricula").isNotNull()).select("cfuncao", "requisicao", "funcao", "matricula"), tasks, "requisicao")
    during = (F.col("dia") > F.col("first_day")) & (F.col("last_day").isNull() | (F.col("dia") < F.col("last_day")))
    blocked = deal(held.join(requests, "requisicao", "inner"), tasks, "matricula", "mi").join(by_month, ["matricula", "mi"], "inner").filter(during)
    return (
        deal(blocked, tasks, "cfuncao")
        .groupBy("cfuncao", "matricula", "funcao", "dia", "periodo")
        .agg(F.count_distinct("ocorrencia").alias("absences"))
    )


def worked_shifts(reqfuncao: DataFrame, requisicao: DataFrame, rules: PoolRules = RULES) -> DataFrame:
    """Distinct shifts of each worker with a visible slot on an uncancelled request: ``matricula, shift``.

    Shifts are numbered through the days: four a day, from 0 for the first of 1970-01-01.
    """
    a_day = rules.roll_calls_per_day
    requests = requisicao.filter((F.col("cancelado") == 0) & F.col("periodo").between(1, a_day)).select(
        "requisicao", (F.unix_date("dia") * a_day + F.col("periodo") - 1).alias("shift"))
    tasks = tasks_for(reqfuncao)
    held = reqfuncao.filter((F.col("visualizaquadro") == 1) & F.col("matricula").isNotNull()).select("requisicao", "matricula")
    engaged = deal(held, tasks, "requisicao").join(requests, "requisicao", "inner").select("matricula", "shift")
    # Shifts are made distinct first, so that a worker's whole history is no more than a calendar.
    return deal(deal(engaged, tasks, "matricula", "shift").distinct(), tasks, "matricula")


def rolling_hours_check(reqfuncao: DataFrame, requisicao: DataFrame, limit: int = 44, days: int = 7,
                        rules: PoolRules = RULES) -> DataFrame:
    """Days on which a worker's hours over the last ``days`` days are above ``limit``.

    Only days with work are listed, and days without work count as days.  Columns: ``matricula, dia, horas``.
    """
    by_day = worked_shifts(reqfuncao, requisicao, rules).groupBy(
        "matricula", F.floor(F.col("shift") / rules.roll_calls_per_day).cast("int").alias("day")).agg(F.count(F.lit(1)).alias("shifts"))
    last_days = Window.partitionBy("matricula").orderBy("day").rangeBetween(1 - days, 0)
    return (
        by_day.withColumn("horas", F.sum("shifts").over(last_days) * rules.hours_per_slot)
        .filter(F.col("horas") > limit)
        .select("matricula", F.date_from_unix_date("day").alias("dia"), "horas")
    )


def back_to_back_shifts(reqfuncao: DataFrame, requisicao: DataFrame, rules: PoolRules = RULES) -> DataFrame:
    """Stretches of two or more shifts that a worker was engaged for without a free shift in between.

    The last shift of a day is followed by the first of the next.  Columns: ``matricula,
    first_dia, first_periodo, last_dia, last_periodo, shifts, horas``.
    """
    a_day = rules.roll_calls_per_day
    worked = worked_shifts(reqfuncao, requisicao, rules)
    # Shifts in a row rise as fast as their row numbers, so the difference stays the same.
    place = F.row_number().over(Window.partitionBy("matricula").orderBy("shift"))

    def day(shift: str) -> Column:
        return F.date_from_unix_date(F.floor(F.col(shift) / a_day).cast("int"))

    def period(shift: str) -> Column:
        return (F.pmod(F.col(shift), F.lit(a_day)) + 1).cast("int")

    return (
        worked.withColumn("stretch", F.col("shift") - place)
        .groupBy("matricula", "stretch")
        .agg(F.min("shift").alias("a"), F.max("shift").alias("b"), F.count(F.lit(1)).alias("shifts"))
        .filter(F.col("shifts") >= 2)
        .select("matricula", day("a").alias("first_dia"), period("a").alias("first_periodo"),
                day("b").alias("last_dia"), period("b").alias("last_periodo"), "shifts",
                (F.col("shifts") * rules.hours_per_slot).alias("horas"))
    )
