"""Forecast of vacancies per rotation list, day and shift, by seasonal smoothing.

A list's vacancies on a weekday and shift are estimated as the weighted mean of the same weekday
and shift in past weeks.  Each week back weighs ``decay`` times the week after it.  Every list gets
the decay that would have forecast its latest four-week blocks best, each from what was known before
the block.  All of this works on the demand calendar, whose size depends on days and lists only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.config import RULES, PoolRules

#: Weights of a week against the week after it; 1 is the plain mean.
DECAYS = (1.0, 0.97, 0.93, 0.85, 0.7, 0.5)


def filled_calendar(demand: DataFrame, last: dt.date, rules: PoolRules = RULES) -> DataFrame:
    """``dia, periodo, cambio, vagas`` for every day and shift from a list's first demand to ``last``, 0 where there was none."""
    lists = demand.where(F.col("cambio").isNotNull() & (F.col("dia") <= F.lit(last))).groupBy("cambio").agg(F.min("dia").alias("since"))
    return (
        lists.select("cambio", F.explode(F.sequence("since", F.lit(last))).alias("dia"))
        .withColumn("periodo", F.explode(F.array(*[F.lit(k) for k in range(1, rules.roll_calls_per_day + 1)])))
        .join(demand, ["dia", "periodo", "cambio"], "left")
        .select("dia", "periodo", "cambio", F.coalesce("vagas", F.lit(0)).alias("vagas"))
    )


def _smoothed(calendar: DataFrame, origins: list[dt.date]) -> DataFrame:
    """``origin, cambio, periodo, weekday, decay, estimate`` from the days up to each origin."""
    weeks = F.floor(F.datediff("origin", "dia") / 7)
    return (
        calendar.withColumn("origin", F.explode(F.array(*[F.lit(o) for o in origins]))).where("dia <= origin")
        .withColumn("decay", F.explode(F.array(*[F.lit(d) for d in DECAYS])))
        .withColumn("weight", F.pow("decay", weeks))
        .groupBy("origin", "cambio", "periodo", F.weekday("dia").alias("weekday"), "decay")
        .agg((F.sum(F.col("weight") * F.col("vagas")) / F.sum("weight")).alias("estimate"))
    )


def shift_demand_forecast(demand: DataFrame, last: dt.date, days: int = 28, blocks: int = 4, rules: PoolRules = RULES) -> DataFrame:
    """``dia, periodo, cambio, vagas_est`` for the ``days`` after ``last``; later demand is not looked at.

    ``demand`` is a demand calendar.  The decays are compared on the last ``blocks`` blocks of ``days`` days.
    """
    calendar = filled_calendar(demand, last, rules)
    origins = [last - dt.timedelta(days=days * k) for k in range(blocks + 1)]
    smoothed = _smoothed(calendar, origins)
    tried = calendar.select("cambio", "periodo", "vagas", F.weekday("dia").alias("weekday"), F.explode(
        F.filter(F.array(*[F.lit(o) for o in origins[1:]]), lambda o: (F.col("dia") > o) & (F.datediff("dia", o) <= days))
    ).alias("origin"))
    errors = tried.join(smoothed, ["origin", "cambio", "periodo", "weekday"]).groupBy("cambio", "decay").agg(
        F.sum(F.pow(F.col("vagas") - F.col("estimate"), 2)).alias("error")
    )
    best = errors.groupBy("cambio").agg(F.min_by("decay", F.struct("error", -F.col("decay"))).alias("best"))
    chosen = (
        smoothed.where(F.col("origin") == F.lit(last)).join(best, "cambio", "left")
        .where(F.col("decay") == F.coalesce("best", F.lit(DECAYS[0]))).select("cambio", "periodo", "weekday", "estimate")
    )
    ahead = F.sequence(F.lit(last + dt.timedelta(days=1)), F.lit(last + dt.timedelta(days=days)))
    # A list first seen within the last week has no estimate for some weekdays; it gets the mean of the others.
    others = F.avg("estimate").over(Window.partitionBy("cambio", "periodo"))
    return (
        chosen.select("cambio", "periodo").distinct().withColumn("dia", F.explode(ahead)).withColumn("weekday", F.weekday("dia"))
        .join(chosen, ["cambio", "periodo", "weekday"], "left")
        .select("dia", "periodo", "cambio", F.coalesce("estimate", others).alias("vagas_est"))
    )


def forecast_errors(forecast: DataFrame, demand: DataFrame, days: int = 28) -> DataFrame:
    """Mean squared errors per list: of the forecast, and of repeating the vacancies of ``days`` days before.

    ``cambio, shifts, forecast_error, repeat_error``, over the forecast's days, which ``demand`` must reach.
    """
    keys = ["dia", "periodo", "cambio"]
    actual = demand.select(*keys, "vagas")
    earlier = demand.select(F.date_add("dia", days).alias("dia"), "periodo", "cambio", F.col("vagas").alias("before"))
    squared = lambda estimate: F.avg(F.pow(F.coalesce("vagas", F.lit(0)) - estimate, 2))
    return forecast.join(actual, keys, "left").join(earlier, keys, "left").groupBy("cambio").agg(
        F.count("*").alias("shifts"), squared(F.col("vagas_est")).alias("forecast_error"),
        squared(F.coalesce("before", F.lit(0))).alias("repeat_error"),
    )
