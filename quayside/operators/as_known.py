"""Monthly scorecards as they stood at later dates, from what had been recorded by then.

Two tables record when they were written.  A version of an occurrence stands from its own record
until the next one's, so it adds its counts to a scorecard from one known date on and takes them
back at another: two rows for each month it counts in, however many dates lie between.  A running
sum over the dates of a worker's month gives the counts known at each.  Days of open medical blocks
grow with the known date; they are kept as a number of blocks and the sum of their first days, which
together give the days at any date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.config import RULES, PoolRules
from quayside.functions.expressions import month_index, month_last_day, month_of_index, occurrence_month_span
from quayside.functions.spreading import deal, tasks_for
from quayside.operators.scorecard import COUNT_INDICATORS, card_rows, monthly_facts

_COUNTS = ("punicoes", "punicoesepi", "afastamentoinss", "faltaengajado", "acidentestrabalho")
_BLOCKS = ("closed_days", "open_blocks", "open_from")


def later_dates(first: tuple[int, int], last: tuple[int, int]) -> list[tuple[int, int, dt.date]]:
    """Each month (year, month) with the first day of every later month, up to the one after ``last``."""
    lo, hi = month_index(*first), month_index(*last)
    return [(*month_of_index(m), dt.date(*month_of_index(k), 1)) for m in range(lo, hi + 1) for k in range(m + 1, hi + 2)]


def _first_date_after(recorded: Column, dates: list[dt.date]) -> Column:
    """Position in ``dates`` of the first one at whose midnight ``recorded`` is known; their number if none."""
    midnights = F.array(*[F.lit(d).cast("timestamp_ntz") for d in dates])
    return F.size(F.filter(midnights, lambda midnight: midnight <= recorded))


def known_facts(tables, first: int, last: int, dates: list[dt.date], rules: PoolRules = RULES) -> DataFrame:
    """Occurrence counts per ``matricula`` and month ``mi``, each row as known from position ``from_k`` in ``dates`` until ``until_k``.

    A worker's month has a new row only where its counts change, and its rows don't overlap.  Medical
    blocks are given as ``_BLOCKS``, because the days of open ones differ from date to date.
    """
    log = tables.ocorrencia.select("ocorrencia", "registrado", "matricula", "grupo", "cfuncao", "inicio", "termino")
    versions = deal(log, tasks_for(log, each=last - first + 1), "ocorrencia").dropDuplicates(["ocorrencia", "registrado"])
    following = F.lead("registrado").over(Window.partitionBy("ocorrencia").orderBy("registrado"))
    replaced = F.when(F.col("following").isNotNull(), _first_date_after(F.col("following"), dates))
    standing = (
        versions.withColumn("following", following)
        .withColumn("from_k", _first_date_after(F.col("registrado"), dates))
        .withColumn("to_k", F.coalesce(replaced, F.lit(len(dates))))
        .withColumn("span", occurrence_month_span(F.col("inicio"), F.col("termino"), first, last))
        .filter((F.col("from_k") < F.col("to_k")) & F.col("matricula").isNotNull() & F.col("span").isNotNull())
    )
    block, still_open = F.col("aso") == 1, F.col("termino").isNull()

    def day(c: str) -> Column:
        return F.unix_date(F.col(c).cast("date"))

    # Kinds that no count asks for are left out before an occurrence becomes a row for each of its months.
    counted = (F.col("punicao") == 1) | (F.col("epi") == 1) | block | (F.col("grupo") == rules.social_security_group)
    kinds = tables.grupo.select("grupo", "punicao", "epi", "aso")
    own = standing.join(kinds, "grupo", "left").filter(counted).withColumn("mi", F.explode("span"))
    own = own.select("matricula", "mi", "from_k", "to_k", *[F.when(c, n).otherwise(0).cast("long").alias(name) for name, c, n in (
        ("punicoes", F.col("punicao") == 1, F.lit(1)), ("punicoesepi", F.col("epi") == 1, F.lit(1)),
        ("afastamentoinss", F.col("grupo") == rules.social_security_group, F.lit(1)),
        ("closed_days", block & ~still_open, day("termino") - day("inicio")),
        ("open_blocks", block & still_open, F.lit(1)), ("open_from", block & still_open, day("inicio")))])
    linked = standing.filter(F.col("grupo").isin(rules.no_show_group, rules.accident_group)).join(
        deal(tables.reqfuncao.select("cfuncao"), tasks_for(tables.reqfuncao), "cfuncao"), "cfuncao").select(
        "matricula", F.explode("span").alias("mi"), "from_k", "to_k", (F.col("grupo") == rules.no_show_group).cast("long").alias("faltaengajado"),
        (F.col("grupo") == rules.accident_group).cast("long").alias("acidentestrabalho"))
    names = (*_COUNTS, *_BLOCKS)
    steps = own.unionByName(linked, allowMissingColumns=True).withColumn(
        "step", F.explode(F.array(F.struct(F.col("from_k").alias("k"), F.lit(1).alias("sign")), F.struct(F.col("to_k").alias("k"), F.lit(-1).alias("sign")))))
    steps = steps.groupBy("matricula", "mi", "step.k").agg(*[F.sum(F.coalesce(c, F.lit(0)) * F.col("step.sign")).alias(c) for c in names])
    # A worker's month has at most one row for each known date.
    by_date = Window.partitionBy("matricula", "mi").orderBy("k")
    so_far = by_date.rowsBetween(Window.unboundedPreceding, 0)
    until = F.coalesce(F.lead("k").over(by_date), F.lit(len(dates)))
    sums = steps.select("matricula", "mi", F.col("k").alias("from_k"), until.alias("until_k"), *[F.sum(c).over(so_far).alias(c) for c in names])
    return sums.filter(F.col("from_k") < F.col("until_k"))


def known_workers(historico: DataFrame, trabalhador: DataFrame, months: list[tuple[int, int, int]]) -> DataFrame:
    """Active workers of each month as known at a date; ``months`` has (month index, last day's number, position of the date).

    The status with the latest day not after the month's end counts, and of several for that day the
    one recorded last.  Columns: ``matricula, nome, categoria, mi, k``.
    """
    wanted = F.array(*[F.struct(F.lit(mi).alias("mi"), F.lit(day).alias("day"), F.lit(k).alias("k")) for mi, day, k in months])
    visible = F.filter(wanted, lambda m: (m["day"] >= F.unix_date("desde")) & (m["k"] >= F.col("from_k")))
    status = (
        deal(historico, tasks_for(historico, each=len(months)), "matricula")
        .withColumn("month", F.explode(visible))
        .groupBy("matricula", "month.mi", "month.k")
        .agg(F.max(F.struct("desde", "registrado", "categoria", "efetivo", "excluido")).alias("s"))
        .filter((F.col("s.efetivo") == 1) & (F.col("s.excluido") == 0))
    )
    return status.join(trabalhador.select("matricula", "nome"), "matricula").select("matricula", "nome", "s.categoria", "mi", "k")


def scorecard_as_known(tables, pairs: list[tuple[int, int, dt.date]], rules: PoolRules = RULES) -> DataFrame:
    """The scorecard of each pair's month as it stood at midnight of its date ``known_at``.

    ``pairs`` has (year, month, known_at).  Occurrences and worker statuses recorded at or after that
    moment don't count; the other tables have no time of record and count whole.  Open medical
    blocks run to ``known_at``.  Columns: ``known_at, ano, mes`` and the scorecard's.
    """
    dates = sorted({known_at for _, _, known_at in pairs})
    first, last = (end(month_index(y, m) for y, m, _ in pairs) for end in (min, max))
    months = sorted({(month_index(y, m), (month_last_day(y, m) - dt.date(1970, 1, 1)).days, dates.index(at)) for y, m, at in pairs})
    history = tables.trabalhador_historico.withColumn("from_k", _first_date_after(F.col("registrado"), dates))
    workers = known_workers(history, tables.trabalhador, months)
    occurrences = known_facts(tables, first, last, dates, rules)
    # The facts without a time of record are the same at every date.
    lasting = monthly_facts(tables.replace(ocorrencia=tables.ocorrencia.limit(0)), first, last, dates[0], rules).drop(*_COUNTS, "punicoesaso")
    # Joined by worker and month, with the date as a range, so that all three inputs share one partitioning
    # and counts are not repeated for every date before the join.
    joined = workers.join(lasting, ["matricula", "mi"], "left").alias("w").join(
        occurrences.alias("o"),
        F.expr("w.matricula = o.matricula AND w.mi = o.mi AND w.k >= o.from_k AND w.k < o.until_k"), "left",
    ).select("w.*", *_COUNTS, *_BLOCKS)
    known_at = F.element_at(F.array(*[F.lit(d) for d in dates]), F.col("k") + 1)
    days = F.col("closed_days") + F.col("open_blocks") * F.unix_date(known_at) - F.col("open_from")
    joined = joined.withColumn("punicoesaso", days).select(
        known_at.alias("known_at"), "matricula", "nome", "categoria", "mi", "q", "e", *COUNT_INDICATORS)
    return card_rows(joined, tables, first, last, rules)
