"""Scorecard jobs over a folder of tables: the monthly report and each indicator."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from quayside.config import DEFAULT_AS_OF, DEFAULT_REPORT_MONTH, DEFAULT_REPORT_YEAR, DEFAULT_SPAN_FIRST, DEFAULT_SPAN_LAST
from quayside.functions.expressions import month_index
from quayside.operators import as_known
from quayside.operators import scorecard as sc
from quayside.operators.occurrences import current_occurrences, occurrences_in_period as _in_period
from quayside.session import source_folder
from quayside.sinks import scorecards
from quayside.streaming import upserts as streams
from quayside.sources import PoolTables

Y, M = DEFAULT_REPORT_YEAR, DEFAULT_REPORT_MONTH


def _tables(spark: SparkSession, root: str, current_table: str | None) -> PoolTables:
    if current_table is None:
        return PoolTables(spark, root)
    return PoolTables(spark, root, current_ocorrencia=streams.OccurrenceTable(spark, current_table).published())


def worker_scorecard(spark: SparkSession, root: str, year: int = Y, month: int = M,
                     as_of: dt.date = DEFAULT_AS_OF, current_table: str | None = None) -> DataFrame:
    """Monthly scorecard of every active worker.

    ``current_table`` is the folder of a current-occurrence table whose state
    was published; with it the occurrence log is not reduced again.
    """
    return sc.worker_scorecard(_tables(spark, root, current_table), year, month, as_of)


def scorecard_category_summary(spark: SparkSession, root: str, year: int = Y, month: int = M,
                               as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Scorecard totals per worker category, for management."""
    return sc.category_summary(worker_scorecard(spark, root, year, month, as_of))


def active_workers(spark: SparkSession, root: str) -> DataFrame:
    """Workers on the roll and not removed."""
    return sc.active_workers(PoolTables(spark, root).trabalhador)


def occurrences_in_period(spark: SparkSession, root: str, year: int = Y, month: int = M) -> DataFrame:
    """Current occurrence versions that count for the month."""
    return _in_period(current_occurrences(PoolTables(spark, root).ocorrencia), year, month)


def engagement_count(spark: SparkSession, root: str, year: int = Y, month: int = M) -> DataFrame:
    """Engagements per active worker: visible slots on uncancelled requests settled in the month."""
    t = PoolTables(spark, root)
    return sc.engagement_count(t.trabalhador, t.reqfuncao, t.requisicao, year, month)


def sanction_count(spark: SparkSession, root: str, year: int = Y, month: int = M) -> DataFrame:
    """Sanctions per active worker: current occurrences of the month whose kind is a sanction."""
    t = PoolTables(spark, root)
    return sc.sanction_count(t.trabalhador, t.ocorrencia, t.grupo, year, month)


def equipment_sanction_count(spark: SparkSession, root: str, year: int = Y, month: int = M) -> DataFrame:
    """Protective-equipment breaches per active worker in the month."""
    t = PoolTables(spark, root)
    return sc.equipment_sanction_count(t.trabalhador, t.ocorrencia, t.grupo, year, month)


def medical_block_days(spark: SparkSession, root: str, year: int = Y, month: int = M,
                       as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Medical-certificate block days per active worker; open blocks run to ``as_of``."""
    t = PoolTables(spark, root)
    return sc.medical_block_days(t.trabalhador, t.ocorrencia, t.grupo, year, month, as_of)


def qualification_pct(spark: SparkSession, root: str, year: int = Y, month: int = M) -> DataFrame:
    """Qualifications of the month (rounds 1 and 3) per function of the worker's category, in percent."""
    t = PoolTables(spark, root)
    return sc.qualification_pct(t.trabalhador, t.habilitacao, t.funcao, year, month)


def multifunction_list_count(spark: SparkSession, root: str) -> DataFrame:
    """List places in extra-function call rounds per active worker, whatever the month."""
    t = PoolTables(spark, root)
    return sc.multifunction_list_count(t.trabalhador, t.cambios)


def no_show_count(spark: SparkSession, root: str, year: int = Y, month: int = M) -> DataFrame:
    """No-shows per active worker: the month's no-show occurrences paired with their slots."""
    t = PoolTables(spark, root)
    return sc.no_show_count(t.trabalhador, t.ocorrencia, t.reqfuncao, year, month)


def hours_worked(spark: SparkSession, root: str, year: int = Y, month: int = M) -> DataFrame:
    """Hours per active worker: six for every slot settled in the month, hidden and cancelled included."""
    t = PoolTables(spark, root)
    return sc.hours_worked(t.trabalhador, t.reqfuncao, year, month)


def accident_count(spark: SparkSession, root: str, year: int = Y, month: int = M) -> DataFrame:
    """Work accidents per active worker: the month's accident occurrences paired with their slots."""
    t = PoolTables(spark, root)
    return sc.accident_count(t.trabalhador, t.ocorrencia, t.reqfuncao, year, month)


def social_security_leave_count(spark: SparkSession, root: str, year: int = Y, month: int = M) -> DataFrame:
    """Social-security leaves per active worker in the month, counted as occurrences."""
    t = PoolTables(spark, root)
    return sc.social_security_leave_count(t.trabalhador, t.ocorrencia, year, month)


def safety_course_pct(spark: SparkSession, root: str, year: int = Y, month: int = M) -> DataFrame:
    """Enrolments in safety classes starting from the month on, per such class, in percent."""
    t = PoolTables(spark, root)
    return sc.safety_course_pct(t.trabalhador, t.curso, t.curso_turma, t.curso_turma_alunos, year, month)


def scorecard_all_months(spark: SparkSession, root: str, first: tuple[int, int] = DEFAULT_SPAN_FIRST,
                         last: tuple[int, int] = DEFAULT_SPAN_LAST, as_of: dt.date = DEFAULT_AS_OF,
                         folder: str | None = None, current_table: str | None = None) -> DataFrame:
    """Backfill the stored monthly scorecards for a range of months and return those months.

    The table lives in a folder for this source inside ``folder`` (by
    default the session's checkpoint folder).  Each month is its own
    partition, a rerun replaces exactly the months of its range, and only
    these months are returned.
    """
    table = scorecards.scorecard_table(spark, source_folder(spark, folder, "scorecards", root))
    scorecards.backfill(table, _tables(spark, root, current_table), first, last, as_of)
    return table.read(range(month_index(*first), month_index(*last) + 1))


def no_show_rate_by_worker_month(spark: SparkSession, root: str, first: tuple[int, int] = DEFAULT_SPAN_FIRST,
                                 last: tuple[int, int] = DEFAULT_SPAN_LAST) -> DataFrame:
    """Active workers' months with a no-show: engagements, no-shows and no-shows per 100 engagements."""
    return sc.no_show_rates(PoolTables(spark, root), month_index(*first), month_index(*last))


def scorecard_as_known(spark: SparkSession, root: str, pairs: list[tuple[int, int, dt.date]] | None = None) -> DataFrame:
    """Monthly scorecards as they stood at later dates, to explain what was paid and reported then.

    ``pairs`` has (year, month, date); by default every month of the span with the first day of
    every later month.
    """
    pairs = as_known.later_dates(DEFAULT_SPAN_FIRST, DEFAULT_SPAN_LAST) if pairs is None else pairs
    return as_known.scorecard_as_known(PoolTables(spark, root), pairs)
