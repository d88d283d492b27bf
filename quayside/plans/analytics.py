"""History-wide analytics and data checks over a folder of tables."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from quayside.config import DEFAULT_AS_OF, DEFAULT_SPAN_FIRST, DEFAULT_SPAN_LAST
from quayside.functions.expressions import month_first_day, month_index, month_last_day, month_of_index
from quayside.operators import checks, monthly
from quayside.operators.occurrences import current_occurrences, open_occurrences_as_of as _open
from quayside.operators.worker_file import worker_files
from quayside.session import work_folder
from quayside.sinks.engagement import EngagementSummaries
from quayside.sinks.worker_files import store_worker_files
from quayside.sources import PoolTables


def hours_by_worker_month(spark: SparkSession, root: str) -> DataFrame:
    """Slots and hours per worker and report month over the whole slot table."""
    return monthly.hours_by_worker_month(PoolTables(spark, root).reqfuncao)


def function_demand_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly demand and fill per job function."""
    t = PoolTables(spark, root)
    return monthly.function_demand_by_month(t.reqfuncao, t.requisicao)


def late_settled_slots(spark: SparkSession, root: str) -> DataFrame:
    """Slots of each month settled in a later month."""
    t = PoolTables(spark, root)
    return monthly.late_settled_slots(t.reqfuncao, t.requisicao)


def occurrences_by_group_month(spark: SparkSession, root: str) -> DataFrame:
    """Current occurrences per kind and month."""
    current = current_occurrences(PoolTables(spark, root).ocorrencia, ("matricula", "grupo", "inicio", "termino"))
    return monthly.occurrences_by_group_month(current)


def engaged_workers_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct engaged workers per function and month."""
    return monthly.engaged_workers_approx(PoolTables(spark, root).reqfuncao)


def month_spans(first: tuple[int, int], last: tuple[int, int]) -> list[tuple[dt.date, dt.date]]:
    """Every span from the first day of a month to the last day of the same or a later month."""
    months = [month_of_index(m) for m in range(month_index(*first), month_index(*last) + 1)]
    return [(month_first_day(*a), month_last_day(*b)) for k, a in enumerate(months) for b in months[k:]]


def engaged_workers_any_range(spark: SparkSession, root: str, spans: Iterable[tuple[dt.date, dt.date]] | None = None,
                              folder: str | None = None) -> DataFrame:
    """Estimated distinct workers engaged in each span of days, by default all spans of whole months.

    ``folder`` keeps the daily summaries: a later run with it reads only the slots of newer days.
    """
    t = PoolTables(spark, root)
    summaries = EngagementSummaries(spark, folder or work_folder(spark, None, "engagement", uuid.uuid4().hex))
    summaries.add_new_days(t.reqfuncao, t.requisicao)
    spans = list(spans) if spans is not None else month_spans(DEFAULT_SPAN_FIRST, DEFAULT_SPAN_LAST)
    return summaries.distinct_workers(spark.createDataFrame(spans, "first_day date, last_day date"))


def hours_quantiles_approx(spark: SparkSession, root: str, first: tuple[int, int] = DEFAULT_SPAN_FIRST,
                           last: tuple[int, int] = DEFAULT_SPAN_LAST) -> DataFrame:
    """Approximate median and 90th percentile of monthly hours per category."""
    t = PoolTables(spark, root)
    return monthly.hours_quantiles_approx(t.trabalhador, t.reqfuncao, first, last)


def safety_class_roster(spark: SparkSession, root: str) -> DataFrame:
    """Workplace-safety classes with their enrolments."""
    t = PoolTables(spark, root)
    return monthly.safety_class_roster(t.curso, t.curso_turma, t.curso_turma_alunos)


def open_occurrences_as_of(spark: SparkSession, root: str,
                           as_of: dt.datetime = dt.datetime.combine(DEFAULT_AS_OF, dt.time())) -> DataFrame:
    """Occurrences in force at a moment, with the days each has run."""
    current = current_occurrences(PoolTables(spark, root).ocorrencia, ("matricula", "grupo", "inicio", "termino"))
    return _open(current, as_of)


def occurrence_current_state(spark: SparkSession, root: str) -> DataFrame:
    """The latest recorded version of every occurrence."""
    return current_occurrences(PoolTables(spark, root).ocorrencia)


def orphan_occurrence_slots(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences naming a slot that does not exist."""
    t = PoolTables(spark, root)
    current = current_occurrences(t.ocorrencia, ("matricula", "grupo", "cfuncao"))
    return checks.orphan_occurrence_slots(current, t.reqfuncao)


def orphan_slot_requests(spark: SparkSession, root: str) -> DataFrame:
    """Slots naming a request not on file, per request number."""
    t = PoolTables(spark, root)
    return checks.orphan_slot_requests(t.reqfuncao, t.requisicao)


def list_number_ties(spark: SparkSession, root: str) -> DataFrame:
    """Queue numbers shared by several workers of one list and round."""
    return checks.list_number_ties(PoolTables(spark, root).cambios)


def pointer_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    """Pointers whose worker does not hold the pointed number."""
    t = PoolTables(spark, root)
    return checks.pointer_consistency(t.agulhado, t.cambios)


def double_booking_check(spark: SparkSession, root: str) -> DataFrame:
    """Workers on two or more slots of one day and shift."""
    t = PoolTables(spark, root)
    return checks.double_bookings(t.reqfuncao, t.requisicao)


def no_show_audit(spark: SparkSession, root: str) -> DataFrame:
    """Missed engagements without a no-show on file, and no-shows of workers who were present."""
    t = PoolTables(spark, root)
    current = current_occurrences(t.ocorrencia, ("matricula", "grupo", "cfuncao"))
    return checks.no_show_audit(t.reqfuncao, t.requisicao, t.frequencia, current)


def management_totals(spark: SparkSession, root: str, first: tuple[int, int] = DEFAULT_SPAN_FIRST,
                      last: tuple[int, int] = DEFAULT_SPAN_LAST) -> DataFrame:
    """Engagements and distinct workers by category, function and month, with all subtotals."""
    t = PoolTables(spark, root)
    return monthly.management_totals(t.trabalhador, t.reqfuncao, t.requisicao, month_index(*first), month_index(*last))


def accident_rates(spark: SparkSession, root: str, as_of: dt.date = dt.date(2015, 12, 31)) -> DataFrame:
    """Accidents and days lost per million hours worked, by function and month."""
    t = PoolTables(spark, root)
    current = current_occurrences(t.ocorrencia, ("grupo", "cfuncao", "inicio", "termino"))
    return monthly.accident_rates(t.reqfuncao, t.requisicao, current, as_of)


def changed_months(spark: SparkSession, earlier: str | DataFrame, later: str | DataFrame, requisicao: DataFrame) -> DataFrame:
    """Months whose job slots differ between two loads, given as Parquet paths or DataFrames."""
    loads = [spark.read.parquet(load) if isinstance(load, str) else load for load in (earlier, later)]
    return checks.changed_months(*loads, requisicao)


def worker_file_export(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Everything on file about each worker, stored so that one worker's record can be fetched alone.

    ``table`` names the new catalog table; :func:`quayside.sinks.worker_files.worker_file` reads a record from it.
    """
    return store_worker_files(worker_files(PoolTables(spark, root)), table or f"worker_files_{uuid.uuid4().hex}")
