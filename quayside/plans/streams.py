"""Streaming and upsert jobs over a folder of tables.

Each job keeps its result table (and, for streams, its checkpoint) in a
folder named after the job and the source it reads, inside ``folder``
(by default the session's checkpoint folder).  Rerunning a job on the
same source resumes from its checkpoint and leaves the same table;
another source gets its own table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.session import source_folder
from quayside.sinks.catalog import CatalogTable
from quayside.sources import PoolTables
from quayside.sources.tables import table_path
from quayside.streaming import alerts, upserts


def slot_stream_hours(spark: SparkSession, root: str, folder: str | None = None,
                      max_files: int | None = None) -> DataFrame:
    """Running slots and hours per worker and month, fed by the slot table read as a stream."""
    source = table_path(root, "reqfuncao")
    base = source_folder(spark, folder, "slot_stream_hours", source)
    table = upserts.slot_stream_hours(spark, source, f"{base}/table", f"{base}/checkpoint", max_files)
    return table.read()


def request_stream_demand(spark: SparkSession, root: str, folder: str | None = None,
                          categories: Iterable[int] | None = None, max_files: int | None = None) -> DataFrame:
    """Live vacancies per day, shift and list, fed by the slot table read as a stream."""
    t = PoolTables(spark, root)
    source = table_path(root, "reqfuncao")
    base = source_folder(spark, folder, "request_stream_demand", source)
    table = upserts.request_stream_demand(spark, source, t.requisicao, t.funcao, f"{base}/table",
                                          f"{base}/checkpoint", categories, max_files)
    return table.read()


def occurrence_stream_upsert(spark: SparkSession, root: str, folder: str | None = None,
                             max_files: int | None = None) -> DataFrame:
    """The current-occurrence table, fed by the occurrence log read as a stream."""
    source = table_path(root, "ocorrencia")
    base = source_folder(spark, folder, "occurrence_stream_upsert", source)
    table = upserts.occurrence_stream_upsert(spark, source, f"{base}/table", f"{base}/checkpoint", max_files)
    return table.read()


def occurrence_current_state(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Upsert the occurrence log into the current-occurrence table and publish its state."""
    source = table_path(root, "ocorrencia")
    table = upserts.OccurrenceTable(spark, source_folder(spark, folder, "occurrence_current_state", source))
    table.add(PoolTables(spark, root).ocorrencia)
    return table.publish()


def missed_shift_alerts(spark: SparkSession, root: str, folder: str | None = None, max_files: int | None = None,
                        finished: bool = True) -> DataFrame:
    """Shifts that a worker was engaged for but has no presence record of, reported once their day is over.

    Slots and presence records are read as streams in order of their day; a rerun goes on where the
    last one stopped.  ``finished`` says that the last day in the tables is over too.
    """
    t = PoolTables(spark, root)
    base = source_folder(spark, folder, "missed_shift_alerts", root)
    table = CatalogTable(spark, f"{base}/alerts", alerts.MISSED)

    def run() -> None:
        alerts.missed_shift_alerts(spark, table_path(root, "reqfuncao"), table_path(root, "frequencia"), t.requisicao, table,
                                   f"{base}/waiting", f"{base}/closings", f"{base}/progress", max_files)

    run()
    if finished:
        last = max(filter(None, (t.requisicao.agg(F.max("dia")).first()[0], t.frequencia.agg(F.max("data")).first()[0])), default=None)
        if last is not None:
            alerts.close_time(spark, f"{base}/closings", dt.datetime.combine(last, dt.time()) + dt.timedelta(days=1))
            run()
    return table.read().distinct()


def long_absence_alerts(spark: SparkSession, root: str, days: int = 30, folder: str | None = None, max_files: int | None = None) -> DataFrame:
    """One alert for every leave or medical block that ran for ``days`` and was still not over.

    The occurrence log is read as a stream in order of its records; time ends with the latest record.
    """
    t = PoolTables(spark, root)
    base = source_folder(spark, folder, f"long_absence_alerts_{days}", root)
    table = CatalogTable(spark, f"{base}/alerts", alerts.ABSENCES)

    def run() -> None:
        alerts.long_absence_alerts(spark, table_path(root, "ocorrencia"), t.grupo, table, f"{base}/waiting", f"{base}/closings",
                                   f"{base}/progress", days, max_files)

    run()
    last = t.ocorrencia.agg(F.max("registrado")).first()[0]
    if last is not None:
        alerts.close_time(spark, f"{base}/closings", last + dt.timedelta(microseconds=1))
    run()
    return table.read().distinct()
