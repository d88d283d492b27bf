"""Month close: a month's attendance, scorecard and payroll indicators, each stored by month.

Every table keeps its months apart.  Each step commits on its own and replaces what an earlier run of
the same months left, so that a close can be repeated, also after a stop at any point, and leaves
other months as they are.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside import schemas
from quayside.functions.expressions import col_month_index, month_first_day, month_index, month_last_day, month_of_index
from quayside.operators.attendance import attendance_of_tables, roll_calls
from quayside.session import work_folder
from quayside.sinks.attendance import log_run, run_log_table
from quayside.sinks.catalog import CatalogTable, MonthlyTable
from quayside.sinks.payroll import with_indicators
from quayside.sinks.scorecards import backfill, row_month, scorecard_table

PAYROLL = T.StructType(
    [T.StructField("matricula", T.LongType()), T.StructField("mes", T.IntegerType()), T.StructField("ano", T.IntegerType())]
    + schemas.PAYROLL_INDICATORS.fields
)

# The attendance of these months is kept in one checkpoint, so many months would need much disk at once.
MONTHS_TOGETHER = 3


@dataclass
class Books:
    """The stored tables that a month close keeps."""

    attendance: MonthlyTable
    scorecards: MonthlyTable
    payroll: MonthlyTable
    log: CatalogTable


def open_books(spark: SparkSession, folder: str) -> Books:
    """The tables in ``folder``, created if absent."""
    return Books(
        MonthlyTable(spark, f"{folder}/attendance", schemas.ATTENDANCE_ROW, col_month_index(F.col("data"))),
        scorecard_table(spark, f"{folder}/scorecards"),
        MonthlyTable(spark, f"{folder}/payroll", PAYROLL, row_month()),
        run_log_table(spark, f"{folder}/runs"),
    )


def add_payroll(books: Books, rows: DataFrame, months: list[tuple[int, int]]) -> None:
    """Store the payroll rows of ``months``; indicator columns that ``rows`` lacks are NULL."""
    typed = [F.col(f.name).cast(f.dataType).alias(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
             for f in PAYROLL.fields]
    books.payroll.write(rows.select(*typed), [month_index(*month) for month in months])


def close_month(books: Books, tables, year: int, month: int, as_of: dt.date) -> None:
    """Store the month's attendance and scorecard, log the run and fill the month's payroll rows."""
    close_months(books, tables, [(year, month)], as_of)


def close_months(books: Books, tables, months: list[tuple[int, int]], as_of: dt.date) -> None:
    """Close ``months`` (year, month), each as :func:`close_month` does.

    Slots and occurrences of all years lie in one table each.  Months that follow one another are
    therefore computed together, so that these tables are read once for all of them.
    """
    work_folder(tables.spark)  # names the checkpoint folder where the session has none
    current = tables.current_occurrences(("matricula", "grupo", "cfuncao", "inicio", "termino")).checkpoint()
    tables = tables.replace(current_ocorrencia=current)
    for together in _neighbours(months):
        first, last = month_of_index(together[0]), month_of_index(together[-1])
        attendance = attendance_of_tables(tables, month_first_day(*first), month_last_day(*last)).checkpoint()
        for index in together:
            books.attendance.write(roll_calls(attendance.where(F.col("mi") == index)), [index], rebalance=False)
        backfill(books.scorecards, tables, first, last, as_of)
    for year, month in months:
        index = month_index(year, month)
        log_run(books.log, year, month)
        filled = with_indicators(books.payroll.read([index]), books.scorecards.read([index]), year, month)
        books.payroll.write(filled, [index])


def _neighbours(months: list[tuple[int, int]]) -> list[list[int]]:
    """The month indices of ``months`` in runs without a gap, none longer than ``MONTHS_TOGETHER``."""
    runs: list[list[int]] = []
    for index in sorted({month_index(*month) for month in months}):
        if runs and runs[-1][-1] == index - 1 and len(runs[-1]) < MONTHS_TOGETHER:
            runs[-1].append(index)
        else:
            runs.append([index])
    return runs
