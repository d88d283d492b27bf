"""Month close: payroll indicators from the month's scorecard."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.config import DEFAULT_AS_OF
from quayside.functions.expressions import month_index
from quayside.operators import scorecard as sc
from quayside.session import source_folder
from quayside.sinks import month_close as books
from quayside.sinks import payroll
from quayside.sources import PoolTables


def month_close(tables: PoolTables, payroll_rows: DataFrame, year: int, month: int, dest: str,
                as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Compute the month's scorecard and write the payroll with its twelve indicators to ``dest``."""
    return payroll.attach_indicators(payroll_rows, sc.worker_scorecard(tables, year, month, as_of), year, month, dest)


def close_months(spark: SparkSession, root: str, payroll_rows: str, months: list[tuple[int, int]],
                 as_of: dt.date = DEFAULT_AS_OF, folder: str | None = None) -> DataFrame:
    """Close ``months`` (year, month) in turn and return their payroll rows with the twelve indicators.

    ``payroll_rows`` is a Parquet folder with one row (``matricula, mes, ano``) per worker and
    month.  Attendance, scorecards, payroll and run log are kept for this source inside
    ``folder`` (by default the session's checkpoint folder).
    """
    months = [months] if isinstance(months, tuple) else months
    kept = books.open_books(spark, source_folder(spark, folder, "month_close", root))
    wanted = [F.struct(F.lit(year).alias("ano"), F.lit(month).alias("mes")) for year, month in months]
    books.add_payroll(kept, spark.read.parquet(payroll_rows).where(F.struct("ano", "mes").isin(*wanted)), months)
    books.close_months(kept, PoolTables(spark, root), months, as_of)
    return kept.payroll.read([month_index(*month) for month in months])
