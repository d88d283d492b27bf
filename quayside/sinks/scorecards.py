"""Stored monthly scorecards, each month written whole.

The backfill writes every month of a range.  The late refresh works out
which months a batch of late slots and occurrence versions can change
and writes only those anew.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside import schemas
from quayside.functions.expressions import month_index
from quayside.operators import scorecard as sc
from quayside.sinks.catalog import MonthlyTable


def row_month() -> Column:
    """The month index of a row with ``ano`` and ``mes``."""
    return F.col("ano") * 12 + F.col("mes") - 1


def scorecard_table(spark: SparkSession, path: str) -> MonthlyTable:
    """The stored monthly scorecards at ``path``, created if absent."""
    return MonthlyTable(spark, path, schemas.SCORECARD_MONTHLY, row_month())


def backfill(table: MonthlyTable, tables, first: tuple[int, int], last: tuple[int, int], as_of: dt.date) -> None:
    """Compute and store the scorecard of every month from ``first`` to ``last`` (year, month)."""
    lo, hi = month_index(*first), month_index(*last)
    table.write(sc.scorecard_months(tables, lo, hi, as_of), range(lo, hi + 1))


def refresh(table: MonthlyTable, before_ocorrencia: DataFrame, after, late_slots: DataFrame,
            late_versions: DataFrame, first: tuple[int, int], last: tuple[int, int], as_of: dt.date) -> list[int]:
    """Rewrite the stored months that a batch of late rows can change; returns their month indices.

    ``after`` holds the tables with the batch included, ``before_ocorrencia``
    the occurrence log without it.
    """
    lo, hi = month_index(*first), month_index(*last)
    touched = sc.months_touched(before_ocorrencia, after, late_slots, late_versions, lo, hi)
    months = sorted(r.mi for r in touched.collect())
    if months:
        table.write(sc.scorecard_months(after, months[0], months[-1], as_of, months=months), months)
    return months
