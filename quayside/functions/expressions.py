"""Column expressions shared by the reports.

Report periods follow the pool's month rule: a month runs from its first
day at 00:00 to its last day at 00:00, both inclusive, so a time after
midnight on the last day falls in no month.  Occurrences count for a
month when they began on or after its first day and closed by its last
day at 00:00, or are still open; this is deliberately not an overlap
test.  All bounds are written as ``timestamp_ntz`` values so that the
comparison does not depend on the session time zone.
"""

from __future__ import annotations

import calendar
import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def month_first_day(year: int, month: int) -> dt.date:
    """The first day of a month."""
    return dt.date(year, month, 1)


def month_last_day(year: int, month: int) -> dt.date:
    """The last day of a month."""
    return dt.date(year, month, calendar.monthrange(year, month)[1])


def ts_ntz(day: dt.date) -> Column:
    """Midnight of ``day`` as a ``timestamp_ntz`` literal."""
    return F.lit(day).cast("timestamp_ntz")


def month_index(year: int, month: int) -> int:
    """Months since year 0, so that consecutive months differ by one."""
    return year * 12 + month - 1


def month_of_index(index: int) -> tuple[int, int]:
    """``(year, month)`` of a month index."""
    return index // 12, index % 12 + 1


def col_month_index(c: Column) -> Column:
    """Month index of a date or timestamp column."""
    return F.year(c) * 12 + F.month(c) - 1


def index_year(c: Column) -> Column:
    """Year of a month-index column."""
    return F.floor(c / 12).cast("int")


def index_month(c: Column) -> Column:
    """Month (1-12) of a month-index column."""
    return (c % 12 + 1).cast("int")


def settled_month_index(ts: Column) -> Column:
    """Index of the month whose report counts ``ts``; NULL when ts is past the last midnight."""
    last_midnight = F.last_day(ts.cast("date")).cast("timestamp_ntz")
    return F.when(ts <= last_midnight, col_month_index(ts))


def closed_by_month_index(termino: Column) -> Column:
    """First month whose last day at 00:00 is at or after ``termino``."""
    last_midnight = F.last_day(termino.cast("date")).cast("timestamp_ntz")
    return col_month_index(termino) + F.when(termino <= last_midnight, F.lit(0)).otherwise(F.lit(1))


def in_month(ts: Column, year: int, month: int) -> Column:
    """``ts`` between the month's first and last day at 00:00, inclusive."""
    return ts.between(ts_ntz(month_first_day(year, month)), ts_ntz(month_last_day(year, month)))


def occurrence_counts_in_month(inicio: Column, termino: Column, year: int, month: int) -> Column:
    """The scorecard's occurrence rule for one month."""
    start = ts_ntz(month_first_day(year, month))
    end = ts_ntz(month_last_day(year, month))
    return (inicio >= start) & (termino.isNull() | (termino <= end))


def occurrence_month_span(inicio: Column, termino: Column, first_index: int, last_index: int) -> Column:
    """Array of the month indices in [first, last] for which the occurrence counts.

    A month m counts when its first day is at or before ``inicio`` (m is at
    most inicio's month) and ``termino`` is NULL or at most m's last day at
    00:00 (m is at least :func:`closed_by_month_index`).  Open occurrences
    therefore count in every month of the range up to the month they began.
    """
    hi = F.least(col_month_index(inicio), F.lit(last_index))
    lo = F.greatest(
        F.coalesce(closed_by_month_index(termino), F.lit(first_index)), F.lit(first_index)
    )
    return F.when(lo <= hi, F.sequence(lo, hi))


def truncated_percentage(numerator: Column, denominator: Column) -> Column:
    """100 * n / d as DECIMAL(19,4), truncated to four decimals; NULL when d is 0 or NULL.

    Integer arithmetic keeps the truncation exact: 2 of 3 gives 66.6666.
    """
    safe = F.when(denominator != 0, denominator.cast("long"))
    scaled = numerator.cast("long") * F.lit(1_000_000)
    ten_thousandths = ((scaled - scaled % safe) / safe).cast("long")  # divides without a rest
    return (ten_thousandths.cast("decimal(30,0)") * F.lit(Decimal("0.0001"))).cast("decimal(19,4)")


def day_difference(start: Column, end: Column) -> Column:
    """Calendar days from ``start``'s date to ``end``'s date; times of day are ignored."""
    return F.datediff(end.cast("date"), start.cast("date"))


def month_key(c: Column) -> Column:
    """``year * 100 + month`` of a date or timestamp column: the value of a month partition."""
    return (F.year(c) * 100 + F.month(c)).cast("int")


def prune_to_months(df: DataFrame, partition_column: str, first: dt.date, last: dt.date) -> DataFrame:
    """Keep only the month partitions from ``first``'s month to ``last``'s, when ``df`` carries them.

    The caller's own filter on the source column stays exact; this adds the
    implied predicate on the partition column so that the scan skips the
    folders of other months.  Tables without the column are returned as they are.
    """
    if partition_column not in df.columns:
        return df
    lo, hi = first.year * 100 + first.month, last.year * 100 + last.month
    return df.filter(F.col(partition_column).between(lo, hi))

