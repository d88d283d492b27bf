"""Deal large tables out to more tasks, so that what one task holds doesn't grow with the table.

Spark merges shuffle partitions until there are about as many as cores, whatever a task then has to
sort.  A number given with the rows is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 1_000_000


def tasks_for(*tables: DataFrame, each: int = 1) -> int:
    """How many tasks the rows of ``tables`` need when each becomes up to ``each``; counting a stored table reads no column of it."""
    return sum(table.count() for table in tables) * each // ROWS_PER_TASK + 1


def tasks_for_rows(rows: int) -> int:
    """How many tasks a number of rows needs that is known already."""
    return rows // ROWS_PER_TASK + 1


def deal(rows: DataFrame, tasks: int, *columns: str) -> DataFrame:
    """``rows`` with equal values of ``columns`` in one of ``tasks`` partitions, unless every core gets less than that anyway."""
    if tasks <= rows.sparkSession.sparkContext.defaultParallelism:
        return rows
    return rows.repartition(tasks, *columns)
