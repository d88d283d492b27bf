"""Occurrence versions: current state, the month rule and occurrences in force.

The occurrence log keeps every recorded version of an occurrence.  Reports
use the current version: for each ``ocorrencia`` id the row with the
greatest ``registrado`` (rows equal in id and ``registrado`` are copies).
The reduction is one grouped aggregate with partial aggregation before the
shuffle, so an id with many versions never lands whole on one task.  When
the carried columns are all fixed-width (every report), each is taken with
``max_by(column, registrado)``, whose buffers are primitive, so Spark runs a
hash aggregate; carrying the free-text notes needs ``max(struct(...))``,
which Spark runs as a sort aggregate.  Rows equal in id and ``registrado``
are copies, so the per-column picks all come from the same version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.expressions import day_difference, occurrence_counts_in_month

OCCURRENCE_COLUMNS = ("ocorrencia", "matricula", "grupo", "cfuncao", "inicio", "termino", "registrado", "observacao")


def current_occurrences(ocorrencia: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """One row per occurrence id: its latest recorded version.

    ``columns`` limits the carried columns (``ocorrencia`` and
    ``registrado`` are always kept), so the report queries never shuffle
    the free-text notes.
    """
    wanted = [c for c in (columns or OCCURRENCE_COLUMNS) if c not in ("ocorrencia", "registrado")]
    keep = [c for c in OCCURRENCE_COLUMNS if c == "ocorrencia" or c == "registrado" or c in wanted]
    if "observacao" not in wanted:
        picks = [F.max_by(c, "registrado").alias(c) for c in wanted]
        out = ocorrencia.groupBy("ocorrencia").agg(F.max("registrado").alias("registrado"), *picks)
        return out.select(*keep)
    latest = F.max(F.struct("registrado", *wanted)).alias("v")
    out = ocorrencia.groupBy("ocorrencia").agg(latest)
    return out.select("ocorrencia", *[F.col(f"v.{c}").alias(c) for c in keep if c != "ocorrencia"]).select(*keep)


def occurrences_in_period(current: DataFrame, year: int, month: int) -> DataFrame:
    """Current occurrences that count for a month: begun in or after it, closed by its end or open."""
    return current.filter(occurrence_counts_in_month(F.col("inicio"), F.col("termino"), year, month))


def open_occurrences_as_of(current: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Occurrences in force at ``as_of``, with the calendar days each has run."""
    moment = F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    return current.filter(
        (F.col("inicio") <= moment) & (F.col("termino").isNull() | (F.col("termino") > moment))
    ).select(
        "ocorrencia", "matricula", "grupo", "inicio", "termino",
        day_difference(F.col("inicio"), moment).cast("int").alias("dias"),
    )
