"""Shared column expressions against plain-Python statements of the same rules, on random batches."""

import calendar
import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quayside.functions.expressions import (
    month_index,
    occurrence_month_span,
    settled_month_index,
    truncated_percentage,
)

moments = st.datetimes(min_value=dt.datetime(2013, 11, 1), max_value=dt.datetime(2016, 2, 28))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**6), st.integers(0, 10**4)), min_size=1, max_size=200))
def test_truncated_percentage(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r.p for r in df.select(truncated_percentage(F.col("n"), F.col("d")).alias("p")).collect()]
    want = [None if d == 0 else Decimal(n * 1_000_000 // d) / Decimal(10_000) for n, d in pairs]
    assert got == want


def _settled(ts: dt.datetime):
    last = dt.datetime(ts.year, ts.month, calendar.monthrange(ts.year, ts.month)[1])
    return month_index(ts.year, ts.month) if ts <= last else None


@settings(max_examples=5, deadline=None)
@given(st.lists(moments, min_size=1, max_size=200))
def test_settled_month(spark, stamps):
    df = spark.createDataFrame([(s,) for s in stamps], "ts timestamp_ntz")
    got = [r.mi for r in df.select(settled_month_index(F.col("ts")).alias("mi")).collect()]
    assert got == [_settled(s) for s in stamps]


def _counts_in(inicio: dt.datetime, termino: dt.datetime | None, year: int, month: int) -> bool:
    start = dt.datetime(year, month, 1)
    end = dt.datetime(year, month, calendar.monthrange(year, month)[1])
    return inicio >= start and (termino is None or termino <= end)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(moments, st.one_of(st.none(), moments)), min_size=1, max_size=100))
def test_occurrence_span_is_the_month_rule(spark, rows):
    first, last = month_index(2014, 1), month_index(2015, 12)
    df = spark.createDataFrame(rows, "inicio timestamp_ntz, termino timestamp_ntz")
    spans = [r.span or [] for r in df.select(
        occurrence_month_span(F.col("inicio"), F.col("termino"), first, last).alias("span")).collect()]
    for (inicio, termino), span in zip(rows, spans):
        want = [m for m in range(first, last + 1) if _counts_in(inicio, termino, m // 12, m % 12 + 1)]
        assert span == want
