"""Which months late rows change, and how often the slots are read for it."""

import datetime as dt

import pytest

from quayside import schemas
from quayside.functions.expressions import month_index
from quayside.operators.scorecard import months_touched, scorecard_months
from quayside.sources import PoolTables

FIRST, LAST = month_index(2014, 1), month_index(2015, 12)


@pytest.fixture()
def counted(spark, sf0001):
    """Slots that count how often a row of theirs is read."""
    slots, reads = PoolTables(spark, sf0001).reqfuncao, spark.sparkContext.accumulator(0)

    def read(row):
        reads.add(1)
        return row

    return spark.createDataFrame(slots.rdd.map(read), slots.schema), reads, slots.count()


def test_slots_are_read_once_when_every_month_changes(spark, sf0001, counted):
    slots, reads, number = counted
    tables = PoolTables(spark, sf0001)
    months = months_touched(tables.ocorrencia, tables, slots, tables.ocorrencia, FIRST, LAST).collect()
    assert [r.mi for r in months] == list(range(FIRST, LAST + 1))
    assert reads.value == number


def test_scorecards_count_the_slots_in_one_read(spark, sf0001, counted):
    slots, reads, number = counted
    tables = PoolTables(spark, sf0001)
    cards = scorecard_months(tables.replace(reqfuncao=slots), FIRST, LAST, dt.date(2015, 10, 26)).collect()
    assert reads.value == 3 * number  # to count them, for engagements and for the occurrences that name them
    assert sorted(map(str, cards)) == sorted(map(str, scorecard_months(tables, FIRST, LAST, dt.date(2015, 10, 26)).collect()))


def test_months_of_occurrences_that_name_a_late_slot(spark):
    def day(month, number):
        return dt.datetime(2015, month, number)

    def occurrence(number, group, slot, month, worker=1):
        values = {"ocorrencia": number, "matricula": worker, "grupo": group, "cfuncao": slot, "inicio": day(month, 10),
                  "termino": day(month, 12), "registrado": day(month, 12)}
        return tuple(values.get(c) for c in schemas.TABLES["ocorrencia"].fieldNames())

    def slot(number, settled=None):
        return tuple({"cfuncao": number, "calculado": settled}.get(c) for c in schemas.TABLES["reqfuncao"].fieldNames())

    # Occurrence 1 is stored twice, 2 names no slot, 3 is of another kind, 4 has no worker.
    log = [occurrence(1, 46, 7, 3), occurrence(1, 46, 7, 3), occurrence(2, 46, None, 4), occurrence(3, 1, 7, 5), occurrence(4, 45, 8, 6, None)]
    log = spark.createDataFrame(log, schemas.TABLES["ocorrencia"])
    late = spark.createDataFrame([slot(7), slot(7), slot(None), slot(8, day(9, 1)), slot(9, dt.datetime(2016, 2, 1))], schemas.TABLES["reqfuncao"])
    months = months_touched(log, PoolTables(spark, ocorrencia=log), late, log.limit(0), FIRST, LAST).collect()
    assert [r.mi for r in months] == [month_index(2015, m) for m in (3, 6, 9)]
    nothing = months_touched(log, PoolTables(spark, ocorrencia=log), late.limit(0), log.limit(0), FIRST, LAST)
    assert nothing.collect() == []
