"""Presence records: ingest, the no-show audit and the month close."""

import datetime as dt

from oracle import assert_matches
from quayside import schemas
from quayside.operators import checks
from quayside.plans import analytics, ingest, payroll, plain_sql
from quayside.plans.scorecard import active_workers
from quayside.session import source_folder
from quayside.sinks import month_close as books
from quayside.sources import PoolTables

D = dt.date(2015, 10, 1)


def test_match_plain_sql(spark, odd):
    assert_matches(ingest.ingest_presence(spark, odd), odd, plain_sql("ingest_presence"))
    assert_matches(analytics.no_show_audit(spark, odd), odd, plain_sql("no_show_audit"))


def test_audit_of_each_case_with_every_row_twice(spark):
    slots = [(n, 10, 1, n, None, 1) for n in (1, 2, 3, 4)] + [(5, 10, 1, 5, None, 0), (6, 11, 1, 6, None, 1)]
    requests = [(10, D, 1, 0), (11, D, 1, 1)]
    presence = [(1, 1, D, 1), (2, 2, D, 1), (3, 3, D, 2)]
    no_shows = [(n, n, 46, n, dt.datetime(2015, 10, 1), None, dt.datetime(2015, 10, 2), None) for n in (2, 4)]
    frames = [spark.createDataFrame(rows * 2, schema) for rows, schema in (
        (slots, schemas.REQFUNCAO), (requests, schemas.REQUISICAO), (presence, schemas.FREQUENCIA), (no_shows, schemas.OCORRENCIA))]
    got = sorted(map(tuple, checks.no_show_audit(*frames).collect()))
    assert got == [(2, 2, D, 1, 1, 1), (3, 3, D, 1, 0, 0)]


def test_closing_a_month_fills_only_its_rows(spark, sf0001, scratch):
    tables, as_of = PoolTables(spark, sf0001), dt.date(2015, 10, 26)
    months = [(2015, 1), (2015, 2)]
    kept = books.open_books(spark, scratch + "/books")
    rows = tables.trabalhador.selectExpr("matricula", "explode(array(1, 2)) mes", "2015 ano")
    books.add_payroll(kept, rows, months)

    def filled(month):
        return sorted(map(tuple, kept.payroll.read().where(f"mes = {month}").collect()))

    still_open = filled(1)
    books.close_month(kept, tables, 2015, 2, as_of)
    assert filled(1) == still_open
    closed = filled(2)
    assert sum(row[3] is not None for row in closed) == active_workers(spark, sf0001).count()
    assert len(closed) == len(still_open) == tables.trabalhador.count()
    kept = books.open_books(spark, scratch + "/books")
    books.close_month(kept, tables, 2015, 2, as_of)
    assert filled(2) == closed
    assert kept.log.read().count() == 2
    assert kept.attendance.read().count() == active_workers(spark, sf0001).count() * 28 * 4

    rows.write.parquet(scratch + "/payroll")
    again = payroll.close_months(spark, sf0001, scratch + "/payroll", (2015, 2), as_of, scratch + "/other")
    assert sorted(map(tuple, again.collect())) == closed


def test_neighbouring_months_are_closed_together(spark, sf0001, scratch, monkeypatch):
    tables, as_of, months = PoolTables(spark, sf0001), dt.date(2015, 10, 26), [(2015, 2), (2014, 12), (2015, 1), (2015, 4)]
    rows = tables.trabalhador.selectExpr("matricula", "explode(array((2015, 2), (2014, 12), (2015, 1), (2015, 4))) m")
    rows.selectExpr("matricula", "m.col2 mes", "m.col1 ano").write.parquet(scratch + "/payroll")
    ranges, whole = [], books.attendance_of_tables
    monkeypatch.setattr(books, "attendance_of_tables", lambda t, *days: ranges.append(days) or whole(t, *days))
    together = payroll.close_months(spark, sf0001, scratch + "/payroll", months, as_of, scratch + "/together")
    assert ranges == [(dt.date(2014, 12, 1), dt.date(2015, 2, 28)), (dt.date(2015, 4, 1), dt.date(2015, 4, 30))]

    alone = books.open_books(spark, scratch + "/alone")
    books.add_payroll(alone, spark.read.parquet(scratch + "/payroll"), months)
    for month in months:
        books.close_month(alone, tables, *month, as_of)
    kept = books.open_books(spark, source_folder(spark, scratch + "/together", "month_close", sf0001))
    assert sorted(map(str, together.collect())) == sorted(map(str, alone.payroll.read().collect()))
    for table in ("attendance", "scorecards", "log"):
        one, other = getattr(kept, table).read(), getattr(alone, table).read()
        assert one.count() == other.count() > 0 and one.exceptAll(other).count() == 0, table
