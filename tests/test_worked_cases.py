"""Hand-worked cases of the pool's rules on small made-up tables (March 2015, as of 2015-10-26)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from quayside import schemas
from quayside.operators import rotation as rot
from quayside.operators import scorecard as sc
from quayside.operators.occurrences import current_occurrences, occurrences_in_period
from quayside.sources import PoolTables

T = dt.datetime
D = dt.date
AS_OF = D(2015, 10, 26)
WORKER = [(1, "Ana", 24, 1, 0)]


def _df(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def _occ(spark, rows):
    """(id, worker, group, slot, start, end) rows, all recorded once."""
    return _df(spark, [(i, m, g, c, s, e, T(2015, 1, 1), None) for i, m, g, c, s, e in rows], schemas.OCORRENCIA)


def _value(df, column):
    return df.collect()[0][column]


def test_active_workers(spark):
    workers = _df(spark, [(1, "a", 24, 1, 0), (2, "b", 24, 1, 1), (3, "c", 24, 0, 0), (4, "d", 24, 1, None)],
                  schemas.TRABALHADOR)
    assert [r.matricula for r in sc.active_workers(workers).collect()] == [1]


def test_occurrence_month_rule(spark):
    kept = [(1, 1, 1, None, T(2015, 3, 5), T(2015, 3, 10)), (2, 1, 1, None, T(2015, 3, 5), None),
            (3, 1, 1, None, T(2015, 4, 10), None)]
    dropped = [(4, 1, 1, None, T(2015, 2, 28), T(2015, 3, 2)), (5, 1, 1, None, T(2015, 2, 28), None),
               (6, 1, 1, None, T(2015, 3, 30), T(2015, 4, 2)), (7, 1, 1, None, T(2015, 3, 30), T(2015, 3, 31, 6))]
    current = current_occurrences(_occ(spark, kept + dropped))
    assert sorted(r.ocorrencia for r in occurrences_in_period(current, 2015, 3).collect()) == [1, 2, 3]


def test_engagements_and_hours(spark):
    workers = _df(spark, WORKER, schemas.TRABALHADOR)
    requests = _df(spark, [(10, D(2015, 3, 2), 1, 0), (11, D(2015, 3, 2), 1, 1)], schemas.REQUISICAO)
    slots = _df(spark, [(1, 10, 5, 1, T(2015, 3, 2, 9), 1), (2, 11, 5, 1, T(2015, 3, 2, 9), 1),
                        (3, 10, 5, 1, T(2015, 3, 2, 9), 0)], schemas.REQFUNCAO)
    assert _value(sc.engagement_count(workers, slots, requests, 2015, 3), "engajamento") == 1
    assert _value(sc.hours_worked(workers, slots, 2015, 3), "horatrabalhadas") == 18
    edge = _df(spark, [(4, 10, 5, 1, T(2015, 3, 31), 1), (5, 10, 5, 1, T(2015, 3, 31, 6), 1)], schemas.REQFUNCAO)
    assert _value(sc.engagement_count(workers, edge, requests, 2015, 3), "engajamento") == 1


def test_flag_counts_and_medical_days(spark):
    workers = _df(spark, WORKER, schemas.TRABALHADOR)
    kinds = _df(spark, [(7, 0, 1, 0, "epi"), (8, 0, 0, 1, "aso")], schemas.GRUPO)
    occ = _occ(spark, [(1, 1, 7, None, T(2015, 3, 3), T(2015, 3, 4))])
    assert _value(sc.sanction_count(workers, occ, kinds, 2015, 3), "punicoes") == 0
    assert _value(sc.equipment_sanction_count(workers, occ, kinds, 2015, 3), "punicoesepi") == 1
    short = _occ(spark, [(1, 1, 8, None, T(2015, 3, 5, 23, 59), T(2015, 3, 6, 0, 1)),
                         (2, 1, 8, None, T(2015, 3, 7, 8), T(2015, 3, 7, 20))])
    assert _value(sc.medical_block_days(workers, short, kinds, 2015, 3, AS_OF), "punicoesaso") == 1
    open_ = _occ(spark, [(1, 1, 8, None, T(2015, 3, 20), None)])
    assert _value(sc.medical_block_days(workers, open_, kinds, 2015, 3, AS_OF), "punicoesaso") == 220
    future = _occ(spark, [(1, 1, 8, None, T(2015, 11, 1), None)])
    assert _value(sc.medical_block_days(workers, future, kinds, 2015, 3, AS_OF), "punicoesaso") == -6


def test_qualification_rate(spark):
    workers = _df(spark, [(1, "a", 24, 1, 0), (2, "b", 28, 1, 0), (3, "c", 43, 1, 0)], schemas.TRABALHADOR)
    functions = _df(spark, [(f, 24, 1, "x") for f in (1, 2, 3)] + [(f, 28, 2, "y") for f in (4, 5)],
                    schemas.FUNCAO)
    quals = _df(spark, [(1, 1, T(2015, 3, 3), 1)] * 2 + [(2, 4, T(2015, 3, 3), 3)] * 4 + [(3, 1, T(2015, 3, 3), 1)],
                schemas.HABILITACAO)
    got = {r.matricula: r.capacitacao for r in sc.qualification_pct(workers, quals, functions, 2015, 3).collect()}
    assert got == {1: Decimal("66.6666"), 2: Decimal("200.0000"), 3: None}


def test_list_places_and_slot_linked_counts(spark):
    workers = _df(spark, WORKER + [(2, "b", 24, 1, 0)], schemas.TRABALHADOR)
    places = _df(spark, [(1, c, 10 + i, 1) for i, c in enumerate((1, 3, 4, 5, None))], schemas.CAMBIOS)
    assert _value(sc.multifunction_list_count(workers.limit(1), places), "listamulti") == 2
    slots = _df(spark, [(100, 10, 5, 2, None, 1), (100, 10, 5, 2, None, 1), (200, 10, 5, 2, None, 1)],
                schemas.REQFUNCAO)
    occ = _occ(spark, [(1, 1, 46, 100, T(2015, 3, 3), None), (2, 1, 46, None, T(2015, 3, 3), None),
                       (3, 1, 45, 200, T(2015, 3, 4), None)])
    no_shows = {r.matricula: r.faltaengajado for r in sc.no_show_count(workers, occ, slots, 2015, 3).collect()}
    accidents = {r.matricula: r.acidentestrabalho for r in sc.accident_count(workers, occ, slots, 2015, 3).collect()}
    assert no_shows == {1: 2, 2: 0} and accidents == {1: 1, 2: 0}
    leave = _occ(spark, [(4, 1, 6, None, T(2015, 3, 1), T(2015, 3, 21))])
    assert _value(sc.social_security_leave_count(workers.limit(1), leave, 2015, 3), "afastamentoinss") == 1


def test_safety_rate(spark):
    workers = _df(spark, WORKER, schemas.TRABALHADOR)
    courses = _df(spark, [(1, 1, "safety"), (2, 2, "other")], schemas.CURSO)
    classes = _df(spark, [(10, 1, D(2015, 2, 20)), (11, 1, D(2015, 3, 10)), (12, 1, D(2015, 6, 10)),
                          (13, 2, D(2015, 4, 1))], schemas.CURSO_TURMA)
    enrolled = _df(spark, [(10, 1), (12, 1)], schemas.CURSO_TURMA_ALUNOS)
    rate = sc.safety_course_pct(workers, courses, classes, enrolled, 2015, 3)
    assert _value(rate, "cursossegtrabalho") == Decimal("50.0000")
    none_later = classes.filter("curso_turma = 10")
    assert _value(sc.safety_course_pct(workers, courses, none_later, enrolled, 2015, 3),
                  "cursossegtrabalho") == Decimal("100.0000")


def test_worker_without_facts_gets_zeros(spark):
    empty = {name: spark.createDataFrame([], schema) for name, schema in schemas.TABLES.items()}
    empty["trabalhador"] = _df(spark, WORKER, schemas.TRABALHADOR)
    empty["funcao"] = _df(spark, [(1, 24, 1, "x")], schemas.FUNCAO)
    empty["curso"] = _df(spark, [(1, 1, "safety")], schemas.CURSO)
    empty["curso_turma"] = _df(spark, [(10, 1, D(2015, 4, 1))], schemas.CURSO_TURMA)
    row = sc.worker_scorecard(PoolTables(spark, None, **empty), 2015, 3, AS_OF).collect()[0]
    counts = [row[c] for c in sc.COUNT_INDICATORS]
    assert counts == [0] * 9 and row.capacitacao == Decimal("0") and row.cursossegtrabalho == Decimal("0")
    assert row.questionario == "?"


def test_queue_order_and_eligibility(spark):
    places = _df(spark, [(1, 1, n, 100 + n) for n in (10, 20, 40)] + [(1, 1, 30, 9), (1, 1, 30, 7)], schemas.CAMBIOS)
    got = [(r.vaga, r.matricula) for r in rot.queue_positions(places, 1, 25).orderBy("vaga").collect()]
    assert got == [(1, 7), (2, 9), (3, 140)]
    single = _df(spark, [(1, 1, n, 100 + n) for n in (10, 20, 30, 40)], schemas.CAMBIOS)
    pointers = _df(spark, [(D(2015, 10, 1), 1, 1, 1, 25, 130)], schemas.AGULHADO)
    n = {r.matricula: r.n for r in rot.vacancy_eligibility(pointers, single, D(2015, 10, 1), 1, 3).collect()}
    assert n[140] == 1 and n[110] == 0 and sum(n.values()) == 2


def test_call_list_from_pointer(spark):
    places = _df(spark, [(1, 1, n, 100 + n) for n in (10, 20, 30, 40)], schemas.CAMBIOS)
    pointers = _df(spark, [(D(2015, 10, 1), 1, 1, 1, 20, 120)], schemas.AGULHADO)
    demand = spark.createDataFrame([(D(2015, 10, 1), 1, 1, 2)], "dia date, periodo int, cambio int, vagas long")
    calls = rot.shift_call_list(demand, pointers, places, D(2015, 10, 1), D(2015, 10, 31)).collect()
    assert sorted((r.vaga, r.matricula) for r in calls) == [(1, 120), (2, 130)]


def test_run_log_keeps_repeated_months(spark, scratch):
    from quayside.sinks import attendance as sink
    log = sink.run_log_table(spark, f"{scratch}/log")
    sink.log_run(log, 2015, 5)
    sink.log_run(log, 2015, 5)
    assert [tuple(r) for r in log.read().collect()] == [(5, 2015), (5, 2015)]


def test_payroll_conversions(spark):
    from quayside.sinks.payroll import indicator_values
    card = _df(spark, [(1, "a", 24, 3, 0, 0, 2, Decimal("66.6666"), 1, 0, 18, 0, 1, Decimal("66.6666"), "?"),
                       (2, "b", 24, 0, 0, 0, 0, None, 0, 0, 0, 0, 0, Decimal("33.3333"), "?")],
               "matricula long, nome string, categoria int, engajamento long, punicoes long, punicoesepi long, "
               "punicoesaso long, capacitacao decimal(19,4), listamulti long, faltaengajado long, "
               "horatrabalhadas long, acidentestrabalho long, afastamentoinss long, "
               "cursossegtrabalho decimal(19,4), questionario string")
    got = {r.matricula: r for r in indicator_values(card).collect()}
    assert got[1].cursosegtrabalho == 67 and got[2].cursosegtrabalho == 33
    assert got[1].questionario == 0 and got[1].capacitacao == Decimal("66.6666") and got[2].capacitacao is None
    assert got[1].punicoesdiasaso == 2 and got[1].hrtrabalhadas == 18 and got[1].diasafastadoinss == 1


def test_percentages_truncate_for_large_denominators(spark):
    from quayside.functions.expressions import truncated_percentage
    df = spark.createDataFrame([(3, 3_000_001), (2, 3), (1, 0)], "n long, d long")
    got = [r[0] for r in df.select(truncated_percentage(F.col("n"), F.col("d"))).collect()]
    assert [None if x is None else str(x) for x in got] == ["0.0000", "66.6666", None]


def test_open_occurrences_keep_fractions_of_a_second(spark):
    from quayside.operators.occurrences import open_occurrences_as_of
    row = (1, 2, 6, dt.datetime(2015, 1, 1), dt.datetime(2015, 1, 2, 12, 0, 0, 250_000))
    df = spark.createDataFrame([row], "ocorrencia long, matricula long, grupo long, inicio timestamp_ntz, termino timestamp_ntz")
    assert open_occurrences_as_of(df, dt.datetime(2015, 1, 2, 12, 0, 0, 500_000)).count() == 0
    assert open_occurrences_as_of(df, dt.datetime(2015, 1, 2, 12)).count() == 1


def test_payroll_keeps_other_months(spark, sf0001, scratch):
    from quayside.plans import scorecard
    from quayside.sinks.payroll import attach_indicators
    card = scorecard.worker_scorecard(spark, sf0001, 2015, 3)
    worker = card.first()
    rows = [(worker.matricula, 2015, 2, 77), (worker.matricula, 2015, 3, 77), (-1, 2015, 3, 77)]
    payroll = spark.createDataFrame(rows, "matricula long, ano int, mes int, engajamento int")
    got = {(r.matricula, r.mes): r.engajamento for r in attach_indicators(payroll, card, 2015, 3, scratch + "/filled").collect()}
    assert got == {(worker.matricula, 2): 77, (worker.matricula, 3): worker.engajamento, (-1, 3): None}
