"""Scorecards as known at a date equal today's scorecard on tables cut back to that date."""

import datetime as dt
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quayside.operators import scorecard as sc
from quayside.operators.as_known import later_dates, scorecard_as_known
from quayside.plans import scorecard
from quayside.sources import PoolTables


def _as_it_stood(tables, year, month, known_at):
    recorded = F.col("registrado") < F.lit(known_at).cast("timestamp_ntz")
    month_end = sc.month_last_day(year, month)
    newest = F.row_number().over(Window.partitionBy("matricula").orderBy(F.desc("desde"), F.desc("registrado")))
    status = tables.trabalhador_historico.where(recorded & (F.col("desde") <= F.lit(month_end))).withColumn("k", newest).where("k = 1")
    workers = tables.trabalhador.select("matricula", "nome").join(status, "matricula")
    then = tables.replace(ocorrencia=tables.ocorrencia.where(recorded),
                          trabalhador=workers.select("matricula", "nome", "categoria", "efetivo", "excluido"))
    return sc.worker_scorecard(then, year, month, known_at)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_the_scorecard_on_tables_cut_back(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    some = [(2014, 2, dt.date(2014, 3, 1)), (2014, 2, dt.date(2015, 7, 1)), (2015, 3, dt.date(2015, 4, 1)),
            (2015, 3, dt.date(2015, 4, 17)), (2015, 12, dt.date(2016, 1, 1))]
    got = {}
    for r in scorecard.scorecard_as_known(spark, root, some).collect():
        got.setdefault((r.ano, r.mes, r.known_at), []).append(tuple(r)[3:])
    tables = PoolTables(spark, root)
    for pair in some:
        want = sorted(map(tuple, _as_it_stood(tables, *pair).collect()), key=str)
        assert want and sorted(got[pair], key=str) == want, pair


def test_repeated_and_incomplete_occurrences(spark, sf0001):
    tables = PoolTables(spark, sf0001)
    gaps = {"matricula": 11, "grupo": 7, "cfuncao": 5, "termino": 3}
    log = tables.ocorrencia.withColumns({c: F.when(F.col("ocorrencia") % n > 0, F.col(c)) for c, n in gaps.items()})
    tables = tables.replace(ocorrencia=log.unionByName(log), reqfuncao=tables.reqfuncao.unionByName(tables.reqfuncao))
    some = [(2014, 2, dt.date(2015, 7, 1)), (2015, 3, dt.date(2015, 4, 17))]
    rows = scorecard_as_known(tables, some).collect()
    for year, month, known_at in some:
        want = sorted(map(tuple, _as_it_stood(tables, year, month, known_at).collect()), key=str)
        assert want and sorted((tuple(r)[3:] for r in rows if r.known_at == known_at), key=str) == want


def test_counts_are_joined_by_worker_and_month(spark, sf0001, capsys):
    scorecard.scorecard_as_known(spark, sf0001).explain()
    plan = capsys.readouterr().out
    assert re.search(r"Exchange hashpartitioning\(matricula#\w+, mi#\w+, \d+\)", plan)
    assert not re.search(r"Exchange hashpartitioning\(matricula#\w+, mi#\w+, k#\w+", plan)


def test_every_month_with_every_later_one():
    pairs = later_dates((2014, 1), (2015, 12))
    assert len(pairs) == 300 and pairs[0] == (2014, 1, dt.date(2014, 2, 1)) and pairs[-1] == (2015, 12, dt.date(2016, 1, 1))
