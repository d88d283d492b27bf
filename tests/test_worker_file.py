from collections import Counter

import pytest

from oracle import duck_rows
from quayside.operators.worker_file import LISTS
from quayside.plans import analytics
from quayside.sinks.worker_files import worker_file

SOURCES = {
    "reqfuncao": "reqfuncao LEFT JOIN (SELECT requisicao, dia, periodo, cancelado FROM requisicao) USING (requisicao)",
    "curso_turma_alunos": "curso_turma_alunos LEFT JOIN (SELECT curso_turma, inicio, curso FROM curso_turma) USING (curso_turma)",
}


def _nulls_first(entry):
    return [(value is not None, value) for value in entry]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_entry_once_and_in_order(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    table = f"worker_files_{folder.replace('.', '_')}"
    records = analytics.worker_file_export(spark, root, table).collect()
    _, workers = duck_rows(root, "SELECT matricula, nome FROM trabalhador")
    assert Counter((r.matricula, r.nome) for r in records) == Counter(map(tuple, workers))
    for name, (source, fields) in LISTS.items():
        _, rows = duck_rows(root, f"SELECT DISTINCT matricula, {', '.join(fields)} FROM {SOURCES.get(source, source)}")
        expected = {}
        for worker, *entry in rows:
            expected.setdefault(worker, []).append(tuple(entry))
        for r in records:
            assert [tuple(e) for e in r[name]] == sorted(expected.get(r.matricula, []), key=_nulls_first)
    assert worker_file(spark, table, records[0].matricula).collect()[0] == records[0]


def test_one_bucket_is_read(spark, sf0001, capsys):
    analytics.worker_file_export(spark, sf0001, "worker_files_bucketed")
    setting = "spark.sql.sources.bucketing.autoBucketedScan.enabled"
    spark.conf.set(setting, "false")  # plans then list the buckets that a scan selects
    try:
        worker_file(spark, "worker_files_bucketed", 1_000_000).explain("formatted")
    finally:
        spark.conf.unset(setting)
    assert "SelectedBucketsCount: 1 out of 8" in capsys.readouterr().out
