"""Everything on file about a worker, gathered in one record.

Each table is grouped by worker once, and all groupings share one partitioning by worker number, so
that joining them moves no row again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The lists of a record, with the table each comes from and its fields in order.
LISTS = {
    "status": ("trabalhador_historico", ["desde", "registrado", "categoria", "efetivo", "excluido"]),
    "engagements": (
        "reqfuncao", ["dia", "periodo", "cfuncao", "requisicao", "cancelado", "funcao", "calculado", "visualizaquadro"]),
    "occurrences": ("ocorrencia", ["inicio", "ocorrencia", "registrado", "termino", "grupo", "cfuncao", "observacao"]),
    "presences": ("frequencia", ["data", "parede", "frequencia"]),
    "qualifications": ("habilitacao", ["habilitado", "funcao", "chamada"]),
    "places": ("cambios", ["cambio", "chamada", "numero"]),
    "pointers": ("agulhado", ["data", "parede", "cambio", "chamada", "numero"]),
    "courses": ("curso_turma_alunos", ["inicio", "curso_turma", "curso"]),
}


def worker_files(tables) -> DataFrame:
    """One row per worker: ``matricula, nome`` and the lists of ``LISTS``.

    A list holds each different entry once, sorted by its fields, nulls first; it is empty if there
    is nothing on file.  Requests and classes that are not on file leave their fields null.
    """
    added = {
        "reqfuncao": (tables.requisicao.select("requisicao", "dia", "periodo", "cancelado"), "requisicao"),
        "curso_turma_alunos": (tables.curso_turma.select("curso_turma", "inicio", "curso"), "curso_turma"),
    }
    records = tables.trabalhador.select("matricula", "nome")
    for name, (table, fields) in LISTS.items():
        rows = getattr(tables, table).where("matricula IS NOT NULL")
        if table in added:
            other, key = added[table]
            rows = rows.join(other, key, "left")
        entries = rows.groupBy("matricula").agg(F.sort_array(F.collect_set(F.struct(*fields))).alias(name))
        records = records.join(entries, "matricula", "left").withColumn(name, F.coalesce(name, F.array().cast(entries.schema[name].dataType)))
    return records
