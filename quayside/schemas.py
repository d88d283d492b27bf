"""Declared schemas of the pool's tables.

Every table is read and written with these types; a stored file whose
columns or types differ is rejected rather than coerced.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_D = T.DateType()
_TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TRABALHADOR = _struct(("matricula", _L), ("nome", _S), ("categoria", _I), ("efetivo", _I), ("excluido", _I))
TRABALHADOR_HISTORICO = _struct(
    ("matricula", _L), ("desde", _D), ("registrado", _TS), ("categoria", _I), ("efetivo", _I), ("excluido", _I),
)
REQUISICAO = _struct(("requisicao", _L), ("dia", _D), ("periodo", _I), ("cancelado", _I))
REQFUNCAO = _struct(
    ("cfuncao", _L), ("requisicao", _L), ("funcao", _L), ("matricula", _L),
    ("calculado", _TS), ("visualizaquadro", _I),
)
FUNCAO = _struct(("funcao", _L), ("categoria", _I), ("cambio", _I), ("descricao", _S))
OCORRENCIA = _struct(
    ("ocorrencia", _L), ("matricula", _L), ("grupo", _L), ("cfuncao", _L),
    ("inicio", _TS), ("termino", _TS), ("registrado", _TS), ("observacao", _S),
)
GRUPO = _struct(("grupo", _L), ("punicao", _I), ("epi", _I), ("aso", _I), ("descricao", _S))
FREQUENCIA = _struct(("frequencia", _L), ("matricula", _L), ("data", _D), ("parede", _I))
HABILITACAO = _struct(("matricula", _L), ("funcao", _L), ("habilitado", _TS), ("chamada", _I))
CAMBIOS = _struct(("cambio", _I), ("chamada", _I), ("numero", _I), ("matricula", _L))
AGULHADO = _struct(
    ("data", _D), ("parede", _I), ("cambio", _I), ("chamada", _I), ("numero", _I), ("matricula", _L),
)
CURSO = _struct(("curso", _L), ("tipocurso", _I), ("descricao", _S))
CURSO_TURMA = _struct(("curso_turma", _L), ("curso", _L), ("inicio", _D))
CURSO_TURMA_ALUNOS = _struct(("curso_turma", _L), ("matricula", _L))

# Attendance: one row per worker, day and roll call; assiduidade is the generated key.
ASSIDUIDADE = T.StructType(
    [T.StructField("assiduidade", _L, False)]
    + _struct(
        ("matricula", _L), ("parede", _I), ("data", _TS), ("situacao", _I),
        ("requisicao", _L), ("observacao", _S),
    ).fields
)
# The attendance columns without the key, as produced by the grid builder.
ATTENDANCE_ROW = _struct(
    ("matricula", _L), ("parede", _I), ("data", _TS), ("situacao", _I),
    ("requisicao", _L), ("observacao", _S),
)
# Monthly attendance run log.
RODA_ASSIDUIDADE = _struct(("mes", _I), ("ano", _I))

# The twelve indicator columns of the holiday and 13th-salary charges table, in order.
PAYROLL_INDICATORS = _struct(
    ("engajamento", _I), ("punicoes", _I), ("punicoesepi", _I), ("punicoesdiasaso", _I),
    ("capacitacao", T.DecimalType(19, 4)), ("listamultif", _I), ("faltastrabalho", _I),
    ("hrtrabalhadas", _I), ("acidentestrabalho", _I), ("diasafastadoinss", _I),
    ("cursosegtrabalho", _I), ("questionario", _I),
)

# Stored monthly scorecards: one row per month and active worker.
SCORECARD_MONTHLY = _struct(
    ("ano", _I), ("mes", _I), ("matricula", _L), ("nome", _S), ("categoria", _I),
    ("engajamento", _L), ("punicoes", _L), ("punicoesepi", _L), ("punicoesaso", _L),
    ("capacitacao", T.DecimalType(19, 4)), ("listamulti", _L), ("faltaengajado", _L),
    ("horatrabalhadas", _L), ("acidentestrabalho", _L), ("afastamentoinss", _L),
    ("cursossegtrabalho", T.DecimalType(19, 4)), ("questionario", _S),
)

TABLES: dict[str, T.StructType] = {
    "trabalhador": TRABALHADOR,
    "trabalhador_historico": TRABALHADOR_HISTORICO,
    "requisicao": REQUISICAO,
    "reqfuncao": REQFUNCAO,
    "funcao": FUNCAO,
    "ocorrencia": OCORRENCIA,
    "grupo": GRUPO,
    "frequencia": FREQUENCIA,
    "habilitacao": HABILITACAO,
    "cambios": CAMBIOS,
    "agulhado": AGULHADO,
    "curso": CURSO,
    "curso_turma": CURSO_TURMA,
    "curso_turma_alunos": CURSO_TURMA_ALUNOS,
}

# Month partitions of the large fact tables as written by ingest, outermost first: partition
# column and the column it is derived from (year * 100 + month).  A slot's ``dia_mes`` is the
# month of its request's day, so both shift jobs (by request day) and monthly reports (by
# settlement) prune.  Readers keep the partition columns a table carries.
MONTH_PARTITIONS: dict[str, tuple[tuple[str, str], ...]] = {
    "reqfuncao": (("dia_mes", "dia"), ("calculado_mes", "calculado")),
    "requisicao": (("dia_mes", "dia"),),
    "frequencia": (("data_mes", "data"),),
}

