import pytest
from pyspark.sql import functions as F

from oracle import assert_matches
from quayside import schemas
from quayside.plans import ingest, plain_sql
from quayside.sources import ingest as ing
from quayside.sources.tables import SchemaMismatch, check_schema

INGEST_JOBS = [
    "ingest_lookups", "ingest_workers", "ingest_requests", "ingest_slots", "ingest_occurrences",
    "ingest_qualifications", "ingest_rotation_lists", "ingest_turn_pointers", "ingest_enrolments",
]


@pytest.mark.parametrize("name", INGEST_JOBS)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_plain_sql(spark, data_root, scratch, name, folder):
    root = f"{data_root}/{folder}"
    assert_matches(getattr(ingest, name)(spark, root, scratch), root, plain_sql(name))


def test_type_mismatch_fails(spark):
    df = spark.createDataFrame([(1, "a")], "matricula string, nome string")
    with pytest.raises(SchemaMismatch):
        check_schema(df, schemas.TRABALHADOR, "trabalhador")


def test_rejected_rows_carry_reasons(spark, scratch):
    workers = spark.createDataFrame(
        [(1, "a", 24, 1, 0), (1, "b", 24, 1, 0), (None, "c", 24, 1, 0), (2, "d", 24, 7, 0), (3, " e ", None, None, None)],
        schemas.TRABALHADOR,
    )
    result = ing.store(ing.classify_workers(workers), scratch, "trabalhador", [f.name for f in schemas.TRABALHADOR])
    assert [tuple(r) for r in result.loaded.collect()] == [(3, " e ", None, None, None)]
    reasons = sorted(r.reason for r in result.rejected.collect())
    assert reasons == ["efetivo is not 0/1", "matricula is null", "matricula repeated", "matricula repeated"]


def test_loaded_plus_rejected_is_read(spark, sf001, scratch):
    report = ingest.ingest_lookups(spark, sf001, scratch)
    assert report.filter(F.col("rows_read") != F.col("rows_loaded") + F.col("rows_rejected")).count() == 0
    assert sorted(r.table_name for r in report.collect()) == ["curso", "curso_turma", "funcao", "grupo"]
