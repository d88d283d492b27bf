"""Ingest: load the pool's raw tables with their declared schemas, quarantining bad rows.

Every ingest job follows the same shape:

1. read the raw table with its declared schema (a missing column or a
   different type raises :class:`~quayside.sources.tables.SchemaMismatch`);
2. drop stored copies where the table has a key that identifies copies;
3. give each row the first reason it breaks a rule (``reason`` NULL when
   it breaks none);
4. write the loaded rows as the typed table and the rejected rows, with
   their reason, as the quarantine table, both under one run folder laid
   out like the source folder (``<table>.parquet``), so a run folder can be
   read by every job; slots and requests are written in month partitions
   (``calculado_mes``, ``dia_mes``) that month filters prune;
5. return the loaded rows as read back from the typed table.

Repeated keys are found with a grouped count joined back on the key, not
a window, so a key repeated on a huge number of rows is still counted
with partial aggregation.  Reference checks against other tables are
left-anti style joins on distinct key sets.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside import schemas
from quayside.functions.expressions import month_key
from quayside.functions.spreading import deal, tasks_for
from quayside.session import work_folder
from quayside.sources.tables import PoolTables

LOOKUPS = ("funcao", "grupo", "curso", "curso_turma")
FLAG_COLUMNS = {"grupo": ("punicao", "epi", "aso")}


@dataclass
class IngestResult:
    """Where one table's load went, and its loaded and rejected rows as stored."""

    table: str
    loaded_path: str
    quarantine_path: str
    loaded: DataFrame
    rejected: DataFrame


def run_folder(spark: SparkSession, dest: str | None, job: str) -> str:
    """A fresh folder for one run of ``job`` under ``dest`` (or the session's checkpoint folder)."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return work_folder(spark, dest, job, f"run-{stamp}-{uuid.uuid4().hex[:8]}")


def first_reason(*rules: tuple[Column, str]) -> Column:
    """The message of the first rule whose condition is true, else NULL."""
    out = F.lit(None).cast("string")
    for condition, message in reversed(rules):
        out = F.when(F.coalesce(condition, F.lit(False)), F.lit(message)).otherwise(out)
    return out


def repeated_key(df: DataFrame, key: str) -> DataFrame:
    """``df`` with ``key_rows``: how many rows share this row's key."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("key_rows"))
    return df.join(counts, key, "left")


def not_in(df: DataFrame, column: str, keys: DataFrame, flag: str) -> DataFrame:
    """``df`` with boolean ``flag``: ``column`` is not NULL and matches no value of ``keys``."""
    present = keys.select(F.col(keys.columns[0]).alias(column)).filter(F.col(column).isNotNull()).distinct()
    present = present.withColumn(f"_{flag}", F.lit(True))
    return df.join(present, column, "left").withColumn(
        flag, F.col(column).isNotNull() & F.col(f"_{flag}").isNull()
    ).drop(f"_{flag}")


def outside(c: Column, allowed: tuple[int, ...]) -> Column:
    """True when ``c`` is not NULL and not one of ``allowed``."""
    return c.isNotNull() & ~c.isin(*allowed)


def store(df: DataFrame, folder: str, table: str, columns: list[str]) -> IngestResult:
    """Write loaded and rejected rows of ``df`` (classified by ``reason``) and read them back."""
    spark = df.sparkSession
    # Rows are classified once, into storage; what follows only reads the outcome.
    partitions = schemas.MONTH_PARTITIONS.get(table, ())
    sources = [source for _, source in partitions if source not in columns]
    classified_path = f"{folder}/classified/{table}.parquet"
    df.select(*columns, *sources, "reason").write.mode("errorifexists").parquet(classified_path)
    df = spark.read.parquet(classified_path)
    loaded_path = f"{folder}/{table}.parquet"
    quarantine_path = f"{folder}/{table}_quarantine.parquet"
    # One folder per month of each partition's source column, so month and shift jobs read only
    # their months.  Rebalancing brings a month's rows together, so that it gets few files, and splits
    # months that are too large for one task.
    loaded = df.filter(F.col("reason").isNull()).select(
        *columns, *[month_key(F.col(source)).alias(column) for column, source in partitions]
    )
    if partitions:
        loaded = loaded.hint("rebalance", *[column for column, _ in partitions])
    writer = loaded.write.mode("errorifexists")
    if partitions:
        writer = writer.partitionBy(*[column for column, _ in partitions])
    writer.parquet(loaded_path)
    df.filter(F.col("reason").isNotNull()).select(*columns, "reason").write.mode("errorifexists").parquet(
        quarantine_path
    )
    return IngestResult(
        table, loaded_path, quarantine_path,
        spark.read.parquet(loaded_path).select(*columns), spark.read.parquet(quarantine_path),
    )


def _columns(table: str) -> list[str]:
    return [f.name for f in schemas.TABLES[table].fields]


# --- per-table rules ------------------------------------------------------------------------


def classify_lookup(df: DataFrame, table: str) -> DataFrame:
    """Lookup rules: key present and unique; 0/1 flags hold 0, 1 or NULL."""
    key = df.columns[0]
    checked = repeated_key(df, key)
    rules = [
        (F.col(key).isNull(), f"{key} is null"),
        (F.col("key_rows") > 1, f"{key} repeated"),
    ]
    rules += [(outside(F.col(c), (0, 1)), f"{c} is not 0/1") for c in FLAG_COLUMNS.get(table, ())]
    return checked.withColumn("reason", first_reason(*rules))


def classify_workers(trabalhador: DataFrame) -> DataFrame:
    """Worker rules: number present and unique; status flags 0, 1 or NULL."""
    checked = repeated_key(trabalhador, "matricula")
    return checked.withColumn("reason", first_reason(
        (F.col("matricula").isNull(), "matricula is null"),
        (F.col("key_rows") > 1, "matricula repeated"),
        (outside(F.col("efetivo"), (0, 1)), "efetivo is not 0/1"),
        (outside(F.col("excluido"), (0, 1)), "excluido is not 0/1"),
    ))


def classify_requests(requisicao: DataFrame) -> DataFrame:
    """Request rules: id and day present, id unique, shift 1-4 or NULL, cancel code 0, 1 or NULL."""
    checked = repeated_key(requisicao, "requisicao")
    return checked.withColumn("reason", first_reason(
        (F.col("requisicao").isNull(), "requisicao is null"),
        (F.col("dia").isNull(), "dia is null"),
        (F.col("key_rows") > 1, "requisicao repeated"),
        (outside(F.col("periodo"), (1, 2, 3, 4)), "periodo is not 1-4"),
        (outside(F.col("cancelado"), (0, 1)), "cancelado is not 0/1"),
    ))


def classify_slots(reqfuncao: DataFrame, requisicao: DataFrame, funcao: DataFrame) -> DataFrame:
    """One copy per ``cfuncao``; orphans of requests or functions are rejected.

    Each slot carries its request's day (``dia``) for the month partition of the typed table.
    """
    tasks = tasks_for(reqfuncao)
    slots = deal(deal(reqfuncao, tasks, "cfuncao").dropDuplicates(["cfuncao"]), tasks, "requisicao")
    known_requests = requisicao.groupBy("requisicao").agg(F.min("dia").alias("dia")).withColumn(
        "_request", F.lit(True))
    slots = slots.join(known_requests, "requisicao", "left")
    slots = not_in(slots, "funcao", funcao.select("funcao"), "unknown_function")
    return slots.withColumn("reason", first_reason(
        (F.col("_request").isNull(), "requisicao not on file"),
        (F.col("unknown_function"), "funcao not on file"),
    ))


def classify_occurrences(ocorrencia: DataFrame) -> DataFrame:
    """One copy per ``(ocorrencia, registrado)``; versions ending before they start are rejected."""
    versions = ocorrencia.dropDuplicates(["ocorrencia", "registrado"])
    return versions.withColumn("reason", first_reason(
        (F.col("termino") < F.col("inicio"), "termino before inicio"),
    ))


def _unknown_worker(df: DataFrame, trabalhador: DataFrame) -> DataFrame:
    known = trabalhador.select("matricula").filter(F.col("matricula").isNotNull()).distinct()
    return df.join(known.withColumn("_worker", F.lit(True)), "matricula", "left").withColumn(
        "unknown_worker", F.col("_worker").isNull()
    ).drop("_worker")


def classify_qualifications(habilitacao: DataFrame, trabalhador: DataFrame) -> DataFrame:
    """Qualification rules: worker on file; call round at least 1 or NULL."""
    checked = _unknown_worker(habilitacao, trabalhador)
    return checked.withColumn("reason", first_reason(
        (F.col("unknown_worker"), "matricula not on file"),
        (F.col("chamada") < 1, "chamada below 1"),
    ))


def classify_presence(frequencia: DataFrame, trabalhador: DataFrame) -> DataFrame:
    """One copy per presence record; worker on file; shift 1-4."""
    records = deal(frequencia, tasks_for(frequencia), "frequencia").dropDuplicates(["frequencia"])
    checked = _unknown_worker(records, trabalhador)
    return checked.withColumn("reason", first_reason(
        (F.col("unknown_worker"), "matricula not on file"),
        (~F.coalesce(F.col("parede").isin(1, 2, 3, 4), F.lit(False)), "parede is not 1-4"),
    ))


def classify_list_places(cambios: DataFrame, funcao: DataFrame, trabalhador: DataFrame) -> DataFrame:
    """List-place rules: list used by some function; worker on file."""
    lists = funcao.select("cambio").filter(F.col("cambio").isNotNull()).distinct().withColumn("_list", F.lit(True))
    checked = _unknown_worker(cambios.join(lists, "cambio", "left"), trabalhador)
    return checked.withColumn("reason", first_reason(
        (F.col("_list").isNull(), "cambio used by no function"),
        (F.col("unknown_worker"), "matricula not on file"),
    ))


def classify_pointers(agulhado: DataFrame) -> DataFrame:
    """One copy per list, round and roll call; roll call 1-4."""
    pointers = agulhado.dropDuplicates(["data", "parede", "cambio", "chamada"])
    return pointers.withColumn("reason", first_reason(
        (~F.coalesce(F.col("parede").isin(1, 2, 3, 4), F.lit(False)), "parede is not 1-4"),
    ))


def classify_enrolments(curso_turma_alunos: DataFrame, curso_turma: DataFrame, trabalhador: DataFrame) -> DataFrame:
    """Enrolment rules: class on file; worker on file."""
    classes = curso_turma.select("curso_turma").distinct().withColumn("_class", F.lit(True))
    checked = _unknown_worker(curso_turma_alunos.join(classes, "curso_turma", "left"), trabalhador)
    return checked.withColumn("reason", first_reason(
        (F.col("_class").isNull(), "curso_turma not on file"),
        (F.col("unknown_worker"), "matricula not on file"),
    ))


# --- jobs -----------------------------------------------------------------------------------


def _ingest(tables: PoolTables, table: str, classified: DataFrame, dest: str | None) -> IngestResult:
    return store(classified, run_folder(tables.spark, dest, f"ingest_{table}"), table, _columns(table))


def ingest_lookups(tables: PoolTables, dest: str | None = None) -> DataFrame:
    """Load the four lookups; one report row per table: rows read, loaded and rejected."""
    folder = run_folder(tables.spark, dest, "ingest_lookups")
    reports = []
    for table in LOOKUPS:
        raw = getattr(tables, table)
        classified = classify_lookup(raw, table)
        store(classified, folder, table, _columns(table))
        reports.append(
            classified.agg(
                F.count(F.lit(1)).alias("rows_read"),
                F.count_if(F.col("reason").isNull()).alias("rows_loaded"),
                F.count_if(F.col("reason").isNotNull()).alias("rows_rejected"),
            ).select(F.lit(table).alias("table_name"), "rows_read", "rows_loaded", "rows_rejected")
        )
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def ingest_workers(tables: PoolTables, dest: str | None = None) -> DataFrame:
    """Load the worker register; returns the loaded rows as stored."""
    return _ingest(tables, "trabalhador", classify_workers(tables.trabalhador), dest).loaded


def ingest_requests(tables: PoolTables, dest: str | None = None) -> DataFrame:
    """Load labour requests; returns the loaded rows as stored."""
    return _ingest(tables, "requisicao", classify_requests(tables.requisicao), dest).loaded


def ingest_slots(tables: PoolTables, dest: str | None = None) -> DataFrame:
    """Load job slots, one copy per slot, orphans quarantined; returns the loaded rows."""
    classified = classify_slots(tables.reqfuncao, tables.requisicao, tables.funcao)
    return _ingest(tables, "reqfuncao", classified, dest).loaded


def ingest_occurrences(tables: PoolTables, dest: str | None = None) -> DataFrame:
    """Load the occurrence version history; returns the loaded versions."""
    return _ingest(tables, "ocorrencia", classify_occurrences(tables.ocorrencia), dest).loaded


def ingest_qualifications(tables: PoolTables, dest: str | None = None) -> DataFrame:
    """Load qualification records; returns the loaded rows."""
    classified = classify_qualifications(tables.habilitacao, tables.trabalhador)
    return _ingest(tables, "habilitacao", classified, dest).loaded


def ingest_presence(tables: PoolTables, dest: str | None = None) -> DataFrame:
    """Load presence records, one copy each; returns the loaded rows as stored."""
    return _ingest(tables, "frequencia", classify_presence(tables.frequencia, tables.trabalhador), dest).loaded


def ingest_rotation_lists(tables: PoolTables, dest: str | None = None) -> DataFrame:
    """Load rotation list places; returns the loaded rows."""
    classified = classify_list_places(tables.cambios, tables.funcao, tables.trabalhador)
    return _ingest(tables, "cambios", classified, dest).loaded


def ingest_turn_pointers(tables: PoolTables, dest: str | None = None) -> DataFrame:
    """Load turn pointers, one per list, round and roll call; returns the loaded rows."""
    return _ingest(tables, "agulhado", classify_pointers(tables.agulhado), dest).loaded


def ingest_enrolments(tables: PoolTables, dest: str | None = None) -> DataFrame:
    """Load class enrolments; returns the loaded rows."""
    classified = classify_enrolments(tables.curso_turma_alunos, tables.curso_turma, tables.trabalhador)
    return _ingest(tables, "curso_turma_alunos", classified, dest).loaded
