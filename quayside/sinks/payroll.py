"""Payroll indicators: the twelve columns of the holiday and 13th-salary charges table.

:func:`add_indicator_columns` alters a catalog table in place.  Columns
are added first and their default set second, so rows already stored
read NULL while rows written later without these columns read 0.

:func:`attach_indicators` fills the columns from a month's scorecard and
writes a new table; the input table is never written over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside import schemas

# Payroll column <- scorecard column, in payroll column order.
SCORECARD_SOURCES = {
    "engajamento": "engajamento",
    "punicoes": "punicoes",
    "punicoesepi": "punicoesepi",
    "punicoesdiasaso": "punicoesaso",
    "capacitacao": "capacitacao",
    "listamultif": "listamulti",
    "faltastrabalho": "faltaengajado",
    "hrtrabalhadas": "horatrabalhadas",
    "acidentestrabalho": "acidentestrabalho",
    "diasafastadoinss": "afastamentoinss",
    "cursosegtrabalho": "cursossegtrabalho",
    "questionario": None,
}


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def add_indicator_columns(spark: SparkSession, table: str) -> DataFrame:
    """Add the twelve nullable indicator columns with default 0 to catalog table ``table``."""
    fields = schemas.PAYROLL_INDICATORS.fields
    added = ", ".join(f"{_quoted(f.name)} {f.dataType.simpleString().upper()}" for f in fields)
    spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({added})")
    for f in fields:
        spark.sql(f"ALTER TABLE {table} ALTER COLUMN {_quoted(f.name)} SET DEFAULT 0")
    return spark.table(table)


def indicator_values(scorecard: DataFrame) -> DataFrame:
    """Scorecard rows converted to the payroll columns: ``matricula`` plus the twelve indicators."""
    values = []
    for f in schemas.PAYROLL_INDICATORS.fields:
        source = SCORECARD_SOURCES[f.name]
        if source is None:
            value = F.lit(0)
        elif f.name == "cursosegtrabalho":
            value = F.round(F.col(source), 0)
        else:
            value = F.col(source)
        values.append(value.cast(f.dataType).alias(f.name))
    return scorecard.select("matricula", *values)


def with_indicators(payroll: DataFrame, scorecard: DataFrame, year: int, month: int) -> DataFrame:
    """Payroll rows with the month's twelve columns filled from its scorecard by ``matricula``.

    Rows of the month without a scorecard row (workers not active) get NULL
    in all twelve.  Rows of other months keep the values they have, or NULL
    where ``payroll`` lacks the column.
    """
    names = [f.name for f in schemas.PAYROLL_INDICATORS.fields]
    base = payroll.drop(*[c for c in names if c in payroll.columns])
    own = (F.col("ano") == year) & (F.col("mes") == month)
    values = indicator_values(scorecard).select("matricula", F.struct(*names).alias("_month"))
    return payroll.join(values, "matricula", "left").select(*base.columns, *[
        F.when(own, F.col("_month")[f.name]).otherwise(
            F.col(f.name).cast(f.dataType) if f.name in payroll.columns else F.lit(None).cast(f.dataType)
        ).alias(f.name)
        for f in schemas.PAYROLL_INDICATORS.fields
    ])


def attach_indicators(payroll: DataFrame, scorecard: DataFrame, year: int, month: int, dest: str) -> DataFrame:
    """Writes :func:`with_indicators` to ``dest``, a new folder, and returns the table there."""
    with_indicators(payroll, scorecard, year, month).write.mode("errorifexists").parquet(dest)
    return payroll.sparkSession.read.parquet(dest)
