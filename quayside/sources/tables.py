"""Read the pool's tables with their declared schemas.

A table lives at ``<root>/<name>.parquet`` (a file or a folder of part
files).  The stored schema is compared with the declared one before any
data is read: a missing column or a different type raises
:class:`SchemaMismatch` instead of being cast silently.  Extra stored
columns are not read, so the scan's ReadSchema holds only what the job
uses once Catalyst prunes columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quayside import schemas
from quayside.operators.occurrences import OCCURRENCE_COLUMNS, current_occurrences


class SchemaMismatch(ValueError):
    """A stored table does not carry the declared columns and types."""


def table_path(root: str, name: str) -> str:
    """Where table ``name`` lives under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(df: DataFrame, declared: T.StructType, name: str) -> DataFrame:
    """Select the declared columns in declared order, failing on any mismatch."""
    stored = {f.name.lower(): f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        got = stored.get(field.name)
        if got is None:
            problems.append(f"missing column {field.name}")
        elif got != field.dataType:
            problems.append(f"{field.name} is {got.simpleString()}, declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))
    keep = [field.name for field in declared.fields]
    keep += [column for column, _ in schemas.MONTH_PARTITIONS.get(name, ()) if column in stored]
    return df.select(*keep)


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one table from ``root`` with its declared schema."""
    declared = schema if schema is not None else schemas.TABLES[name]
    return check_schema(spark.read.parquet(table_path(root, name)), declared, name)


class PoolTables:
    """Lazily loaded, schema-checked tables of one folder.

    ``tables.reqfuncao`` returns the typed DataFrame of ``reqfuncao``;
    overrides passed as keyword arguments replace a table (used to run a
    job on a prepared input, such as one batch of late rows).
    """

    def __init__(self, spark: SparkSession, root: str | None = None, **frames: DataFrame):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(frames)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.TABLES:
            raise AttributeError(name)
        frame = self._frames.get(name)
        if frame is None:
            if self.root is None:
                raise KeyError(f"table {name} has no source")
            frame = read_table(self.spark, self.root, name)
            self._frames[name] = frame
        return frame

    def current_occurrences(self, columns: tuple[str, ...]) -> DataFrame:
        """The current version of every occurrence, with ``columns`` (plus id and ``registrado``).

        When the tables were given a maintained current-occurrence table as
        ``current_ocorrencia`` (for example the table kept by the occurrence
        stream), it is read as it is; otherwise the occurrence log is reduced,
        a full shuffle of the log.
        """
        stored = self._frames.get("current_ocorrencia")
        if stored is None:
            return current_occurrences(self.ocorrencia, columns)
        keep = [c for c in OCCURRENCE_COLUMNS if c in ("ocorrencia", "registrado") or c in columns]
        return stored.select(*keep)

    def replace(self, **frames: DataFrame) -> "PoolTables":
        merged = dict(self._frames)
        merged.update(frames)
        return PoolTables(self.spark, self.root, **merged)
