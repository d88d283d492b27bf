"""Structured Streaming jobs that keep keyed result tables up to date.

Each job reads a table as a file stream and turns every micro-batch into keyed rows: partial counts
or occurrence versions.  The rows are only ever appended, so that a batch costs what it holds and
never what is stored already, and they are combined on reading:

* progress lives in the stream's checkpoint folder;
* partial counts carry their batch, and readers count each batch once.  A batch that Spark replays
  after a restart adds the same rows again, which changes nothing;
* occurrence versions need no such mark, since copies of a version are equal.

Late rows need no watermark: a slot settled weeks late adds to its own month, however old.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside import schemas
from quayside.config import RULES, PoolRules
from quayside.operators import rotation as rot
from quayside.operators.monthly import hours_by_worker_month
from quayside.operators.occurrences import current_occurrences
from quayside.sinks.catalog import CatalogTable, MonthlyTable

_BATCH = T.StructField("batch", T.StringType())
HOURS_PARTS = T.StructType([
    T.StructField("matricula", T.LongType()), T.StructField("ano", T.IntegerType()),
    T.StructField("mes", T.IntegerType()), T.StructField("slots", T.LongType()), _BATCH,
])
DEMAND_PARTS = T.StructType([
    T.StructField("dia", T.DateType()), T.StructField("periodo", T.IntegerType()),
    T.StructField("cambio", T.IntegerType()), T.StructField("vagas", T.LongType()), _BATCH,
])


def file_stream(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """A Parquet folder, or a single Parquet file, read as a stream with its declared schema.

    A file stream watches a folder, so a single file is read as its folder
    filtered to that file's name.
    """
    reader = spark.readStream.schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    folder, name = _folder_and_name(spark, path)
    if name is not None:
        reader = reader.option("pathGlobFilter", name)
    return reader.parquet(folder)


def _folder_and_name(spark: SparkSession, path: str) -> tuple[str, str | None]:
    files = spark.read.parquet(path).inputFiles()
    clean = path.rstrip("/")
    if len(files) == 1 and files[0].rstrip("/").endswith(clean.rsplit("/", 1)[-1]) and "/" in clean:
        folder, name = clean.rsplit("/", 1)
        return folder, name
    return path, None


def run_appending_stream(stream: DataFrame, table: CatalogTable, prepare: Callable[[DataFrame], DataFrame],
                         checkpoint: str) -> None:
    """Append what ``prepare`` makes of every micro-batch to ``table``, until the input available now is consumed."""

    def append_batch(rows: DataFrame, batch_id: int) -> None:
        table.append(prepare(rows).withColumn("batch", F.lit(f"{checkpoint}#{batch_id}")))

    writer = stream.writeStream.foreachBatch(append_batch).option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start().awaitTermination()


def _each_batch_once(parts: DataFrame, keys: list[str], count: str) -> DataFrame:
    """``count`` summed by ``keys``, the rows of a replayed batch counting once."""
    # Dealt by the keys alone, both aggregates run without another shuffle.
    once = parts.repartition(*keys).groupBy(*keys, "batch").agg(F.max(count).alias(count))
    return once.groupBy(*keys).agg(F.sum(count).cast("long").alias(count))


# --- hours per worker and month -----------------------------------------------------------------


class RunningHours:
    """Slots and hours per worker and month, added up from the batches stored at ``path``."""

    def __init__(self, spark: SparkSession, path: str, rules: PoolRules = RULES):
        self.parts, self.rules = CatalogTable(spark, path, HOURS_PARTS), rules

    def read(self) -> DataFrame:
        slots = _each_batch_once(self.parts.read(), ["matricula", "ano", "mes"], "slots")
        return slots.withColumn("horas", (F.col("slots") * self.rules.hours_per_slot).cast("long"))


def slot_stream_hours(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                      max_files: int | None = None) -> RunningHours:
    """Keep running slots and hours per worker and month from a stream of settled slots."""
    table = RunningHours(spark, table_path)
    run_appending_stream(file_stream(spark, source, schemas.REQFUNCAO, max_files), table.parts,
                         hours_by_worker_month, checkpoint)
    return table


# --- live demand per day, shift and list --------------------------------------------------------


class LiveDemand:
    """Vacancies per day, shift and list (NULL list is its own key), added up from the batches at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.parts = CatalogTable(spark, path, DEMAND_PARTS)

    def read(self) -> DataFrame:
        return _each_batch_once(self.parts.read(), ["dia", "periodo", "cambio"], "vagas")


def request_stream_demand(spark: SparkSession, source: str, requisicao: DataFrame, funcao: DataFrame,
                          table_path: str, checkpoint: str, categories: Iterable[int] | None = None,
                          max_files: int | None = None) -> LiveDemand:
    """Keep vacancies per day, shift and list from a stream of job slots and the complete request table."""
    table = LiveDemand(spark, table_path)

    def prepare(batch: DataFrame) -> DataFrame:
        return rot.demand_calendar(rot.calendar_slots(requisicao, batch, funcao, categories))

    run_appending_stream(file_stream(spark, source, schemas.REQFUNCAO, max_files), table.parts, prepare, checkpoint)
    return table


# --- current state of every occurrence ----------------------------------------------------------


class OccurrenceTable:
    """The current state of every occurrence, from the versions stored at ``path``.

    :meth:`publish` stores the state as it is now, for jobs that read it many times.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.versions = CatalogTable(spark, f"{path}/versions", schemas.OCORRENCIA)
        self.state = MonthlyTable(spark, f"{path}/state", schemas.OCORRENCIA, F.lit(0))

    def read(self) -> DataFrame:
        """The latest recorded version of every occurrence."""
        return current_occurrences(self.versions.read())

    def add(self, versions: DataFrame) -> None:
        """Append the versions that aren't stored yet."""
        self.versions.append(versions.join(self.versions.read(), ["ocorrencia", "registrado"], "left_anti"))

    def publish(self) -> DataFrame:
        """Store the current state and return it."""
        self.state.write(self.read(), [0])
        return self.published()

    def published(self) -> DataFrame:
        """The state as last published."""
        return self.state.read()


def occurrence_stream_upsert(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                             max_files: int | None = None) -> OccurrenceTable:
    """Keep the current-occurrence table up to date from a stream of occurrence versions."""
    table = OccurrenceTable(spark, table_path)
    run_appending_stream(file_stream(spark, source, schemas.OCORRENCIA, max_files), table.versions,
                         lambda batch: batch, checkpoint)
    return table
