"""Alerts raised by streams: engagements nobody turned up for, and absences that go on for long.

Both watch the time in their rows, not the clock.  A day or moment is over once every input has
shown a later one, or once :func:`close_time` says so; rows from before it that still arrive are
ignored.  Every micro-batch is one ordinary Spark job over its rows and those that earlier batches
left waiting.  What is decided becomes an alert, and only what still waits is stored for the next
batch, under this batch's number.  A batch that Spark replays after a restart starts from the same
waiting rows and adds the same rows again, and readers see them once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside import schemas
from quayside.config import RULES, PoolRules
from quayside.functions.spreading import deal, tasks_for
from quayside.sinks.catalog import CatalogTable
from quayside.streaming.upserts import file_stream

MISSED = T.StructType([
    T.StructField("matricula", T.LongType()), T.StructField("dia", T.DateType()),
    T.StructField("periodo", T.IntegerType()), T.StructField("slots", T.LongType()),
])
ABSENCES = T.StructType([
    T.StructField("ocorrencia", T.LongType()), T.StructField("matricula", T.LongType()), T.StructField("grupo", T.LongType()),
    T.StructField("inicio", T.TimestampNTZType()), T.StructField("alerted_at", T.TimestampNTZType()),
])
_BATCH = T.StructField("batch", T.LongType())
# Waiting rows.  One without a worker or occurrence says up to when time is over.
_SHIFTS = T.StructType([
    T.StructField("matricula", T.LongType()), T.StructField("dia", T.DateType()), T.StructField("periodo", T.IntegerType()),
    T.StructField("cfuncao", T.LongType()), T.StructField("present", T.BooleanType()), _BATCH,
])
_VERSIONS = T.StructType([
    T.StructField("ocorrencia", T.LongType()), T.StructField("matricula", T.LongType()), T.StructField("grupo", T.LongType()),
    T.StructField("inicio", T.TimestampNTZType()), T.StructField("termino", T.TimestampNTZType()),
    T.StructField("registrado", T.TimestampNTZType()), _BATCH,
])
_CLOSED = T.StructType([T.StructField("until", T.TimestampNTZType())])


def close_time(spark: SparkSession, closed: str, until: dt.datetime) -> None:
    """Tells the streams that read the folder ``closed`` that nothing from before ``until`` will follow."""
    spark.createDataFrame([(until,)], _CLOSED).coalesce(1).write.mode("append").parquet(closed)


def _with_closings(rows: DataFrame, time: str, closed: str) -> DataFrame:
    """``rows`` and the folder's closing times as rows that are null but for ``time``."""
    spark = rows.sparkSession
    spark.createDataFrame([], _CLOSED).write.mode("append").parquet(closed)  # a stream needs its folder
    closings = spark.readStream.schema(_CLOSED).parquet(closed).select(F.col("until").cast(rows.schema[time].dataType).alias(time))
    return rows.unionByName(closings, allowMissingColumns=True)


def _moment(time: dt.datetime) -> Column:
    return F.lit(time.isoformat(" ")).cast("timestamp_ntz")


def _run(rows: DataFrame, waiting: CatalogTable, step: Callable[[DataFrame, DataFrame, Callable[[DataFrame], None]], None], checkpoint: str) -> None:
    """Takes every micro-batch through ``step``, which gets its rows, the waiting ones and a function that stores those that wait now."""

    def add(new: DataFrame, batch: int) -> None:
        before = waiting.read().where(F.col("batch") == batch - 1).drop("batch")
        step(new, before, lambda now: waiting.append(now.withColumn("batch", F.lit(batch).cast("long"))))

    writer = rows.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start().awaitTermination()


# --- missed shifts ------------------------------------------------------------------------------


def missed_shift_alerts(spark: SparkSession, slots: str, presences: str, requisicao: DataFrame, table: CatalogTable, waiting: str,
                        closed: str, checkpoint: str, max_files: int | None = None, rules: PoolRules = RULES) -> None:
    """Appends an alert to ``table`` for every shift a worker was engaged for without a presence record.

    ``slots`` and ``presences`` are folders read as streams, in any order within a day.  The two are
    matched by worker, day and shift.  An engagement still unmatched when its day is over is missed,
    and both sides of that day are forgotten.  Rows of days not yet over wait in the table at ``waiting``.
    """
    requests = requisicao.filter((F.col("cancelado") == 0) & F.col("periodo").between(1, rules.roll_calls_per_day)).select(
        "requisicao", "dia", "periodo")
    engaged = (
        file_stream(spark, slots, schemas.REQFUNCAO, max_files)
        .filter((F.col("visualizaquadro") == 1) & F.col("matricula").isNotNull())
        .select("matricula", "requisicao", "cfuncao", F.lit(False).alias("present"))
    )
    present = file_stream(spark, presences, schemas.FREQUENCIA, max_files).filter("matricula IS NOT NULL AND data IS NOT NULL").select(
        "matricula", F.col("data").alias("dia"), F.col("parede").alias("periodo"), F.lit(True).alias("present"))
    shift = ["matricula", "dia", "periodo"]
    columns = [*shift, "cfuncao", "present"]

    def over(rows: DataFrame) -> dt.date | None:
        """The first day that isn't over: the last that both inputs have shown, or that of a closing time."""
        latest = rows.groupBy("present").agg(F.max("dia").alias("dia")).collect()
        days = {r.present: r.dia for r in latest if r.dia is not None}
        both = [min(days[True], days[False])] if True in days and False in days else []
        return max(both + [days[None]] if None in days else both, default=None)

    def step(new: DataFrame, before: DataFrame, keep: Callable[[DataFrame], None]) -> None:
        tasks, since = tasks_for(new), over(before)
        dated = deal(new.where("NOT present").drop("dia", "periodo"), tasks, "requisicao").join(requests, "requisicao").select(*columns)
        rows = dated.unionByName(new.where("present IS NULL OR present").select(*columns))
        rows = (rows if since is None else rows.where(F.col("dia") >= F.lit(since))).unionByName(before)
        until = over(rows)
        if until is None:
            keep(rows.distinct())
            return
        past = rows.where(F.col("dia") < F.lit(until))
        missed = past.where("NOT present").join(deal(past.where("present").select(*shift), tasks, *shift), shift, "left_anti")
        table.append(missed.groupBy(*shift).agg(F.count_distinct("cfuncao").alias("slots")))
        mark = spark.createDataFrame([(None, until, None, None, None)], T.StructType(_SHIFTS.fields[:-1]))
        keep(rows.where((F.col("dia") >= F.lit(until)) & F.col("matricula").isNotNull()).distinct().unionByName(mark))

    _run(_with_closings(engaged.unionByName(present, allowMissingColumns=True), "dia", closed), CatalogTable(spark, waiting, _SHIFTS, partition="batch"), step, checkpoint)


# --- long absences ------------------------------------------------------------------------------


def long_absence_alerts(spark: SparkSession, versions: str, grupo: DataFrame, table: CatalogTable, waiting: str, closed: str,
                        checkpoint: str, days: int = 30, max_files: int | None = None, rules: PoolRules = RULES) -> None:
    """Appends an alert to ``table`` for every leave or medical block that has run for ``days`` and isn't over.

    ``versions`` is the occurrence log, a folder read as a stream in order of ``registrado``.  The
    newest version of every pending absence waits in the table at ``waiting``, so the alert comes
    when it is due although nothing new is recorded for it.  An absence recorded late is due at once.
    """
    kinds = grupo.filter("aso = 1").select("grupo").union(spark.range(1).select(F.lit(rules.social_security_group).cast("long"))).distinct()
    columns = [f.name for f in _VERSIONS.fields[:-1]]
    log = file_stream(spark, versions, schemas.OCORRENCIA, max_files).where("ocorrencia IS NOT NULL").select(*columns)
    following = F.lead("registrado").over(Window.partitionBy("ocorrencia").orderBy("registrado"))
    due = F.greatest("registrado", F.col("inicio") + F.make_dt_interval(hours=F.lit(24 * days)))

    def step(new: DataFrame, before: DataFrame, keep: Callable[[DataFrame], None]) -> None:
        since = before.agg(F.max("registrado")).first()[0]
        rows = (new if since is None else new.where(F.col("registrado") >= _moment(since))).unionByName(before)
        until = rows.agg(F.max("registrado")).first()[0]
        if until is None:
            return
        # Spark doesn't merge the partitions of what is persisted, so small batches get one for each core.
        tasks = max(tasks_for(new), new.sparkSession.sparkContext.defaultParallelism)
        # Versions that stand until they are due.  Of copies, all but the last are replaced at once.
        standing = (
            rows.where("ocorrencia IS NOT NULL").repartition(tasks, "ocorrencia")
            .withColumn("replaced", following).withColumn("alerted_at", due)
            .where("matricula IS NOT NULL AND (termino IS NULL OR termino > alerted_at) AND (replaced IS NULL OR alerted_at < replaced)")
            .join(kinds, "grupo", "left_semi")
            .groupBy("ocorrencia").agg(F.min_by(F.struct(*columns[1:], "alerted_at"), "alerted_at").alias("first"))
            .select("ocorrencia", "first.*")
        ).persist()
        # Rows of the latest moment may still follow, so only what was due before it is certain.
        certain = F.col("alerted_at") < _moment(until)
        fresh = standing.join(table.read().select("ocorrencia"), "ocorrencia", "left_anti")
        table.append(fresh.where(certain))
        mark = spark.createDataFrame([(None, None, None, None, None, until)], T.StructType(_VERSIONS.fields[:-1]))
        keep(fresh.where(~certain).select(*columns).unionByName(mark))
        standing.unpersist()

    _run(_with_closings(log, "registrado", closed), CatalogTable(spark, waiting, _VERSIONS, partition="batch"), step, checkpoint)
