"""Stored daily summaries of who was engaged, to count distinct workers over any span of days.

A summary is a HyperLogLog sketch of a day's workers, 16 KB at most.  Sketches merge without
counting anyone twice, so a span of days is answered from its summaries alone.  Slots that arrive
late are added as another sketch of their day; slots added twice change nothing.  Engagements
cancelled after their day was summarised stay counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.sinks.catalog import CatalogTable

SUMMARIES = T.StructType([T.StructField("dia", T.DateType()), T.StructField("workers", T.BinaryType())])
#: Binary logarithm of a sketch's registers; the standard error is 1.04 / sqrt(2 ** 14), or 0.8 %.
REGISTERS_LOG2 = 14


class EngagementSummaries:
    """The daily summaries kept at ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self.table = CatalogTable(spark, location, SUMMARIES)

    def add(self, reqfuncao: DataFrame, requisicao: DataFrame) -> None:
        """Summarise the workers on visible slots of live requests, by request day."""
        live = requisicao.where("cancelado = 0").select("requisicao", "dia")
        engaged = reqfuncao.where("visualizaquadro = 1 AND matricula IS NOT NULL").select("requisicao", "matricula")
        self.table.append(engaged.join(live, "requisicao").groupBy("dia").agg(
            F.hll_sketch_agg("matricula", REGISTERS_LOG2).alias("workers")
        ))

    def add_new_days(self, reqfuncao: DataFrame, requisicao: DataFrame) -> None:
        """Summarise only days after the last one stored."""
        last = self.table.read().agg(F.max("dia")).first()[0]
        self.add(reqfuncao, requisicao if last is None else requisicao.where(F.col("dia") > F.lit(last)))

    def distinct_workers(self, spans: DataFrame) -> DataFrame:
        """``first_day, last_day, workers_est`` for every different span, both days included."""
        spans = spans.select("first_day", "last_day").distinct()
        days = spans.where("first_day <= last_day").withColumn("dia", F.explode(F.sequence("first_day", "last_day")))
        merged = days.join(self.table.read(), "dia").groupBy("first_day", "last_day").agg(
            F.hll_sketch_estimate(F.hll_union_agg("workers")).cast("double").alias("workers_est")
        )
        return spans.join(merged, ["first_day", "last_day"], "left").select(
            "first_day", "last_day", F.coalesce("workers_est", F.lit(0.0)).alias("workers_est")
        )
