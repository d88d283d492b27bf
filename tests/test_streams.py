import pytest
from pyspark.sql import functions as F

from oracle import assert_matches
from quayside import schemas
from quayside.plans import analytics, plain_sql, rotation, streams
from quayside.sources import PoolTables
from quayside.streaming import upserts


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _shuffled_files(spark, df, folder, parts=5):
    # Rows scattered over several files in random order, so the stream sees many batches out of order.
    df.withColumn("_r", F.rand(7)).orderBy("_r").drop("_r").repartition(parts).write.parquet(folder)
    return folder


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_jobs_match_plain_sql(spark, data_root, scratch, folder):
    root = f"{data_root}/{folder}"
    assert_matches(streams.slot_stream_hours(spark, root, scratch), root, plain_sql("hours_by_worker_month"))
    assert_matches(streams.request_stream_demand(spark, root, scratch), root, plain_sql("shift_demand_calendar"))
    assert_matches(streams.occurrence_stream_upsert(spark, root, scratch), root,
                   plain_sql("occurrence_current_state"))
    assert_matches(streams.occurrence_current_state(spark, root, scratch), root,
                   plain_sql("occurrence_current_state"))


def test_hours_stream_resumes_after_a_stop(spark, sf001, scratch):
    t = PoolTables(spark, sf001)
    staged = _shuffled_files(spark, t.reqfuncao, f"{scratch}/staged", parts=6)
    files = sorted(p for p in spark.read.parquet(staged).inputFiles())
    source, table_path, checkpoint = f"{scratch}/arrivals", f"{scratch}/hours", f"{scratch}/ckpt"
    # The first two files arrive, the job runs and stops; the rest arrive and the job resumes.
    spark.read.parquet(*files[:2]).write.parquet(f"{source}/a")
    upserts.slot_stream_hours(spark, f"{source}/*", table_path, checkpoint, max_files=1)
    spark.read.parquet(*files[2:]).write.parquet(f"{source}/b")
    table = upserts.slot_stream_hours(spark, f"{source}/*", table_path, checkpoint, max_files=1)
    _same(table.read(), analytics.hours_by_worker_month(spark, sf001))
    assert table.parts.read().select("batch").distinct().count() >= 2


def test_replayed_batch_counts_once(spark, sf001, scratch):
    table = upserts.RunningHours(spark, f"{scratch}/hours")
    delta = analytics.hours_by_worker_month(spark, sf001)
    for _ in range(2):
        table.parts.append(delta.withColumn("batch", F.lit("ckpt#0")))
    _same(table.read(), delta)
    table.parts.append(delta.withColumn("batch", F.lit("ckpt#1")))
    _same(table.read(), delta.withColumns({"slots": F.col("slots") * 2, "horas": F.col("horas") * 2}))


def test_occurrence_upsert_in_any_order_and_twice(spark, sf001, scratch):
    t = PoolTables(spark, sf001)
    source = _shuffled_files(spark, t.ocorrencia, f"{scratch}/versions", parts=4)
    table_path = f"{scratch}/current"
    upserts.occurrence_stream_upsert(spark, source, table_path, f"{scratch}/ckpt", max_files=1)
    table = upserts.OccurrenceTable(spark, table_path)
    stored = table.versions.read().count()
    table.add(spark.read.schema(schemas.OCORRENCIA).parquet(source))
    assert table.versions.read().count() == stored
    _same(table.read(), analytics.occurrence_current_state(spark, sf001))


def test_demand_stream_in_batches(spark, sf001, scratch):
    t = PoolTables(spark, sf001)
    source = _shuffled_files(spark, t.reqfuncao, f"{scratch}/slots", parts=3)
    table = upserts.request_stream_demand(spark, source, t.requisicao, t.funcao, f"{scratch}/demand",
                                          f"{scratch}/ckpt", max_files=1)
    _same(table.read(), rotation.shift_demand_calendar(spark, sf001))


def test_scorecard_reads_a_maintained_current_table(spark, sf001, scratch):
    from quayside.plans import scorecard
    streams.occurrence_current_state(spark, sf001, scratch)
    table_path = next(iter(__import__("glob").glob(f"{scratch}/occurrence_current_state/*")))
    with_table = scorecard.worker_scorecard(spark, sf001, current_table=table_path)
    _same(with_table, scorecard.worker_scorecard(spark, sf001))
    plan = with_table._jdf.queryExecution().executedPlan().toString()
    assert "max_by" not in plan
