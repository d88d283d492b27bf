"""Alert streams against plain SQL over the whole tables, in one batch, in many, and with stops between."""

import glob
import os
import shutil
import time

import pytest
from pyspark.sql import functions as F

from oracle import assert_matches
from quayside.plans import plain_sql, streams
from quayside.sources import PoolTables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["missed_shift_alerts", "long_absence_alerts"])
def test_alerts_match_plain_sql(spark, data_root, scratch, name, folder):
    root = f"{data_root}/{folder}"
    assert_matches(getattr(streams, name)(spark, root, folder=scratch), root, plain_sql(name))


def _arrive(df, time_column, cuts, folder):
    """Writes the rows between each two cuts as a file, in order."""
    os.makedirs(folder, exist_ok=True)
    for lo, hi in zip(cuts, cuts[1:]):
        part = df.where((F.col(time_column) >= F.lit(lo)) & (F.col(time_column) < F.lit(hi))).drop("_day")
        part.coalesce(1).write.mode("append").parquet(folder)
        time.sleep(0.01)


@pytest.mark.parametrize("name", ["missed_shift_alerts", "long_absence_alerts"])
def test_small_batches_and_stops_change_nothing(spark, sf0001, scratch, name):
    root = f"{scratch}/pool"
    shutil.copytree(sf0001, root, ignore=lambda _, names: [n for n in names if n in ("reqfuncao.parquet", "frequencia.parquet", "ocorrencia.parquet")])
    os.chmod(root, 0o755)  # the copy has the permissions of the tables' folder, which may be read-only
    t = PoolTables(spark, sf0001)
    days = t.requisicao.select("requisicao", F.col("dia").alias("_day"))
    slots = t.reqfuncao.join(days, "requisicao").select(*t.reqfuncao.columns, "_day")
    sources = (("reqfuncao", slots, "_day"), ("frequencia", t.frequencia, "data"), ("ocorrencia", t.ocorrencia, "registrado"))
    halves = (["2000-01-01", "2014-05-20", "2014-12-01", "2015-02-03"], ["2015-02-03", "2015-08-01", "2015-10-10", "2020-01-01"])
    for k, cuts in enumerate(halves):
        for table, rows, column in sources:
            _arrive(rows, column, cuts, f"{root}/{table}.parquet")
        options = {"finished": bool(k)} if name == "missed_shift_alerts" else {}
        got = getattr(streams, name)(spark, root, folder=f"{scratch}/state", max_files=1, **options)
        assert got.count() > 0
    assert_matches(got, sf0001, plain_sql(name))


@pytest.mark.parametrize("name", ["missed_shift_alerts", "long_absence_alerts"])
def test_only_undecided_rows_wait_for_the_next_batch(spark, sf0001, scratch, name):
    options = {"finished": False} if name == "missed_shift_alerts" else {}
    getattr(streams, name)(spark, sf0001, folder=scratch, **options)
    (waiting,) = glob.glob(f"{scratch}/{name}*/*/waiting")
    last = spark.read.parquet(waiting).where("batch = 0")
    t = PoolTables(spark, sf0001)
    if name == "missed_shift_alerts":
        engaged = t.reqfuncao.where("visualizaquadro = 1 AND matricula IS NOT NULL").join(
            t.requisicao.where("cancelado = 0 AND periodo BETWEEN 1 AND 4"), "requisicao").agg(F.max("dia")).first()[0]
        over = min(engaged, t.frequencia.agg(F.max("data")).first()[0])
        assert last.agg(F.min("dia")).first()[0] == over
    else:
        assert 0 < last.count() < t.ocorrencia.count() / 10
        assert last.where("inicio + INTERVAL 30 DAY < (SELECT max(registrado) FROM {log}) AND ocorrencia IS NOT NULL".format(
            log=f"parquet.`{sf0001}/ocorrencia.parquet`")).count() == 0


def test_small_batches_run_as_many_tasks_as_cores(spark, sf001, scratch):
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        streams.long_absence_alerts(spark, sf001, folder=scratch)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    batches = 2
    assert 0 < len(glob.glob(f"{scratch}/long_absence_alerts*/*/alerts/*.parquet")) <= batches * spark.sparkContext.defaultParallelism
