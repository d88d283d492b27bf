"""Fatigue and load checks against plain SQL and by their laws."""

import pytest
from pyspark.sql import functions as F

from oracle import assert_matches
from quayside.plans import analytics, plain_sql, stretches
from quayside.sources import PoolTables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rolling_hours_match_plain_sql(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    assert_matches(stretches.rolling_hours_check(spark, root), root, plain_sql("rolling_hours_check"))


def test_changed_months_of_two_loads(spark, odd):
    t = PoolTables(spark, odd)
    slots = t.reqfuncao
    march = t.requisicao.where("year(dia) = 2015 AND month(dia) = 3").select("requisicao")
    without = slots.join(march, "requisicao", "left_anti").select(*slots.columns)
    n = slots.join(march, "requisicao", "left_semi").select("cfuncao").distinct().count()
    months = lambda old, new: [tuple(r) for r in analytics.changed_months(spark, old, new, t.requisicao).collect()]
    assert months(slots, slots.union(slots.limit(50)).repartition(5)) == []
    assert months(without, slots) == [(2015, 3, n, 0, 0)] and months(slots, without) == [(2015, 3, 0, n, 0)]
    hidden = slots.join(march.withColumn("m", F.lit(1)), "requisicao", "left").withColumn(
        "visualizaquadro", F.when(F.col("m").isNull(), F.col("visualizaquadro")).otherwise(F.lit(7))).select(*slots.columns)
    assert months(slots, hidden) == [(2015, 3, 0, 0, n)]
