"""Large tables are dealt out to as many tasks as their rows need, and the results stay the same."""

import pytest
from pyspark.sql import functions as F

from quayside.functions import spreading
from quayside.operators import as_known
from quayside.operators.scorecard import months_touched
from quayside.plans import analytics, ingest, rotation, scorecard, stretches
from quayside.sources import PoolTables


def changed_months(spark, root):
    t = PoolTables(spark, root)
    return analytics.changed_months(spark, t.reqfuncao.where("cfuncao % 7 > 0"), t.reqfuncao, t.requisicao)


def months_of_late_slots(spark, root):
    t = PoolTables(spark, root)
    return months_touched(t.ocorrencia, t, t.reqfuncao.where("cfuncao % 7 > 0"), t.ocorrencia.limit(0), 24168, 24191)


def workers_as_known(spark, root):
    t = PoolTables(spark, root)
    history = t.trabalhador_historico.withColumn("from_k", F.lit(0))
    return as_known.known_workers(history, t.trabalhador, [(24168 + k // 12, 16435, k) for k in range(300)])


JOBS = [
    months_of_late_slots,
    workers_as_known,
    changed_months,
    analytics.accident_rates,
    analytics.double_booking_check,
    stretches.blocked_engagements,
    scorecard.scorecard_all_months,
    scorecard.scorecard_as_known,
    analytics.no_show_audit,
    scorecard.no_show_rate_by_worker_month,
    analytics.management_totals,
    stretches.back_to_back_shifts,
    ingest.ingest_slots,
    rotation.rotation_fairness,
    stretches.rolling_hours_check,
    ingest.ingest_presence,
    analytics.orphan_slot_requests,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_tasks_grow_with_the_rows(spark, sf001, monkeypatch, job):
    def rows():
        return sorted(map(str, job(spark, sf001).collect()))

    kind, numbers = type(spark.range(1)), []
    whole = kind.repartition
    monkeypatch.setattr(kind, "repartition", lambda df, n, *columns: numbers.append(n) or whole(df, n, *columns))
    few = rows()
    assert not numbers
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 5000)
    assert rows() == few
    assert numbers and min(numbers) > 10
