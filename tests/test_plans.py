"""Physical-plan checks: no Python evaluation, no single-partition shuffle, filters reach the scan."""

import pytest

from quayside.functions.expressions import month_index
from quayside.operators.scorecard import current_spans, slot_facts
from quayside.plans import analytics, rotation, scorecard
from quayside.sources import PoolTables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_month_filter_reaches_the_slot_scan(spark, sf001):
    plan = _plan(scorecard.hours_worked(spark, sf001))
    assert "GreaterThanOrEqual(calculado" in plan and "LessThanOrEqual(calculado" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(analytics.list_number_ties(spark, sf001))
    assert "ReadSchema: struct<cambio:int,chamada:int,numero:int,matricula:bigint>" in plan
    plan = _plan(analytics.hours_by_worker_month(spark, sf001))
    assert "ReadSchema: struct<matricula:bigint,calculado:timestamp_ntz>" in plan


def test_ingested_tables_prune_month_partitions(spark, sf001, scratch):
    import glob
    import os
    import re

    from quayside.plans import ingest
    ingest.ingest_slots(spark, sf001, scratch)
    ingest.ingest_requests(spark, sf001, scratch)
    root = os.path.join(scratch, "pool")
    os.makedirs(root)
    for name, job in (("reqfuncao", "ingest_reqfuncao"), ("requisicao", "ingest_requisicao")):
        run = glob.glob(f"{scratch}/{job}/run-*")[0]
        os.symlink(f"{run}/{name}.parquet", f"{root}/{name}.parquet")
    for name in ("trabalhador", "funcao", "agulhado", "cambios"):
        os.symlink(f"{sf001}/{name}.parquet", f"{root}/{name}.parquet")

    def partition_filters(df):
        return " ".join(re.findall(r"PartitionFilters: \[([^\]]*)\]", _plan(df)))

    assert re.search(r"calculado_mes#\d+ >= 201503\).*calculado_mes#\d+ <= 201503",
                     partition_filters(scorecard.engagement_count(spark, root)))
    march = month_index(2015, 3)
    assert re.search(r"dia_mes#\d+ (IN|INSET|=) ", partition_filters(slot_facts(PoolTables(spark, root), march, march)))
    months = len(glob.glob(f"{root}/requisicao.parquet/dia_mes=*"))
    assert len(glob.glob(f"{root}/requisicao.parquet/dia_mes=*/*.parquet")) <= 2 * months
    shift = partition_filters(rotation.shift_slots(spark, root))
    assert len(re.findall(r"dia_mes#\d+ >= 201510\)", shift)) == 2, shift
    calls = partition_filters(rotation.shift_call_list(spark, root))
    assert len(re.findall(r"dia_mes#\d+ >= 201510\)", calls)) >= 2, calls
    pruned = {tuple(r) for r in scorecard.hours_worked(spark, root).collect()}
    assert len(pruned) == scorecard.hours_worked(spark, sf001).count()
    assert rotation.shift_call_list(spark, root).count() > 0


def test_occurrence_versions_reduce_with_a_hash_aggregate(spark, sf001):
    march = month_index(2015, 3)
    plan = _plan(current_spans(PoolTables(spark, sf001), march, march))
    assert "SortAggregate" not in plan and "max_by" in plan
    assert "max_by" not in _plan(scorecard.worker_scorecard(spark, sf001))  # reduced once, before the report's plan


def test_call_list_scans_the_slots_once(spark, sf001):
    assert _plan(rotation.shift_call_list(spark, sf001)).count("reqfuncao.parquet") == 1
