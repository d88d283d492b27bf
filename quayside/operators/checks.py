"""Data checks: references that point nowhere and orderings that are ambiguous.

Each check is an anti-join or a grouped distinct count, so it runs as a
shuffle on the checked key with partial aggregation, and returns only
the offending keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.config import RULES, PoolRules
from quayside.functions.spreading import deal, tasks_for


def orphan_occurrence_slots(current: DataFrame, reqfuncao: DataFrame) -> DataFrame:
    """Current occurrences naming a slot that does not exist (NULL slot is not an orphan)."""
    slots = reqfuncao.select("cfuncao")
    return (
        current.filter(F.col("cfuncao").isNotNull())
        .join(slots, "cfuncao", "left_anti")
        .select("ocorrencia", "matricula", "grupo", "cfuncao")
    )


def orphan_slot_requests(reqfuncao: DataFrame, requisicao: DataFrame) -> DataFrame:
    """Request numbers named by slots but not on file, with their slots and distinct workers."""
    return (
        reqfuncao.join(deal(requisicao.select("requisicao"), tasks_for(reqfuncao), "requisicao"), "requisicao", "left_anti")
        .groupBy("requisicao")
        .agg(F.count(F.lit(1)).alias("slots"), F.count_distinct("matricula").alias("workers"))
    )


def list_number_ties(cambios: DataFrame) -> DataFrame:
    """Queue numbers held by two or more distinct workers on one list and call round."""
    return (
        cambios.groupBy("cambio", "chamada", "numero")
        .agg(F.count_distinct("matricula").alias("workers"))
        .filter(F.col("workers") >= 2)
    )


def pointer_consistency(agulhado: DataFrame, cambios: DataFrame) -> DataFrame:
    """Distinct pointers whose worker does not hold the pointed number, with the number's holders."""
    key = ["cambio", "chamada", "numero"]
    holders = cambios.groupBy(*key).agg(F.count_distinct("matricula").alias("holders"))
    held = cambios.select(*key, "matricula")
    pointers = agulhado.select("data", "parede", "cambio", "chamada", "numero", "matricula").distinct()
    return (
        pointers.join(held, key + ["matricula"], "left_anti")
        .join(holders, key, "left")
        .select(
            "data", "parede", "cambio", "chamada", "numero", "matricula",
            F.coalesce(F.col("holders"), F.lit(0)).alias("holders"),
        )
    )


def double_bookings(reqfuncao: DataFrame, requisicao: DataFrame) -> DataFrame:
    """Workers holding two or more distinct slots on live requests of one day and shift."""
    live = requisicao.filter((F.col("cancelado") == 0) & F.col("periodo").isNotNull()).select(
        "requisicao", "dia", "periodo"
    )
    tasks, shift = tasks_for(reqfuncao), ["matricula", "dia", "periodo"]
    held = deal(reqfuncao.filter(F.col("matricula").isNotNull()).select("requisicao", "matricula", "cfuncao"), tasks, "requisicao")
    return (
        deal(held.join(live, "requisicao", "inner").select(*shift, "cfuncao"), tasks, *shift)
        .groupBy(*shift)
        .agg(F.count_distinct("cfuncao").alias("slots"))
        .filter(F.col("slots") >= 2)
    )


def no_show_audit(reqfuncao: DataFrame, requisicao: DataFrame, frequencia: DataFrame, current: DataFrame,
                  rules: PoolRules = RULES) -> DataFrame:
    """Engagements whose presence record and no-shows on file disagree.

    These are visible slots on uncancelled requests whose worker was neither present nor
    recorded as a no-show, or both.  ``current`` holds the current version of every occurrence.
    Repeated rows of any table change nothing.  Columns: ``cfuncao, matricula, dia, periodo,
    present, no_shows``.
    """
    shift = ["matricula", "dia", "periodo"]
    requests = requisicao.filter((F.col("cancelado") == 0) & F.col("periodo").isNotNull()).select(
        "requisicao", "dia", "periodo")
    tasks = tasks_for(reqfuncao)
    seen = deal(frequencia.select("matricula", F.col("data").alias("dia"), F.col("parede").alias("periodo")), tasks, *shift).distinct()
    held = reqfuncao.filter((F.col("visualizaquadro") == 1) & F.col("matricula").isNotNull()).select("cfuncao", "requisicao", "matricula")
    engaged = deal(held, tasks, "requisicao").join(requests, "requisicao", "inner").select("cfuncao", *shift)
    recorded = (
        current.filter((F.col("grupo") == rules.no_show_group) & F.col("cfuncao").isNotNull())
        .groupBy("cfuncao", "matricula")
        .agg(F.count_distinct("ocorrencia").alias("no_shows"))
    )
    checked = (
        deal(engaged, tasks, *shift)
        .join(seen.withColumn("present", F.lit(1)), shift, "left")
        .select("cfuncao", *shift, F.coalesce("present", F.lit(0)).alias("present"))
        .distinct()
    )
    return (
        deal(checked, tasks, "cfuncao", "matricula")
        .join(recorded, ["cfuncao", "matricula"], "left")
        .withColumn("no_shows", F.coalesce("no_shows", F.lit(0)).cast("long"))
        .filter((F.col("present") == 1) == (F.col("no_shows") > 0))
        .select("cfuncao", *shift, "present", "no_shows")
    )


def changed_months(earlier: DataFrame, later: DataFrame, requisicao: DataFrame) -> DataFrame:
    """Months with slots that were added, removed or changed between two loads of the slot table.

    Both loads are reduced to a 64-bit digest for each slot in one shuffle, and only slots whose
    digests differ are joined with their request, for its month.  Copies of a slot and the order of rows
    don't matter.  Slots of requests not on file have NULL ``ano`` and ``mes``.  Columns: ``ano, mes,
    added, removed, changed``.
    """
    columns = sorted(earlier.columns)

    def digests(load: DataFrame, is_later: bool) -> DataFrame:
        # A digest of all columns and of which are null, since a hash skips nulls.
        digest = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])
        return load.select("cfuncao", "requisicao", digest.alias("digest"), F.lit(is_later).alias("later"))

    both = deal(digests(earlier, False).unionByName(digests(later, True)), 2 * tasks_for(later), "cfuncao")
    new, old = F.col("later"), ~F.col("later")
    slots = both.groupBy("cfuncao").agg(*[F.max(F.when(load, F.col(c))).alias(f"{name}_{c}") for name, load in (("old", old), ("new", new)) for c in (
        "digest", "requisicao")]).filter(~F.col("old_digest").eqNullSafe(F.col("new_digest")))
    months = requisicao.select("requisicao", F.year("dia").alias("ano"), F.month("dia").alias("mes"))
    return (
        slots.withColumn("requisicao", F.coalesce("new_requisicao", "old_requisicao"))
        .join(months, "requisicao", "left")
        .groupBy("ano", "mes")
        .agg(F.count_if(F.col("old_digest").isNull()).alias("added"), F.count_if(F.col("new_digest").isNull()).alias("removed"),
             F.count_if(F.col("old_digest").isNotNull() & F.col("new_digest").isNotNull()).alias("changed"))
    )
