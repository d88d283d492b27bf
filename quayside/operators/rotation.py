"""Shift rotation: demand per rotation list, whose turn it is, and who is called.

A rotation list (``cambio``) orders its round-1 members by queue number
(``numero``, ties broken by ``matricula``).  At each roll call a pointer
(``agulhado``) names the queue number the call starts from, and the list
fills as many vacancies as there are visible slots on live requests of
its functions.  The call does not wrap round to the start of the list.

Scale notes.  Lists grow with the pool, so nothing here sorts a whole list
in one task or joins every pointer to every member of its list:

* :func:`ranked_list` gives every place its rank in its list in one pass.
  Stored copies of a place are collapsed first, so a place repeated many
  times is one row.  Places are cut into blocks of ``block`` consecutive
  queue numbers; each block is ranked on its own (bounded work per task),
  and the block's offset is the running total of the smaller block
  counts, computed over the tiny table of block sizes.
* A call that starts at queue number ``k`` starts after rank
  ``s = places with numero < k`` (:func:`start_offsets`), so vacancy ``i``
  is rank ``s + i``: the call list is an equi-join on ``(cambio, rank)``
  of the exploded vacancy numbers, never a range join.
* Vacancies are exploded only up to the places left in the queue, which is
  exact: later ranks do not exist.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.config import RULES, PoolRules
from quayside.functions.expressions import prune_to_months

# Queue numbers per ranking block; a block is ranked inside one task.
DEFAULT_BLOCK = 4096


def _categories(categories: Iterable[int] | None, rules: PoolRules) -> list[int]:
    return list(rules.rotating_categories if categories is None else categories)


def rotating_functions(funcao: DataFrame, categories: Iterable[int] | None = None,
                       rules: PoolRules = RULES) -> DataFrame:
    """Functions filled by the given worker categories, with their rotation list."""
    return funcao.filter(F.col("categoria").isin(*_categories(categories, rules))).select("funcao", "cambio")


def listed_functions(funcao: DataFrame) -> DataFrame:
    """Functions on a rotation list, whatever their category."""
    return funcao.filter(F.col("cambio").isNotNull()).select("funcao", "cambio")


def live_requests(requisicao: DataFrame) -> DataFrame:
    """Uncancelled requests that belong to a shift (non-NULL ``periodo``)."""
    return requisicao.filter((F.col("cancelado") == 0) & F.col("periodo").isNotNull()).select(
        "requisicao", "dia", "periodo"
    )


def calendar_slots(requisicao: DataFrame, reqfuncao: DataFrame, funcao: DataFrame,
                   categories: Iterable[int] | None = None, rules: PoolRules = RULES,
                   first: dt.date | None = None, last: dt.date | None = None,
                   every_category: bool = False) -> DataFrame:
    """Visible slots on live requests of the given categories, with day, shift and list.

    Columns: ``dia, periodo, requisicao, cfuncao, funcao, matricula, cambio``.
    Every stored copy of a slot is kept.  ``first`` and ``last`` limit the
    request days (and prune month partitions of the request table).  With
    ``every_category`` the slots are those of every function on a rotation
    list, whatever its category.  The functions table is a small lookup;
    Spark broadcasts it when its measured size is under the broadcast
    threshold and shuffles otherwise.
    """
    if first is not None:
        reqfuncao = prune_to_months(reqfuncao, "dia_mes", first, last)
    slots = reqfuncao.filter(F.col("visualizaquadro") == 1).select(
        "requisicao", "cfuncao", "funcao", "matricula"
    )
    requests = live_requests(requisicao if first is None else
                             prune_to_months(requisicao, "dia_mes", first, last).filter(
                                 F.col("dia").between(F.lit(first), F.lit(last))))
    return (
        slots.join(requests, "requisicao", "inner")
        .join(listed_functions(funcao) if every_category else rotating_functions(funcao, categories, rules),
              "funcao", "inner")
        .select("dia", "periodo", "requisicao", "cfuncao", "funcao", "matricula", "cambio")
    )


def shift_slots(requisicao: DataFrame, reqfuncao: DataFrame, funcao: DataFrame, day: dt.date, shift: int,
                categories: Iterable[int] | None = None, rules: PoolRules = RULES) -> DataFrame:
    """Visible slots on live requests of one day and shift, for the given categories."""
    requests = prune_to_months(requisicao, "dia_mes", day, day).filter(
        (F.col("dia") == F.lit(day)) & (F.col("periodo") == shift) & (F.col("cancelado") == 0)
    ).select("requisicao")
    return (
        prune_to_months(reqfuncao, "dia_mes", day, day)
        .filter(F.col("visualizaquadro") == 1)
        .join(requests, "requisicao", "inner")
        .join(rotating_functions(funcao, categories, rules), "funcao", "inner")
        .select("requisicao", "cfuncao", "funcao", "matricula", "cambio")
    )


def shift_demand(slots: DataFrame) -> DataFrame:
    """Vacancies per rotation list: slots counted per ``cambio`` (NULL list is one row)."""
    return slots.groupBy("cambio").agg(F.count(F.lit(1)).alias("vagas"))


def demand_calendar(slots: DataFrame) -> DataFrame:
    """Vacancies per day, shift and list from :func:`calendar_slots`."""
    return slots.groupBy("dia", "periodo", "cambio").agg(F.count(F.lit(1)).alias("vagas"))


def round_pointers(agulhado: DataFrame, rules: PoolRules = RULES) -> DataFrame:
    """Pointers of the main call round."""
    return agulhado.filter(F.col("chamada") == rules.rotation_call_round)


def turn_pointer(agulhado: DataFrame, demand: DataFrame, day: dt.date, shift: int,
                 rules: PoolRules = RULES) -> DataFrame:
    """Round-1 pointers at one roll call of the lists that have demand."""
    lists = demand.filter(F.col("cambio").isNotNull()).select("cambio")
    return (
        round_pointers(agulhado, rules)
        .filter((F.col("data") == F.lit(day)) & (F.col("parede") == shift))
        .join(lists, "cambio", "left_semi")
        .select("cambio", "numero", "matricula")
    )


def turn_pointer_calendar(agulhado: DataFrame, demand: DataFrame, rules: PoolRules = RULES) -> DataFrame:
    """Round-1 pointers of every roll call whose list has demand in that day and shift."""
    lists = demand.filter(F.col("cambio").isNotNull()).select(
        F.col("dia").alias("data"), F.col("periodo").alias("parede"), "cambio"
    )
    return (
        round_pointers(agulhado, rules)
        .join(lists, ["data", "parede", "cambio"], "left_semi")
        .select("data", "parede", "cambio", "numero", "matricula")
    )


# --- queue ranking ----------------------------------------------------------------------------


def list_places(cambios: DataFrame, rules: PoolRules = RULES) -> DataFrame:
    """Places in the main call round (NULL ``chamada`` excluded)."""
    return cambios.filter(F.col("chamada") == rules.rotation_call_round).select("cambio", "numero", "matricula")


def _collapsed_blocks(places: DataFrame, block: int) -> DataFrame:
    """Distinct places with their number of stored copies ``c`` and their block ``blk``."""
    return (
        places.groupBy("cambio", "numero", "matricula")
        .agg(F.count(F.lit(1)).alias("c"))
        .withColumn("blk", F.floor(F.col("numero") / block))
    )


def ranked_list(places: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Every place with its 1-based rank ``r`` in its list, by numero then matricula.

    Identical rows take consecutive ranks.  Copies are collapsed before
    ranking (a place stored many times is one row in the window) and
    expanded back into their consecutive ranks afterwards.  Columns:
    ``cambio, numero, matricula, r``.
    """
    blocked = _collapsed_blocks(places, block)
    sizes = blocked.groupBy("cambio", "blk").agg(F.sum("c").alias("size"))
    running = Window.partitionBy("cambio").orderBy("blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "cambio", "blk", F.coalesce(F.sum("size").over(running), F.lit(0)).alias("offset")
    )
    before = Window.partitionBy("cambio", "blk").orderBy("numero", "matricula").rowsBetween(
        Window.unboundedPreceding, -1
    )
    first = F.col("offset") + F.coalesce(F.col("earlier"), F.lit(0)) + 1
    return (
        blocked.withColumn("earlier", F.sum("c").over(before))
        .join(offsets, ["cambio", "blk"], "inner")
        .select("cambio", "numero", "matricula",
                F.explode(F.sequence(first, first + F.col("c") - 1)).alias("r"))
    )


def list_lengths(places: DataFrame) -> DataFrame:
    """Places per list."""
    return places.groupBy("cambio").agg(F.count(F.lit(1)).alias("length"))


def start_offsets(starts: DataFrame, places: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """For distinct ``(cambio, numero)`` starts: ``s`` = places of the list with a smaller numero.

    The first place at or after the start has rank ``s + 1``.  Only the
    start's own block is scanned place by place; earlier blocks enter
    through a running sum of block sizes, in a window over one list's
    blocks and starts (bounded by the list's number range and the
    calendar, not by the pool).
    """
    starts = starts.select("cambio", F.col("numero").alias("k")).distinct().withColumn(
        "blk", F.floor(F.col("k") / block)
    )
    blocked = _collapsed_blocks(places, block)
    sizes = blocked.groupBy("cambio", "blk").agg(F.sum("c").alias("size"))
    # Places in earlier blocks: a running sum over the list's block sizes with the starts slotted in
    # ahead of their own block, so no start is paired with every block of its list.
    markers = starts.select("cambio", "blk", "k", F.lit(0).alias("kind"), F.lit(0).cast("long").alias("size"))
    blocks = sizes.select("cambio", "blk", F.lit(None).cast("int").alias("k"), F.lit(1).alias("kind"),
                          F.col("size").cast("long").alias("size"))
    running = Window.partitionBy("cambio").orderBy("blk", "kind").rowsBetween(Window.unboundedPreceding, 0)
    before_block = (
        markers.unionByName(blocks)
        .withColumn("before", F.sum("size").over(running))
        .filter(F.col("kind") == 0)
        .select("cambio", "k", "before")
    )
    inside_block = (
        starts.join(blocked, ["cambio", "blk"], "inner")
        .filter(F.col("numero") < F.col("k"))
        .groupBy("cambio", "k")
        .agg(F.sum("c").alias("inside"))
    )
    return (
        starts.join(before_block, ["cambio", "k"], "left")
        .join(inside_block, ["cambio", "k"], "left")
        .select(
            "cambio", F.col("k").alias("numero"),
            (F.coalesce(F.col("before"), F.lit(0)) + F.coalesce(F.col("inside"), F.lit(0))).alias("s"),
        )
    )


def queue_positions(cambios: DataFrame, cambio: int, from_numero: int, rules: PoolRules = RULES) -> DataFrame:
    """A list's round-1 members from ``from_numero`` on, numbered 1, 2, ... without wrapping."""
    places = list_places(cambios, rules).filter(
        (F.col("cambio") == cambio) & (F.col("numero") >= from_numero)
    )
    ranked = ranked_list(places)
    return ranked.select(F.col("r").alias("vaga"), "matricula", "numero")


def called_places(calls: DataFrame, places: DataFrame, block: int = DEFAULT_BLOCK,
                  starts: DataFrame | None = None) -> DataFrame:
    """Places within the vacancies of each call.

    ``calls`` has ``cambio``, ``numero`` (the start) and ``vagas`` plus any
    key columns; the result adds ``vaga`` (1..) and the called place's
    ``matricula`` and ``numero`` (as ``place_numero``) for every vacancy
    the queue can fill.  ``starts`` may name a table of few rows that holds
    every start, so that ``calls`` is computed once.
    """
    offsets = start_offsets((calls if starts is None else starts).select("cambio", "numero"), places, block)
    lengths = list_lengths(places)
    sized = (
        calls.join(offsets, ["cambio", "numero"], "inner")
        .join(lengths, "cambio", "inner")
        .withColumn("fill", F.least(F.col("vagas").cast("long"), F.col("length") - F.col("s")))
        .filter(F.col("fill") > 0)
    )
    wanted = sized.withColumn("vaga", F.explode(F.sequence(F.lit(1).cast("long"), F.col("fill")))).withColumn(
        "r", F.col("s") + F.col("vaga")
    )
    ranked = ranked_list(places, block).select(
        "cambio", "r", F.col("matricula").alias("place_matricula"), F.col("numero").alias("place_numero")
    )
    return wanted.join(ranked, ["cambio", "r"], "inner").drop("r", "s", "length", "fill")


def vacancy_eligibility(agulhado: DataFrame, cambios: DataFrame, day: dt.date, shift: int, vagas: int,
                        rules: PoolRules = RULES) -> DataFrame:
    """For each round-1 pointer of a roll call and each member of its list: places held among the first ``vagas``."""
    starts = (
        round_pointers(agulhado, rules)
        .filter((F.col("data") == F.lit(day)) & (F.col("parede") == shift))
        .select("cambio", "numero")
        .distinct()
    )
    places = list_places(cambios, rules)
    members = places.select("cambio", "matricula").distinct()
    probes = starts.join(members, "cambio", "inner")
    held = (
        called_places(starts.withColumn("vagas", F.lit(vagas)), places)
        .groupBy("cambio", "numero", F.col("place_matricula").alias("matricula"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return probes.join(held, ["cambio", "numero", "matricula"], "left").select(
        "cambio", "numero", "matricula", F.lit(vagas).cast("int").alias("vagas"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )


def shift_call_list(demand: DataFrame, agulhado: DataFrame, cambios: DataFrame, first: dt.date, last: dt.date,
                    rules: PoolRules = RULES) -> DataFrame:
    """Workers within each list's vacancies for every shift of a date range.

    ``demand`` is :func:`demand_calendar` output.  Columns:
    ``dia, periodo, cambio, vaga, matricula, numero``.
    """
    if last < first:
        raise ValueError("the last day precedes the first")
    in_range = F.col("dia").between(F.lit(first), F.lit(last)) & F.col("periodo").between(1, rules.roll_calls_per_day)
    pointers = (
        round_pointers(agulhado, rules)
        .filter(F.col("data").between(F.lit(first), F.lit(last)))
        .select(F.col("data").alias("dia"), F.col("parede").alias("periodo"), "cambio", "numero")
        .distinct()
    )
    calls = demand.filter(in_range & F.col("cambio").isNotNull()).join(
        pointers, ["dia", "periodo", "cambio"], "inner"
    )
    return called_places(calls, list_places(cambios, rules), starts=pointers).select(
        "dia", "periodo", "cambio", "vaga", F.col("place_matricula").alias("matricula"),
        F.col("place_numero").alias("numero"),
    )


def call_list_uptake(call_list: DataFrame, slots: DataFrame) -> DataFrame:
    """Marks each called worker with ``engaged = 1`` when the worker took a slot of that list in that shift.

    ``slots`` are the visible slots on live requests of every function on a
    list (:func:`calendar_slots` with ``every_category``).
    """
    taken = (
        slots.filter(F.col("matricula").isNotNull())
        .select("dia", "periodo", "cambio", "matricula")
        .distinct()
        .withColumn("engaged", F.lit(1))
    )
    return call_list.join(taken, ["dia", "periodo", "cambio", "matricula"], "left").select(
        "dia", "periodo", "cambio", "vaga", "matricula",
        F.coalesce(F.col("engaged"), F.lit(0)).cast("int").alias("engaged"),
    )


def turn_pointer_replay(agulhado: DataFrame, cambios: DataFrame, demand: DataFrame, slots: DataFrame,
                        rules: PoolRules = RULES, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Audit stored round-1 pointers by replaying each list roll call by roll call.

    ``demand`` is :func:`demand_calendar` output, and ``slots`` the slots
    taken, as :func:`call_list_uptake` reads them.  At a roll call a list
    calls ``called = min(vagas, places left from the pointer)`` places.  Its
    pointer should move to the place just after the last called worker who
    took a slot of the list in that shift, ``passed`` places on; past the end
    of the list the next roll call starts again from the first place.  When
    nobody called took a slot, the pointer stays on the first place at or
    after it.  Each step starts from the stored pointer, so that one wrong
    pointer is reported once and not at every later roll call.

    For every stored pointer that has an earlier roll call of the same
    list, the result gives the pointer the replay expects there and
    whether the stored one agrees.  Columns: ``data, parede, cambio,
    numero, matricula, prev_data, prev_parede, called, passed,
    expected_numero, expected_matricula, consistent`` (1 or 0).

    A list's roll calls are ordered with a window over that list only;
    their number is bounded by the calendar (four a day), not by the
    size of the pool.
    """
    pointers = round_pointers(agulhado, rules).select("data", "parede", "cambio", "numero", "matricula").distinct()
    order = Window.partitionBy("cambio").orderBy("data", "parede")
    with_prev = pointers.select(
        "*",
        F.lag("data").over(order).alias("prev_data"),
        F.lag("parede").over(order).alias("prev_parede"),
        F.lag("numero").over(order).alias("prev_numero"),
    ).filter(F.col("prev_data").isNotNull())
    places = list_places(cambios, rules)
    offsets = start_offsets(with_prev.select("cambio", F.col("prev_numero").alias("numero")), places, block)
    offsets = offsets.withColumnRenamed("numero", "prev_numero")
    lengths = list_lengths(places)
    vagas = demand.filter(F.col("cambio").isNotNull()).select(
        F.col("dia").alias("prev_data"), F.col("periodo").alias("prev_parede"), "cambio", "vagas"
    )
    calls = with_prev.select("prev_data", "prev_parede", "cambio", F.col("prev_numero").alias("numero")).join(
        vagas, ["prev_data", "prev_parede", "cambio"], "inner")
    taken = slots.filter(F.col("matricula").isNotNull()).select(
        F.col("dia").alias("prev_data"), F.col("periodo").alias("prev_parede"), "cambio",
        F.col("matricula").alias("place_matricula"),
    )
    passed = (
        called_places(calls, places, block, with_prev.select("cambio", F.col("prev_numero").alias("numero")))
        .join(taken, ["prev_data", "prev_parede", "cambio", "place_matricula"], "left_semi")
        .groupBy("prev_data", "prev_parede", "cambio", F.col("numero").alias("prev_numero"))
        .agg(F.max("vaga").alias("passed"))
    )
    stepped = (
        with_prev.join(offsets, ["cambio", "prev_numero"], "left")
        .join(lengths, "cambio", "left")
        .join(vagas, ["prev_data", "prev_parede", "cambio"], "left")
        .withColumn("length", F.coalesce(F.col("length"), F.lit(0)))
        .withColumn("s", F.coalesce(F.col("s"), F.lit(0)))
        .withColumn("called", F.least(F.coalesce(F.col("vagas"), F.lit(0)), F.col("length") - F.col("s")))
        .withColumn("called", F.greatest(F.col("called"), F.lit(0)))
        .join(passed, ["prev_data", "prev_parede", "cambio", "prev_numero"], "left")
        .withColumn("passed", F.coalesce(F.col("passed"), F.lit(0)))
        .withColumn("next_r", F.col("s") + F.col("passed") + 1)
        .withColumn("r", F.when(F.col("next_r") > F.col("length"), F.lit(1)).otherwise(F.col("next_r")))
    )
    ranked = ranked_list(places, block).select(
        "cambio", "r", F.col("numero").alias("expected_numero"), F.col("matricula").alias("expected_matricula")
    )
    return stepped.join(ranked, ["cambio", "r"], "left").select(
        "data", "parede", "cambio", "numero", "matricula", "prev_data", "prev_parede",
        F.col("called").cast("long").alias("called"), F.col("passed").cast("long").alias("passed"),
        "expected_numero", "expected_matricula",
        F.when(
            (F.col("numero") == F.col("expected_numero")) & (F.col("matricula") == F.col("expected_matricula")), 1
        ).otherwise(0).cast("int").alias("consistent"),
    )


def rotation_fairness(slots: DataFrame, cambios: DataFrame, first: tuple[int, int], last: tuple[int, int],
                      rules: PoolRules = RULES) -> DataFrame:
    """How evenly each rotation list shares its work among its members, month by month.

    ``slots`` is :func:`calendar_slots` output.  A member is a distinct
    worker with a round-1 place on the list; a member's engagements in a
    month are the slots of the list's functions the member holds on
    requests of that month.  Every member counts in every month of the
    range, with 0 when idle.  Columns: ``cambio, ano, mes, members,
    engaged, slots, min_slots, max_slots``.
    """
    lo = first[0] * 12 + first[1] - 1
    hi = last[0] * 12 + last[1] - 1
    if hi < lo:
        raise ValueError("the last month precedes the first")
    members = list_places(cambios, rules).select("cambio", "matricula").distinct()
    grid = members.select("cambio", "matricula", F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("mi"))
    held = (
        slots.filter(F.col("matricula").isNotNull() & F.col("cambio").isNotNull())
        .select("cambio", "matricula", (F.year("dia") * 12 + F.month("dia") - 1).alias("mi"))
        .filter(F.col("mi").between(lo, hi))
        .groupBy("cambio", "matricula", "mi")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_member = grid.join(held, ["cambio", "matricula", "mi"], "left").select(
        "cambio", "mi", F.coalesce(F.col("n"), F.lit(0)).alias("n")
    )
    return per_member.groupBy("cambio", "mi").agg(
        F.count(F.lit(1)).alias("members"),
        F.count_if(F.col("n") > 0).alias("engaged"),
        F.sum("n").cast("long").alias("slots"),
        F.min("n").cast("long").alias("min_slots"),
        F.max("n").cast("long").alias("max_slots"),
    ).select(
        "cambio", (F.floor(F.col("mi") / 12)).cast("int").alias("ano"), (F.col("mi") % 12 + 1).cast("int").alias("mes"),
        "members", "engaged", "slots", "min_slots", "max_slots",
    )
