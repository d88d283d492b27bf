"""Monthly worker scorecard: eleven indicators per active worker.

Each indicator is also available on its own (``engagement_count`` ...
``safety_course_pct``), each returning ``(matricula, <indicator>)`` for
every active worker with 0 where the worker has no facts.

The fused report (:func:`scorecard_months`) computes all indicators for a
range of months in one plan.  Every fact source is reduced to rows
``(matricula, month, partial counts)``; the sources are unioned and summed
in a single grouped aggregate (partial aggregation before the shuffle, so
a worker holding a large share of the slots never lands whole on one
task), and the sums are left-joined once onto the grid of active workers
and months.  Facts that count in several months, such as open occurrences
or classes starting later, are expanded with ``explode(sequence(...))``
over the months they count in, which is bounded by the length of the
range.  Lookup tables (functions, occurrence kinds, courses) are joined
without hints; Spark broadcasts them when their measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and falls back to a shuffled
join otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.config import RULES, PoolRules
from quayside.functions.expressions import (
    col_month_index,
    day_difference,
    in_month,
    index_month,
    index_year,
    month_first_day,
    month_index,
    month_last_day,
    month_of_index,
    occurrence_month_span,
    prune_to_months,
    settled_month_index,
    truncated_percentage,
    ts_ntz,
)
from quayside.functions.spreading import deal, tasks_for, tasks_for_rows
from quayside.operators.occurrences import current_occurrences, occurrences_in_period
from quayside.session import work_folder

INDICATORS = (
    "engajamento", "punicoes", "punicoesepi", "punicoesaso", "capacitacao", "listamulti",
    "faltaengajado", "horatrabalhadas", "acidentestrabalho", "afastamentoinss", "cursossegtrabalho",
)
COUNT_INDICATORS = tuple(c for c in INDICATORS if c not in ("capacitacao", "cursossegtrabalho"))
SCORECARD_COLUMNS = ("matricula", "nome", "categoria") + INDICATORS + ("questionario",)
QUESTIONNAIRE_PLACEHOLDER = "?"
_OCC_COLUMNS = ("matricula", "grupo", "cfuncao", "inicio", "termino")


def active_workers(trabalhador: DataFrame) -> DataFrame:
    """Workers on the roll (efetivo = 1) and not removed (excluido = 0); NULL in either excludes."""
    return trabalhador.filter((F.col("efetivo") == 1) & (F.col("excluido") == 0)).select(
        "matricula", "nome", "categoria"
    )


def _per_active_worker(trabalhador: DataFrame, counts: DataFrame, column: str) -> DataFrame:
    workers = active_workers(trabalhador).select("matricula")
    return workers.join(counts, "matricula", "left").select(
        "matricula", F.coalesce(F.col(column), F.lit(0)).cast("long").alias(column)
    )


def _live_requests(requisicao: DataFrame) -> DataFrame:
    return requisicao.filter(F.col("cancelado") == 0).select("requisicao")


# --- single indicators -------------------------------------------------------------------


def engagement_count(trabalhador, reqfuncao, requisicao, year: int, month: int) -> DataFrame:
    """Visible slots on uncancelled requests settled in the month, per active worker."""
    pruned = prune_to_months(reqfuncao, "calculado_mes", month_first_day(year, month), month_last_day(year, month))
    slots = pruned.filter(
        (F.col("visualizaquadro") == 1) & in_month(F.col("calculado"), year, month)
    ).join(_live_requests(requisicao), "requisicao", "inner")
    counts = slots.groupBy("matricula").agg(F.count(F.lit(1)).alias("engajamento"))
    return _per_active_worker(trabalhador, counts, "engajamento")


def hours_worked(trabalhador, reqfuncao, year: int, month: int, rules: PoolRules = RULES) -> DataFrame:
    """Six hours for every slot settled in the month, hidden and cancelled ones included."""
    pruned = prune_to_months(reqfuncao, "calculado_mes", month_first_day(year, month), month_last_day(year, month))
    counts = (
        pruned.filter(in_month(F.col("calculado"), year, month))
        .groupBy("matricula")
        .agg((F.count(F.lit(1)) * rules.hours_per_slot).alias("horatrabalhadas"))
    )
    return _per_active_worker(trabalhador, counts, "horatrabalhadas")


def _period_occurrences(ocorrencia: DataFrame, year: int, month: int) -> DataFrame:
    return occurrences_in_period(current_occurrences(ocorrencia, _OCC_COLUMNS), year, month)


def _flag_count(trabalhador, ocorrencia, grupo, year, month, flag: str, out: str) -> DataFrame:
    kinds = grupo.filter(F.col(flag) == 1).select("grupo")
    counts = (
        _period_occurrences(ocorrencia, year, month)
        .join(kinds, "grupo", "inner")
        .groupBy("matricula")
        .agg(F.count(F.lit(1)).alias(out))
    )
    return _per_active_worker(trabalhador, counts, out)


def sanction_count(trabalhador, ocorrencia, grupo, year: int, month: int) -> DataFrame:
    """In-period occurrences whose kind is a sanction (punicao = 1)."""
    return _flag_count(trabalhador, ocorrencia, grupo, year, month, "punicao", "punicoes")


def equipment_sanction_count(trabalhador, ocorrencia, grupo, year: int, month: int) -> DataFrame:
    """In-period occurrences whose kind is a protective-equipment breach (epi = 1)."""
    return _flag_count(trabalhador, ocorrencia, grupo, year, month, "epi", "punicoesepi")


def medical_block_days(trabalhador, ocorrencia, grupo, year: int, month: int, as_of: dt.date) -> DataFrame:
    """Calendar days of in-period medical-certificate blocks (aso = 1); open ones run to ``as_of``."""
    kinds = grupo.filter(F.col("aso") == 1).select("grupo")
    days = day_difference(F.col("inicio"), F.coalesce(F.col("termino"), ts_ntz(as_of)))
    counts = (
        _period_occurrences(ocorrencia, year, month)
        .join(kinds, "grupo", "inner")
        .groupBy("matricula")
        .agg(F.sum(days).alias("punicoesaso"))
    )
    return _per_active_worker(trabalhador, counts, "punicoesaso")


def _group_count(trabalhador, ocorrencia, year, month, code: int, out: str) -> DataFrame:
    counts = (
        _period_occurrences(ocorrencia, year, month)
        .filter(F.col("grupo") == code)
        .groupBy("matricula")
        .agg(F.count(F.lit(1)).alias(out))
    )
    return _per_active_worker(trabalhador, counts, out)


def social_security_leave_count(trabalhador, ocorrencia, year: int, month: int, rules: PoolRules = RULES) -> DataFrame:
    """In-period occurrences of the social-security leave group, counted as rows."""
    return _group_count(trabalhador, ocorrencia, year, month, rules.social_security_group, "afastamentoinss")


def _slot_linked_count(trabalhador, ocorrencia, reqfuncao, year, month, code: int, out: str) -> DataFrame:
    # Join the few linked occurrences to the slot keys rather than counting copies of every slot:
    # the slot table is never aggregated, and Spark broadcasts the occurrence side when it is small.
    counts = (
        _period_occurrences(ocorrencia, year, month)
        .filter(F.col("grupo") == code)
        .select("matricula", "cfuncao")
        .join(reqfuncao.select("cfuncao"), "cfuncao", "inner")
        .groupBy("matricula")
        .agg(F.count(F.lit(1)).alias(out))
    )
    return _per_active_worker(trabalhador, counts, out)


def no_show_count(trabalhador, ocorrencia, reqfuncao, year: int, month: int, rules: PoolRules = RULES) -> DataFrame:
    """Pairs of an in-period no-show occurrence and a slot with its cfuncao."""
    return _slot_linked_count(trabalhador, ocorrencia, reqfuncao, year, month, rules.no_show_group, "faltaengajado")


def accident_count(trabalhador, ocorrencia, reqfuncao, year: int, month: int, rules: PoolRules = RULES) -> DataFrame:
    """Pairs of an in-period work-accident occurrence and a slot with its cfuncao."""
    return _slot_linked_count(trabalhador, ocorrencia, reqfuncao, year, month, rules.accident_group, "acidentestrabalho")


def _functions_per_category(funcao: DataFrame) -> DataFrame:
    return funcao.filter(F.col("categoria").isNotNull()).groupBy("categoria").agg(
        F.count(F.lit(1)).alias("functions")
    )


def qualification_pct(trabalhador, habilitacao, funcao, year: int, month: int, rules: PoolRules = RULES) -> DataFrame:
    """100 * qualifications in the month (qualifying rounds) / functions of the worker's category."""
    counts = (
        habilitacao.filter(
            in_month(F.col("habilitado"), year, month)
            & F.col("chamada").isin(*rules.qualifying_call_rounds)
        )
        .groupBy("matricula")
        .agg(F.count(F.lit(1)).alias("q"))
    )
    workers = active_workers(trabalhador)
    return (
        workers.join(counts, "matricula", "left")
        .join(_functions_per_category(funcao), "categoria", "left")
        .select(
            "matricula",
            truncated_percentage(F.coalesce(F.col("q"), F.lit(0)), F.col("functions")).alias("capacitacao"),
        )
    )


def multifunction_list_count(trabalhador, cambios, rules: PoolRules = RULES) -> DataFrame:
    """List places in call rounds above the main ones, whatever the month."""
    counts = (
        cambios.filter(F.col("chamada") > rules.multifunction_round_above)
        .groupBy("matricula")
        .agg(F.count(F.lit(1)).alias("listamulti"))
    )
    return _per_active_worker(trabalhador, counts, "listamulti")


def safety_classes(curso: DataFrame, curso_turma: DataFrame, rules: PoolRules = RULES) -> DataFrame:
    """Classes of workplace-safety courses (tipocurso = 1)."""
    courses = curso.filter(F.col("tipocurso") == rules.safety_course_type).select("curso")
    return curso_turma.join(courses, "curso", "left_semi")


def safety_course_pct(trabalhador, curso, curso_turma, curso_turma_alunos, year: int, month: int,
                      rules: PoolRules = RULES) -> DataFrame:
    """100 * enrolments in safety classes starting from the month on / number of those classes."""
    index = month_index(year, month)
    classes = _safety_class_spans(curso, curso_turma, index, index, rules)
    total = classes.select(F.explode("span").alias("mi")).groupBy("mi").agg(F.count(F.lit(1)).alias("classes"))
    enrolled = (
        curso_turma_alunos.join(classes.select("curso_turma"), "curso_turma", "inner")
        .groupBy("matricula")
        .agg(F.count(F.lit(1)).alias("e"))
    )
    # The month comes from an array, not a literal, so the join with the class total stays an equi-join.
    workers = active_workers(trabalhador).select("matricula", F.explode(F.array(F.lit(index))).alias("mi"))
    pct = F.when(
        F.coalesce(F.col("classes"), F.lit(0)) == 0, F.lit(100).cast("decimal(19,4)")
    ).otherwise(truncated_percentage(F.coalesce(F.col("e"), F.lit(0)), F.col("classes")))
    return (
        workers.join(enrolled, "matricula", "left")
        .join(total, "mi", "left")
        .select("matricula", pct.cast("decimal(19,4)").alias("cursossegtrabalho"))
    )


# --- fused report over a range of months ---------------------------------------------------


def _months(first: int, last: int) -> Column:
    return F.sequence(F.lit(first), F.lit(last))


def _range_bounds(first: int, last: int) -> tuple[Column, Column]:
    (y0, m0), (y1, m1) = month_of_index(first), month_of_index(last)
    return ts_ntz(month_first_day(y0, m0)), ts_ntz(month_last_day(y1, m1))


def _settled_in(first: int, last: int) -> Column:
    """Whether a worker's slot counts as settled in one of the months ``first..last``."""
    calculado = F.col("calculado")
    known = F.col("matricula").isNotNull() & settled_month_index(calculado).isNotNull()
    return calculado.between(*_range_bounds(first, last)) & known


def slot_tasks(reqfuncao: DataFrame, first: int, last: int) -> tuple[int, int]:
    """How many tasks the slots settled in ``first..last`` need, and how many all slots; the table is read once."""
    if "calculado_mes" in reqfuncao.columns:  # months of partition folders are counted without reading a column
        (y0, m0), (y1, m1) = month_of_index(first), month_of_index(last)
        settled = F.col("calculado_mes").between(y0 * 100 + m0, y1 * 100 + m1)
    else:
        settled = _settled_in(first, last)
    counts = reqfuncao.agg(F.count_if(settled), F.count(F.lit(1))).first()
    return tasks_for_rows(counts[0]), tasks_for_rows(counts[1])


def slot_facts(tables, first: int, last: int, rules: PoolRules = RULES, tasks: int | None = None) -> DataFrame:
    """Slots settled in month indices ``first..last``: ``matricula, mi, engajamento, horatrabalhadas``.

    Every settled slot gives six hours; visible slots on uncancelled
    requests also give one engagement.  Without ``tasks`` the slots are
    counted first.
    """
    (y0, m0), (y1, m1) = month_of_index(first), month_of_index(last)
    slot_table = prune_to_months(tables.reqfuncao, "calculado_mes", month_first_day(y0, m0), month_last_day(y1, m1))
    live = _live_requests(_requests_of(slot_table, tables.requisicao)).withColumn("live", F.lit(1))
    settled = slot_table.filter(_settled_in(first, last)).select(
        "matricula", "requisicao", "visualizaquadro", settled_month_index(F.col("calculado")).alias("mi")
    )
    return (
        deal(settled, tasks or tasks_for(settled), "requisicao")
        .join(live, "requisicao", "left")
        .select(
            "matricula", "mi",
            F.when((F.col("visualizaquadro") == 1) & (F.col("live") == 1), 1).otherwise(0).alias("engajamento"),
            F.lit(rules.hours_per_slot).alias("horatrabalhadas"),
        )
    )


def linked_slot_facts(current: DataFrame, reqfuncao: DataFrame, rules: PoolRules = RULES, tasks: int | None = None) -> DataFrame:
    """No-shows and accidents: one row per stored copy of the slot a current occurrence names.

    ``current`` carries ``span``, the months the occurrence counts in.  The
    linked occurrences are joined to the slot keys directly, so the slot
    table is never aggregated, nor sorted: they are few beside the slots.  Without ``tasks`` the slots are
    counted first.  Columns: ``matricula, mi, faltaengajado, acidentestrabalho``.
    """
    return (
        current.filter(F.col("grupo").isin(rules.no_show_group, rules.accident_group))
        .select("matricula", "grupo", "cfuncao", "span")
        .hint("shuffle_hash")
        .join(deal(reqfuncao.select("cfuncao"), tasks or tasks_for(reqfuncao), "cfuncao"), "cfuncao", "inner")
        .select(
            "matricula",
            F.explode("span").alias("mi"),
            F.when(F.col("grupo") == rules.no_show_group, 1).otherwise(0).alias("faltaengajado"),
            F.when(F.col("grupo") == rules.accident_group, 1).otherwise(0).alias("acidentestrabalho"),
        )
    )


def current_spans(tables, first: int, last: int) -> DataFrame:
    """Current occurrences of known workers with ``span``: the months in ``first..last`` they count in."""
    current = tables.current_occurrences(_OCC_COLUMNS).filter(F.col("matricula").isNotNull())
    current = current.withColumn("span", occurrence_month_span(F.col("inicio"), F.col("termino"), first, last))
    return current.filter(F.col("span").isNotNull())


def _requests_of(slots: DataFrame, requisicao: DataFrame) -> DataFrame:
    """``requisicao`` without the months that ``slots`` has no request in, where both carry their months.

    The months are values of partition folders, at most one per calendar month.
    """
    if "dia_mes" not in slots.columns or "dia_mes" not in requisicao.columns:
        return requisicao
    months = [r.dia_mes for r in slots.select("dia_mes").distinct().collect()]
    return requisicao.filter(F.col("dia_mes").isin(months))


def monthly_facts(tables, first: int, last: int, as_of: dt.date, rules: PoolRules = RULES) -> DataFrame:
    """Summed fact counts per ``(matricula, mi)`` for month indices ``first..last``.

    ``mi`` is ``year * 12 + month - 1``.  Columns: the count indicators,
    plus ``q`` (qualifications) and ``e`` (safety enrolments) for the two
    percentages.  Workers without facts have no row.
    """
    lo_ts, hi_ts = _range_bounds(first, last)
    mi = F.col("mi")
    settled_tasks, all_tasks = slot_tasks(tables.reqfuncao, first, last)
    slots = slot_facts(tables, first, last, rules, settled_tasks)

    # Current occurrences, expanded over the months they count in.  They feed two branches with
    # different columns, so they are stored once instead of reducing the log for each.
    work_folder(tables.spark)  # names the checkpoint folder where the session has none
    current = current_spans(tables, first, last).drop("registrado").checkpoint()
    kinds = tables.grupo.select("grupo", "punicao", "epi", "aso")
    days = day_difference(F.col("inicio"), F.coalesce(F.col("termino"), ts_ntz(as_of)))
    occurrence_facts = current.join(kinds, "grupo", "left").select(
        "matricula",
        F.explode("span").alias("mi"),
        F.when(F.col("punicao") == 1, 1).otherwise(0).alias("punicoes"),
        F.when(F.col("epi") == 1, 1).otherwise(0).alias("punicoesepi"),
        F.when(F.col("aso") == 1, days).otherwise(0).alias("punicoesaso"),
        F.when(F.col("grupo") == rules.social_security_group, 1).otherwise(0).alias("afastamentoinss"),
    )

    linked_facts = linked_slot_facts(current, tables.reqfuncao, rules, all_tasks)

    qualification_facts = (
        tables.habilitacao.filter(
            F.col("habilitado").between(lo_ts, hi_ts) & F.col("chamada").isin(*rules.qualifying_call_rounds)
        )
        .select("matricula", settled_month_index(F.col("habilitado")).alias("mi"), F.lit(1).alias("q"))
        .filter(mi.isNotNull())
    )

    list_facts = tables.cambios.filter(F.col("chamada") > rules.multifunction_round_above).select(
        "matricula", F.explode(_months(first, last)).alias("mi"), F.lit(1).alias("listamulti")
    )

    classes = _safety_class_spans(tables.curso, tables.curso_turma, first, last, rules)
    enrolment_facts = tables.curso_turma_alunos.join(classes, "curso_turma", "inner").select(
        "matricula", F.explode("span").alias("mi"), F.lit(1).alias("e")
    )

    facts = slots
    for part in (occurrence_facts, linked_facts, qualification_facts, list_facts, enrolment_facts):
        facts = facts.unionByName(part, allowMissingColumns=True)
    sums = [F.sum(c).alias(c) for c in COUNT_INDICATORS + ("q", "e")]
    return facts.groupBy("matricula", "mi").agg(*sums)


def _safety_class_spans(curso: DataFrame, curso_turma: DataFrame, first: int, last: int,
                        rules: PoolRules) -> DataFrame:
    """Safety classes with the months (in range) whose report counts them: those up to the class's month."""
    hi = F.least(col_month_index(F.col("inicio")), F.lit(last))
    return (
        safety_classes(curso, curso_turma, rules)
        .select("curso_turma", F.when(F.lit(first) <= hi, F.sequence(F.lit(first), hi)).alias("span"))
        .filter(F.col("span").isNotNull())
    )


def scorecard_months(tables, first: int, last: int, as_of: dt.date, rules: PoolRules = RULES,
                     months: list[int] | None = None) -> DataFrame:
    """Scorecard rows for every active worker and month index in ``first..last``.

    ``months`` limits the rows to some of the range's months.  Columns:
    ``ano, mes`` followed by the scorecard columns.
    """
    if last < first:
        raise ValueError("the last month precedes the first")
    if months is None:
        wanted = _months(first, last)
    else:
        wanted = F.array(*[F.lit(int(m)) for m in sorted(set(months)) if first <= m <= last])
    grid = active_workers(tables.trabalhador).select(
        "matricula", "nome", "categoria", F.explode(wanted).alias("mi")
    )
    joined = grid.join(monthly_facts(tables, first, last, as_of, rules), ["matricula", "mi"], "left")
    return card_rows(joined, tables, first, last, rules)


def card_rows(workers: DataFrame, tables, first: int, last: int, rules: PoolRules = RULES) -> DataFrame:
    """Scorecard rows from workers and months (``mi``) joined with their :func:`monthly_facts`.

    Other columns of ``workers`` come first in the result.
    """
    class_totals = (
        _safety_class_spans(tables.curso, tables.curso_turma, first, last, rules)
        .select(F.explode("span").alias("mi"))
        .groupBy("mi")
        .agg(F.count(F.lit(1)).alias("classes"))
    )
    known = {"matricula", "nome", "categoria", "mi", "q", "e", *COUNT_INDICATORS}
    others = [c for c in workers.columns if c not in known]
    joined = workers.join(_functions_per_category(tables.funcao), "categoria", "left").join(class_totals, "mi", "left")
    counts = {c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in COUNT_INDICATORS}
    capacitacao = truncated_percentage(F.coalesce(F.col("q"), F.lit(0)), F.col("functions"))
    safety = F.when(
        F.coalesce(F.col("classes"), F.lit(0)) == 0, F.lit(100).cast("decimal(19,4)")
    ).otherwise(truncated_percentage(F.coalesce(F.col("e"), F.lit(0)), F.col("classes")))
    values = {
        **counts,
        "capacitacao": capacitacao,
        "cursossegtrabalho": safety.cast("decimal(19,4)"),
    }
    return joined.select(
        *others,
        index_year(F.col("mi")).alias("ano"),
        index_month(F.col("mi")).alias("mes"),
        "matricula", "nome", "categoria",
        *[values[c].alias(c) for c in INDICATORS],
        F.lit(QUESTIONNAIRE_PLACEHOLDER).alias("questionario"),
    )


def worker_scorecard(tables, year: int, month: int, as_of: dt.date, rules: PoolRules = RULES) -> DataFrame:
    """The monthly scorecard: one row per active worker with the eleven indicators and ``'?'``."""
    index = month_index(year, month)
    return scorecard_months(tables, index, index, as_of, rules).drop("ano", "mes")


def months_touched(before_ocorrencia: DataFrame, after, late_slots: DataFrame, late_versions: DataFrame,
                   first: int, last: int, rules: PoolRules = RULES) -> DataFrame:
    """Month indices in ``first..last`` whose scorecard a batch of late rows can change.

    ``after`` holds the tables with the batch included.  A late slot
    changes its settlement month, and every month where a current no-show
    or accident occurrence naming that slot counts.  A late occurrence
    version changes the months its id counted in before and after it.
    These are looked up in turn, and only while some month isn't known to
    change yet.  Column: ``mi``.
    """
    settled = late_slots.groupBy(settled_month_index(F.col("calculado")).alias("mi")).agg(F.count(F.lit(1)).alias("slots")).collect()
    ids = late_versions.select("ocorrencia").distinct()

    def spans(occurrences: DataFrame) -> DataFrame:
        return occurrences.select(
            F.explode(occurrence_month_span(F.col("inicio"), F.col("termino"), first, last)).alias("mi")
        )

    old = spans(current_occurrences(before_ocorrencia, _OCC_COLUMNS).join(ids, "ocorrencia", "left_semi"))
    current_after = current_occurrences(after.ocorrencia, _OCC_COLUMNS)
    new = spans(current_after.join(ids, "ocorrencia", "left_semi"))
    linked = spans(
        current_after.filter(F.col("grupo").isin(rules.no_show_group, rules.accident_group))
        .join(deal(late_slots.select("cfuncao"), tasks_for_rows(sum(r.slots for r in settled)), "cfuncao"), "cfuncao", "left_semi")
    )
    every = set(range(first, last + 1))
    months = every & {r.mi for r in settled}
    for changed in (new, old, linked):
        if months < every:
            months |= {r.mi for r in changed.distinct().collect()}
    return late_slots.sparkSession.createDataFrame([(m,) for m in sorted(months)], "mi int")


def no_show_rates(tables, first: int, last: int, rules: PoolRules = RULES) -> DataFrame:
    """Active workers' months with a no-show: engagements, no-shows and no-shows per 100 engagements.

    Engagements and no-shows follow the scorecard's rules for each month.
    ``taxa`` is truncated to four decimals and NULL when the worker had no
    engagement that month.  Columns: ``ano, mes, matricula, engajamento,
    faltaengajado, taxa``.
    """
    if last < first:
        raise ValueError("the last month precedes the first")
    engaged = slot_facts(tables, first, last, rules).select("matricula", "mi", "engajamento")
    missed = linked_slot_facts(current_spans(tables, first, last), tables.reqfuncao, rules).select(
        "matricula", "mi", "faltaengajado")
    sums = (
        engaged.unionByName(missed, allowMissingColumns=True)
        .groupBy("matricula", "mi")
        .agg(F.coalesce(F.sum("engajamento"), F.lit(0)).cast("long").alias("engajamento"),
             F.coalesce(F.sum("faltaengajado"), F.lit(0)).cast("long").alias("faltaengajado"))
        .filter(F.col("faltaengajado") > 0)
    )
    return sums.join(active_workers(tables.trabalhador).select("matricula"), "matricula", "left_semi").select(
        index_year(F.col("mi")).alias("ano"), index_month(F.col("mi")).alias("mes"), "matricula",
        "engajamento", "faltaengajado",
        truncated_percentage(F.col("faltaengajado"), F.col("engajamento")).alias("taxa"),
    )


def category_summary(scorecard: DataFrame) -> DataFrame:
    """Scorecard totals per worker category (NULL category is its own group)."""
    return scorecard.groupBy("categoria").agg(
        F.count(F.lit(1)).alias("workers"),
        *[F.sum(c).cast("long").alias(c) for c in
          ("engajamento", "horatrabalhadas", "punicoes", "faltaengajado", "acidentestrabalho")],
    )
