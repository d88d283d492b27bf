"""Idle months, absences and unbroken shifts against plain Python that walks every month, day and shift."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from oracle import duck_rows
from quayside.plans import stretches

AS_OF = dt.date(2015, 10, 26)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_root):
    return f"{data_root}/{request.param}"


def _runs(points):
    """Runs of whole numbers without a gap, as ``(first, last)``."""
    runs = []
    for p in sorted(points):
        if runs and p == runs[-1][1] + 1:
            runs[-1][1] = p
        else:
            runs.append([p, p])
    return runs


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _absences(root):
    latest = {}
    for o, m, g, a, b, seen in duck_rows(root, "SELECT ocorrencia, matricula, grupo, inicio, termino, registrado FROM ocorrencia")[1]:
        if o not in latest or seen > latest[o][-1]:
            latest[o] = (m, g, a.date(), b and b.date(), seen)
    blocks = {g for g, aso in duck_rows(root, "SELECT grupo, aso FROM grupo")[1] if aso == 1} | {6}
    return [(o, m, a, b) for o, (m, g, a, b, _) in latest.items() if m is not None and g in blocks]


def test_idle_list_members(spark, root):
    worked = defaultdict(set)
    for c, m, day in duck_rows(root, """
        SELECT f.cambio, s.matricula, r.dia FROM reqfuncao s JOIN requisicao r USING (requisicao) JOIN funcao f ON f.funcao = s.funcao
        WHERE s.visualizaquadro = 1 AND r.cancelado = 0""")[1]:
        worked[c, m].add(day.year * 12 + day.month - 1)
    expected = Counter()
    for c, m in duck_rows(root, "SELECT DISTINCT cambio, matricula FROM cambios WHERE chamada = 1")[1]:
        for a, b in _runs(set(range(2014 * 12, 2016 * 12)) - worked[c, m]):
            if b - a >= 2:
                expected[c, m, dt.date(a // 12, a % 12 + 1, 1), dt.date(b // 12, b % 12 + 1, 1), b - a + 1] += 1
    assert expected and _rows(stretches.idle_list_members(spark, root)) == expected


def test_absence_spells(spark, root):
    days, absences = defaultdict(set), _absences(root)
    for _, m, a, b in absences:
        days[m] |= set(range(a.toordinal(), (b or AS_OF).toordinal() + 1))
    expected = Counter()
    for m, covered in days.items():
        for a, b in _runs(covered):
            merged = [x for x in absences if x[1] == m and a <= x[2].toordinal() <= b and x[2] <= (x[3] or AS_OF)]
            expected[m, dt.date.fromordinal(a), dt.date.fromordinal(b), b - a + 1, len(merged), int(any(x[3] is None for x in merged))] += 1
    assert expected and _rows(stretches.absence_spells(spark, root)) == expected


def test_blocked_engagements(spark, root):
    by_worker = defaultdict(list)
    for _, m, a, b in _absences(root):
        by_worker[m].append((a, b))
    expected = Counter()
    for slot in duck_rows(root, """
        SELECT DISTINCT s.cfuncao, s.matricula, s.funcao, r.dia, r.periodo FROM reqfuncao s JOIN requisicao r USING (requisicao)
        WHERE r.cancelado = 0 AND s.matricula IS NOT NULL""")[1]:
        if n := sum(a < slot[3] and (b is None or slot[3] < b) for a, b in by_worker[slot[1]]):
            expected[*slot, n] += 1
    assert _rows(stretches.blocked_engagements(spark, root)) == expected


def test_back_to_back_shifts(spark, root):
    worked = defaultdict(set)
    for m, day, period in duck_rows(root, """
        SELECT s.matricula, r.dia, r.periodo FROM reqfuncao s JOIN requisicao r USING (requisicao)
        WHERE s.visualizaquadro = 1 AND r.cancelado = 0 AND s.matricula IS NOT NULL AND r.periodo BETWEEN 1 AND 4""")[1]:
        worked[m].add(day.toordinal() * 4 + period - 1)
    expected = Counter(
        (m, dt.date.fromordinal(a // 4), a % 4 + 1, dt.date.fromordinal(b // 4), b % 4 + 1, b - a + 1, 6 * (b - a + 1))
        for m, shifts in worked.items() for a, b in _runs(shifts) if b > a
    )
    assert _rows(stretches.back_to_back_shifts(spark, root)) == expected
