"""Journeys against plain computations: a linear system per cut, all orders of small source sets, exact visitor sets."""

import datetime as dt
import math
import os
import random
from itertools import combinations, permutations

import numpy as np
import pytest

from tests.compare import duck, spark_rows
from tidewater.jobs import attribution as jobs
from tidewater.plans import journeys

TOUCH = "user_id long, utm_source string, calendar_date date, touch_ts timestamp_ntz"
PURCHASE = "purchase_id long, user_id long, purchase_date date, amount double"
START = dt.date(2020, 1, 1)


@pytest.fixture(scope="module")
def rows():
    r = random.Random(8)
    day = lambda n: START + dt.timedelta(r.randrange(n))
    touches = []
    for _ in range(120):
        d = day(20)
        touches.append((r.randrange(25), r.choice(["a", "b", "c", "A", None]), d,
                        r.choice([None, dt.datetime(d.year, d.month, d.day, r.randrange(24))])))
    return touches, [(i, r.randrange(28), day(22), r.choice([None, 10.0, -3.0, 25.5])) for i in range(40)]


@pytest.fixture(scope="module")
def frames(spark, rows):
    return spark.createDataFrame(rows[1], PURCHASE), spark.createDataFrame(rows[0], TOUCH)


def _order(t):
    return (t[2], t[3] is None, t[3] or dt.datetime.min, t[1] is not None, t[1] or "")


def test_cuts_match_a_linear_system_each(frames, rows):
    touches, buys = rows
    paths = []
    for u in {t[0] for t in touches}:
        mine = sorted((t for t in touches if t[0] == u), key=_order)
        for end in [*sorted({b[2] for b in buys if b[1] == u}), None]:
            path = [t[1] for t in mine if end is None or t[2] <= end]
            mine = mine[len(path):]
            if path:
                paths.append(["start", *((p,) for p in path), "purchase" if end else "none"])
    states = ["start", *sorted({s for p in paths for s in p[1:-1]}, key=str)]

    def chance(dropped):
        m, b = np.eye(len(states)), np.zeros(len(states))
        for i, s in enumerate(states):
            steps = [y for p in paths for x, y in zip(p, p[1:]) if x == s]
            for y in steps:
                if y == "purchase":
                    b[i] += 1 / len(steps)
                elif y != "none" and y not in dropped:
                    m[i, states.index(y)] -= 1 / len(steps)
        return np.linalg.solve(m, b)[0]

    got = {(a, b): (c, k) for a, b, c, k in spark_rows(journeys.source_cut_effects(*frames))}
    names = [None, "A", "a", "b", "c"]
    assert set(got) == {*((n, n) for n in names), *combinations(names, 2)}
    for (a, b), (c, k) in got.items():
        assert c == pytest.approx(chance({(a,), (b,)}), abs=1e-12) and k == pytest.approx(c / chance(set()))


def test_shapley_credits_match_all_orders(frames, rows):
    touches, buys = rows
    users = {}
    for u in {t[0] for t in touches}:
        own = [b for b in buys if b[1] == u]
        last = max((b[2] for b in own), default=dt.date.max)
        if s := frozenset(t[1] for t in touches if t[0] == u and t[2] <= last):
            users[u] = (s, sum(b[3] or 0 for b in own))
    value = {s: np.mean([r for t, r in users.values() if t == s]) for s, _ in users.values()}
    want = {}
    for s, _ in users.values():
        for order in permutations(s):
            for i, x in enumerate(order):
                n, c = want.get(x, (0, 0))
                want[x] = (n, c + (value.get(frozenset(order[:i + 1]), 0) - value.get(frozenset(order[:i]), 0)) / math.factorial(len(s)))
    got = {s: (n, c) for s, n, c in spark_rows(journeys.shapley_attribution(*frames))}
    assert {s: n for s, (n, _) in got.items()} == {s: sum(s in t for t, _ in users.values()) for s in want}
    assert {s: c for s, (_, c) in got.items()} == pytest.approx({s: c for s, (_, c) in want.items()})
    assert sum(c for _, c in got.values()) == pytest.approx(sum(r for _, r in users.values()))


def test_frequent_sequences_match_enumeration(frames, rows):
    touches, buys = rows
    journeys_of = []
    for u in {t[0] for t in touches}:
        first = min((b[2] for b in buys if b[1] == u), default=None)
        path = [t[1] for t in sorted((t for t in touches if t[0] == u), key=_order) if first is None or t[2] <= first]
        if path:
            journeys_of.append(([s for i, s in enumerate(path) if i == 0 or s != path[i - 1]], first is not None))
    want = {}
    for path, buyer in journeys_of:
        for s in {tuple(path[i] for i in at) for n in range(1, len(path) + 1) for at in combinations(range(len(path)), n)}:
            n, m = want.get(s, (0, 0))
            want[s] = (n + 1, m + buyer)
    least = 0.15 * len(journeys_of)
    got = {s: (n, m, share) for s, n, m, share in spark_rows(journeys.frequent_source_sequences(*frames, 0.15))}
    assert got == {s: (n, m, m / n) for s, (n, m) in want.items() if n >= least}
    assert max(map(len, got)) > 2


def test_visitor_overlap_is_within_its_error(spark, mid_dir):
    exact = duck(mid_dir).execute(jobs.TOUCHES_WITH_DATE_SQL).fetchall()
    visitors = {}
    for user, source, day, _ in exact:
        visitors.setdefault((str(day - dt.timedelta(day.weekday())), source), set()).add(user)
    rows = spark_rows(jobs.visitor_overlap_by_week(spark, mid_dir))
    weeks = [w for w, _ in visitors]
    assert len(rows) == sum(math.comb(weeks.count(w), 2) for w in set(weeks))
    for week, a, b, n_a, n_b, both in rows:
        x, y = visitors[week, a], visitors[week, b]
        assert max(abs(n_a - len(x)), abs(n_b - len(y)), abs(both - len(x & y))) <= 0.05 * len(x | y)
        assert a is None or a.encode() < b.encode()


def test_no_touches(spark):
    buys, none = spark.createDataFrame([(1, 1, START, 5.0)], PURCHASE), spark.createDataFrame([], TOUCH)
    for job in (journeys.source_cut_effects, journeys.shapley_attribution, journeys.first_purchase_curve,
                journeys.frequent_source_sequences):
        assert job(buys, none).isEmpty()
