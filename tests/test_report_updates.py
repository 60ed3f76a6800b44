"""The incrementally kept attribution report against full rebuilds after every load date."""

import datetime as dt
import random
from decimal import Decimal

import duckdb
import pytest

from tests.compare import spark_rows
from tidewater.jobs import attribution as jobs
from tidewater.streaming.report_updates import _loads, stored_changes, stored_report, update_report

START, DAYS, DELAY = dt.date(2020, 1, 1), 12, 2
TOUCH = "user_id long, utm_source string, calendar_date date, touch_ts timestamp_ntz, load_date date"
PURCHASE = "purchase_id long, user_id long, purchase_date date, amount decimal(12,2), load_date date"


@pytest.fixture(scope="module")
def rows():
    """Random visits and purchases; user 9 has a refund that cancels a purchase, so that sums stay while credits change."""
    r = random.Random(4)
    day = lambda k: START + dt.timedelta(k)
    touches = [(r.randrange(6), r.choice(["a", "b", None]), day(r.randrange(DAYS))) for _ in range(50)]
    touches += [(9, "a", day(0)), (9, "a", day(0)), (9, "b", day(4))]
    buys = [(i, r.randrange(7), day(r.randrange(DAYS)), r.choice([100, 0, -5, None, 7])) for i in range(30)]
    buys += [(90, 9, day(5), 50), (91, 9, day(5), -50)]
    touches, buys = touches + [(None, "a", day(1))], buys + [(92, None, day(3), 20)]  # nobody's rows credit nobody
    return touches, buys


def rebuilt(touches, buys, day):
    """Report and credits over all that is loaded by a day, from the full statements."""
    con = duckdb.connect()
    con.execute("CREATE TABLE users_utm (utm_date VARCHAR, user_id BIGINT, utm_source VARCHAR)")
    con.execute("CREATE TABLE purchases (purchase_id BIGINT, purchase_date VARCHAR, user_id BIGINT, billing_amount DECIMAL(12,2))")
    text = lambda d: f"{d.day}/{d.month}/{d.year}"
    for u, s, d in touches:
        if d + dt.timedelta(DELAY) <= day:
            con.execute("INSERT INTO users_utm VALUES (?, ?, ?)", [f"{text(d)} 10:00:00", u, s])
    for i, u, d, a in buys:
        if d <= day:
            con.execute("INSERT INTO purchases VALUES (?, ?, ?, ?)", [i, text(d), u, a])
    report = {(s, str(d)): (n, m, b) for s, d, n, m, b in con.execute(
        f"SELECT utm_source, calendar_date, number_of_registrations, number_of_purchases, total_billing FROM ({jobs.ATTRIBUTION_REPORT_SQL})").fetchall()}
    return report, {(i, s, str(d)): c for i, s, d, c in con.execute(
        f"SELECT purchase_id, utm_source, calendar_date, credit FROM ({jobs.ATTRIBUTION_CREDITS_SQL})").fetchall()}


@pytest.mark.parametrize("days_per_update", [3, 40])
def test_changes_match_rebuilds(spark, tmp_path, rows, days_per_update):
    touches, buys = rows
    want, report, credits = {}, {}, {}
    for k in range(DAYS + DELAY):
        day = START + dt.timedelta(k)
        after, new = rebuilt(touches, buys, day)
        for key in {key[1:] for key, c in new.items() if credits.get(key) != c}:
            want[str(day), *key] = (*after[key], report[key][2] if key in report else None)
        report, credits = after, new

    out = str(tmp_path)
    for update in range(-(-(DAYS + DELAY) // days_per_update)):
        lo, hi = (START + dt.timedelta(days_per_update * (update + i)) for i in (0, 1))
        t = [(u, s, d, None, d + dt.timedelta(DELAY)) for u, s, d in touches if lo <= d + dt.timedelta(DELAY) < hi]
        p = [(i, u, d, None if a is None else Decimal(a), d) for i, u, d, a in buys if lo <= d < hi]
        for _ in range(1 + (update == 1)):  # an update that is repeated changes nothing
            update_report(spark.createDataFrame(t, TOUCH), spark.createDataFrame(p, PURCHASE), out, update)
    got = {row[:3]: row[3:] for row in spark_rows(stored_changes(spark, out))}
    assert set(got) == set(want)
    for key, figures in got.items():
        assert figures == pytest.approx(want[key], abs=1e-9), key
    kept = {row[:2]: row[2:] for row in spark_rows(stored_report(spark, out))}
    assert set(kept) == set(report) and all(kept[k] == pytest.approx(report[k], abs=1e-9) for k in kept)


def test_only_loads_that_can_change_credits_are_compared(spark):
    """A user's history is copied once per compared load, so visits that earn nothing yet must not add any."""
    before, day = dt.date(1, 1, 1), lambda k: START + dt.timedelta(k)
    visits = [(1, day(0), day(2)), (1, day(3), day(5)),  # user 1 never buys
              (2, day(0), before), (2, day(4), day(6)), (2, day(8), day(9)),  # a late visit, and one after the last purchase
              (3, day(1), day(3)), (3, day(1), day(3)), (3, day(2), day(4)),  # visits that a purchase follows later
              (4, day(5), day(7)),  # the only purchase is older
              (None, day(1), day(3))]
    buys = [(2, day(5), before), (3, day(7), day(7)), (4, day(1), before), (None, day(2), day(2))]
    frames = (spark.createDataFrame(rows, "user_id long, calendar_date date, load_date date") for rows in (visits, buys))
    got = {tuple(r) for r in _loads(*frames).where("user_id is not null").collect()}
    assert got == {(2, before, day(5)), (2, day(6), day(5)), (3, day(7), day(7))}
