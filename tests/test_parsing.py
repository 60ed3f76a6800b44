"""Day-first date parsing against Python's calendar on many generated texts."""

import datetime as dt
import random
import re

from tidewater.functions.columns import day_first_date, day_first_timestamp


def _expected_date(text, allow_time=True):
    if text is None:
        return None
    t = text.strip()
    part = t.split(" ", 1)[0] if allow_time else t
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", part)
    if not m:
        return None
    d, mo, y = (int(g) for g in m.groups())
    try:
        return dt.date(y, mo, d)
    except ValueError:
        return None


def _expected_ts(text):
    day = _expected_date(text)
    if day is None:
        return None
    t = text.strip()
    rest = t.split(" ", 1)[1].strip() if " " in t else ""
    m = re.fullmatch(r"([0-9]{2}):([0-9]{2}):([0-9]{2})", rest)
    if not m:
        return None
    h, mi, s = (int(g) for g in m.groups())
    try:
        return dt.datetime(day.year, day.month, day.day, h, mi, s)
    except ValueError:
        return None


def _texts(n, seed=5):
    rng = random.Random(seed)
    out = [None, "", " ", "N/A", "null", "2020-02-30", "0/0/0000", "31/31/2020", "29/2/2020", "29/2/2021",
           "1/1/2020 24:00:00", "1/1/2020 23:59:59", "01/01/2020", "1/1/20", "1/1/20200", "\t3/4/2020 10:11:12\n"]
    for _ in range(n):
        d = rng.choice([rng.randint(0, 32), f"{rng.randint(1, 9):02d}"])
        m = rng.choice([rng.randint(0, 13), f"{rng.randint(1, 9):02d}"])
        y = rng.choice([2020, 2021, 1999, 2400, 1900, "20", "020"])
        time = rng.choice(["", f" {rng.randint(0, 25):02d}:{rng.randint(0, 61):02d}:{rng.randint(0, 61):02d}",
                           " 7:05:00", " noon"])
        pad = rng.choice(["", " ", "  "])
        out.append(f"{pad}{d}/{m}/{y}{time}{pad}")
    return out


def test_dates_and_times_match_the_calendar(spark):
    texts = _texts(600)
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", day_first_date("t").alias("d"), day_first_date("t", allow_time=False).alias("strict"),
                     day_first_timestamp("t").alias("ts")).collect()
    for r in rows:
        assert r.d == _expected_date(r.t), r.t
        assert r.strict == _expected_date(r.t, allow_time=False), r.t
        assert r.ts == _expected_ts(r.t), r.t


def test_touch_statement_agrees_on_generated_texts():
    import duckdb

    from tidewater.jobs.attribution import TOUCHES_WITH_DATE_SQL
    texts = _texts(600, seed=9)
    con = duckdb.connect()
    con.execute("CREATE TABLE users_utm (utm_date VARCHAR, user_id BIGINT, utm_source VARCHAR)")
    con.executemany("INSERT INTO users_utm VALUES (?, ?, 'x')", [(t, i) for i, t in enumerate(texts)])
    con.execute("CREATE TABLE purchases (purchase_id BIGINT, purchase_date VARCHAR, user_id BIGINT, "
                "billing_amount DECIMAL(12,2))")
    got = {r[0]: (r[2], r[3]) for r in con.execute(TOUCHES_WITH_DATE_SQL).fetchall()}
    for i, t in enumerate(texts):
        want = _expected_date(t)
        if want is None:
            assert i not in got, t
        else:
            assert got[i] == (want, _expected_ts(t)), t
