"""Whole-table properties that must hold whatever the data."""

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import scale_dirs

from tidewater.jobs import attribution, trips, user_records
from tidewater.plans import attribution as aplan


def test_segments_cover_every_trip(spark, mid_dir):
    summary = trips.segment_summary(spark, mid_dir).collect()
    total = trips._trips(spark, mid_dir).count()
    assert sum(r.n_trips for r in summary) == total
    assert {r.segment for r in summary} <= {"long", "short"}


def test_accepted_plus_rejected_is_every_message(spark, mid_dir):
    n = user_records._records(spark, mid_dir).count()
    assert user_records.user_facts(spark, mid_dir).count() + user_records.rejected_user_records(spark, mid_dir).count() == n


def test_one_closing_touch_and_assists_credit_the_whole_amount(spark, mid_dir):
    purchases, touches = attribution._purchases(spark, mid_dir), attribution._touches(spark, mid_dir)
    # One credit row per contributing touch row: the shares then add up exactly.
    credits = aplan.attribution_credits(purchases, touches, distinct=False)
    per = credits.groupBy("purchase_id").agg(
        F.count_if(F.col("kind") == "closing").alias("closing_rows"),
        F.count_if(F.col("kind") == "assist").alias("assist_rows"),
        F.sum("credit").alias("credited"))
    paid = purchases.where(F.col("amount").isNotNull()).select("purchase_id", "amount")
    rows = (per.join(paid, "purchase_id")
            .where((F.col("closing_rows") == 1) & (F.col("assist_rows") >= 1)).collect())
    assert rows, "the sample should hold such purchases"
    for r in rows:
        assert abs(r.credited - float(r.amount)) < 1e-6 * max(1.0, abs(float(r.amount)))


def test_trip_quarantine_accounts_for_every_failure(spark, mid_dir):
    from tidewater.plans import trips as tplan
    counts, quarantine = tplan.trip_validation(trips._trips(spark, mid_dir), trips._zones(spark, mid_dir))
    want = {r.check: r.n_rows for r in counts.collect() if r.check != "rows"}
    got = {r.check: r.n for r in quarantine.select(F.explode("failed_checks").alias("check"), "n_rows")
           .groupBy("check").agg(F.sum("n_rows").alias("n")).collect()}
    assert {k: v for k, v in want.items() if v} == got


def test_loaders_keep_or_quarantine_every_row(spark, mid_dir):
    from tidewater.sources.tables import read_purchases, read_touches
    raw_t = read_touches(spark, f"{mid_dir}/users_utm.parquet")
    good, bad = aplan.split_touches(raw_t)
    assert good.count() + bad.count() == raw_t.count()
    raw_p = read_purchases(spark, f"{mid_dir}/purchases.parquet")
    good_p, bad_p = aplan.split_purchases(raw_p)
    distinct_ok = raw_p.where(F.col("purchase_id").isin([r.purchase_id for r in good_p.collect()])).select(
        "purchase_id").distinct().count()
    assert good_p.count() == distinct_ok
    assert bad_p.count() == raw_p.count() - raw_p.join(good_p.select("purchase_id"), "purchase_id", "left_semi").count()


@pytest.mark.parametrize("scale", scale_dirs("sf0.01", "odd"))
def test_approximate_visitors_within_bounds(spark, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    exact = {(r.utm_source, r.calendar_date): r for r in attribution.touches_by_source_day(spark, data_dir).collect()}
    approx = attribution.distinct_visitors_by_source_day_approx(spark, data_dir).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[(r.utm_source, r.calendar_date)]
        assert r.n_touches == e.n_touches
        assert abs(r.n_users_approx - e.n_users) <= 0.15 * e.n_users
