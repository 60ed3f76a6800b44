"""Attribution semantics on small hand-made purchases and touches."""

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.rows import purchases, touches
from tidewater.plans import attribution as plan
from tidewater.plans.attribution_models import data_driven_attribution, markov_attribution
from tidewater.sources.tables import read_purchases


def _credits(spark, t_rows, p_rows, **kw):
    t = plan.touches_with_date(touches(spark, *t_rows))
    p = plan.purchases_clean(purchases(spark, *p_rows))
    return plan.attribution_credits(p, t, **kw)


def _set(df):
    return sorted((r.purchase_id, r.utm_source, str(r.calendar_date), r.kind, round(r.credit, 6))
                  for r in df.collect())


def test_dates_are_day_first_not_text(spark):
    got = _set(_credits(spark, [("9/1/2020 10:00:00", 1, "A")], [(1, "10/1/2020", 1, 100)]))
    assert got == [(1, "A", "2020-01-09", "assist", 50.0)]


def test_each_same_day_source_earns_a_full_share(spark):
    got = _set(_credits(spark, [(" 5/1/2020 09:00:00", 1, " A"), ("5/1/2020 10:00:00", 1, "B "),
                                ("4/1/2020 10:00:00", 1, "C")], [(1, " 5/1/2020", 1, 100)]))
    assert got == [(1, "A", "2020-01-05", "closing", 50.0), (1, "B", "2020-01-05", "closing", 50.0),
                   (1, "C", "2020-01-04", "assist", 50.0)]


def test_missing_half_stays_unassigned(spark):
    only_earlier = _set(_credits(spark, [("1/1/2020 10:00:00", 1, "A")], [(1, "3/1/2020", 1, 100)]))
    only_same_day = _set(_credits(spark, [("3/1/2020 10:00:00", 1, "A")], [(1, "3/1/2020", 1, 100)]))
    assert only_earlier == [(1, "A", "2020-01-01", "assist", 50.0)]
    assert only_same_day == [(1, "A", "2020-01-03", "closing", 50.0)]


def test_repeat_buyer_purchases_are_credited_separately(spark):
    got = _set(_credits(spark, [("1/1/2020 10:00:00", 1, "A")],
                        [(1, "2/1/2020", 1, 100), (2, "3/1/2020", 1, 40)]))
    assert got == [(1, "A", "2020-01-01", "assist", 50.0), (2, "A", "2020-01-01", "assist", 20.0)]


def test_repeated_touches_count_in_the_divisor(spark):
    t_rows = [("1/1/2020 10:00:00", 1, "A"), ("1/1/2020 10:00:00", 1, "A")]
    assert _set(_credits(spark, t_rows, [(1, "2/1/2020", 1, 100)])) == [(1, "A", "2020-01-01", "assist", 25.0)]
    assert len(_set(_credits(spark, t_rows, [(1, "2/1/2020", 1, 100)], distinct=False))) == 2


def test_report_counts_credit_rows_and_registrations(spark):
    t = plan.touches_with_date(touches(
        spark, ("1/1/2020 10:00:00", 1, "A"), ("1/1/2020 11:00:00", 1, "B"), ("2/1/2020 10:00:00", 1, "C"),
        ("1/1/2020 10:00:00", 2, "A")))  # user 2 never buys
    p = plan.purchases_clean(purchases(spark, (1, "3/1/2020", 1, 90)))
    report = {(r.utm_source, str(r.calendar_date)): r
              for r in plan.attribution_report(plan.source_day_credits(p, t)).collect()}
    assert sum(r.number_of_purchases for r in report.values()) == 3
    assert report[("A", "2020-01-01")].number_of_registrations == 1
    assert report[("B", "2020-01-01")].number_of_registrations == 1
    assert report[("C", "2020-01-02")].number_of_registrations == 0
    assert abs(sum(r.total_billing for r in report.values()) - 45.0) < 1e-9


def test_null_source_is_one_report_row(spark):
    t = plan.touches_with_date(touches(spark, ("1/1/2020 10:00:00", 1, None)))
    p = plan.purchases_clean(purchases(spark, (1, "1/1/2020", 1, 100)))
    rows = plan.attribution_report(plan.source_day_credits(p, t)).collect()
    assert [(r.utm_source, r.number_of_registrations, r.number_of_purchases, r.total_billing) for r in rows] == [
        (None, 1, 1, 50.0)]


def test_loaders_quarantine_bad_dates_and_keep_one_copy(spark):
    raw_t = touches(spark, ("N/A", 1, "A"), (None, 1, "A"), ("30/2/2020 10:00:00", 1, "A"),
                    ("7/1/2020", 1, "A"), ("7/1/2020 25:00:00", 1, "A"), (" 7/1/2020  10:00:01 ", 1, "A"))
    good, bad = plan.split_touches(raw_t)
    assert sorted(r.reason for r in bad.collect()) == ["null_date", "unparseable_date", "unparseable_date"]
    ts = sorted(str(r.touch_ts) for r in good.collect())
    assert ts == ["2020-01-07 10:00:01", "None", "None"]
    raw_p = purchases(spark, (1, " 2/1/2020", 5, 10), (1, " 2/1/2020", 5, 10), (2, "2020-02-30", 5, 1),
                      (3, "2/1/2020 10:00:00", 5, None))
    good, bad = plan.split_purchases(raw_p)
    assert [r.purchase_id for r in good.collect()] == [1]
    assert sorted(r.purchase_id for r in bad.collect()) == [2, 3]


def test_earlier_touch_lists_keep_repeats_in_order(spark):
    t = plan.touches_with_date(touches(spark, ("2/1/2020 10:00:00", 1, "B"), ("1/1/2020 10:00:00", 1, "B"),
                                       ("2/1/2020 09:00:00", 1, None), ("2/1/2020 10:00:00", 1, "B")))
    p = plan.purchases_clean(purchases(spark, (1, "3/1/2020", 1, None)))
    row = plan.earlier_touch_lists(p, t).collect()[0]
    assert row.n_earlier == 4 and row.n_sources == 2
    assert [(x.utm_source, str(x.calendar_date)) for x in row.touches] == [
        ("B", "2020-01-01"), (None, "2020-01-02"), ("B", "2020-01-02"), ("B", "2020-01-02")]


def test_first_and_last_touch(spark):
    t = plan.touches_with_date(touches(spark, ("1/1/2020 10:00:00", 1, "A"), ("1/1/2020", 1, "Z"),
                                       ("3/1/2020 08:00:00", 1, "B"), ("3/1/2020 09:00:00", 1, "C"),
                                       ("5/1/2020 09:00:00", 1, "D")))
    p = plan.purchases_clean(purchases(spark, (1, "4/1/2020", 1, 10)))
    assert [(r.utm_source, r.credit) for r in plan.first_touch_attribution(p, t).collect()] == [("A", 10.0)]
    assert [(r.utm_source, str(r.calendar_date)) for r in plan.last_touch_attribution(p, t).collect()] == [
        ("C", "2020-01-03")]


def test_markov_removal_effects(spark):
    # Made-up paths: user 1 visits from A and buys, user 2 visits from B and does not.
    t = plan.touches_with_date(touches(spark, ("1/1/2020 10:00:00", 1, "A"), ("1/1/2020 10:00:00", 2, "B")))
    p = plan.purchases_clean(purchases(spark, (1, "1/1/2020", 1, 30)))
    got = {r.utm_source: r for r in markov_attribution(p, t).collect()}
    assert got["A"].removal_effect == 1.0 and got["A"].share == 1.0 and got["A"].attributed_revenue == 30.0
    assert got["B"].removal_effect == 0.0


def test_learned_credits_add_up_to_the_amounts(spark):
    rows = []
    for u in range(40):
        rows.append(("1/1/2020 10:00:00", u, "A" if u % 2 else "B"))
        if u % 4 == 1:
            rows.append(("2/1/2020 10:00:00", u, "B"))
    t = plan.touches_with_date(touches(spark, *rows))
    p = plan.purchases_clean(purchases(spark, *[(u, "3/1/2020", u, 10) for u in range(40) if u % 2]))
    got = data_driven_attribution(p, t).collect()
    assert abs(sum(r.credited_revenue for r in got) - 200.0) < 1e-6
    by = {r.utm_source: r for r in got}
    assert by["A"].coefficient > by["B"].coefficient


def test_purchases_csv_with_padding_and_bom(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "purchases.csv")
    with open(path, "w", encoding="utf-8") as f:
        # Made-up export rows in the original layout: padding after commas, a byte-order mark.
        f.write("\ufeffpurchase_id, purchaseDate, userId, Billing_amount ($)\n1, 7/1/2020, 5, 100\n2, 8/1/2020, 6, 12.5\n")
    good = plan.purchases_clean(read_purchases(spark, path)).orderBy("purchase_id").collect()
    assert [(r.purchase_id, str(r.purchase_date), r.user_id, float(r.amount)) for r in good] == [
        (1, "2020-01-07", 5, 100.0), (2, "2020-01-08", 6, 12.5)]


def test_attribution_job_rerun_gives_the_same_tables(spark, small_dir):
    from tidewater.jobs.attribution import run_attribution
    out = tempfile.mkdtemp(prefix="attribution-")
    args = (spark, os.path.join(small_dir, "users_utm.parquet"), os.path.join(small_dir, "purchases.parquet"), out)
    first = sorted(tuple(r) for r in run_attribution(*args).collect())
    second = sorted(tuple(r) for r in run_attribution(*args).collect())
    assert first == second and len(first) > 0
    for table in ["credits", "billing_by_source_day", "registrations_by_source_day", "attribution_report"]:
        assert spark.read.parquet(os.path.join(out, table)).count() > 0
    exported = spark.read.option("header", "true").csv(os.path.join(out, "exports", "attribution_report_csv"))
    assert exported.columns == ["utm_source", "calendar_date", "number_of_registrations", "number_of_purchases",
                                "total_billing"]
    assert exported.count() == len(first)


def test_time_decay_halves_weight_per_half_life(spark):
    t = plan.touches_with_date(touches(spark, ("1/1/2020 10:00:00", 1, "A"), ("8/1/2020 10:00:00", 1, "B"),
                                       ("8/1/2020 11:00:00", 1, "B")))
    p = plan.purchases_clean(purchases(spark, (1, "8/1/2020", 1, 50), (2, "9/1/2020", 2, 10)))
    got = {r.utm_source: r.credit for r in plan.time_decay_attribution(p, t).collect()}
    # A is a week old (weight 0.5); B has two same-day touches (weight 2): 50 splits 10 / 40.
    assert abs(got["A"] - 10.0) < 1e-9 and abs(got["B"] - 40.0) < 1e-9


def test_sessions_continue_across_midnight(spark):
    t = plan.touches_with_date(touches(spark, ("1/1/2020 23:50:00", 1, "A"), ("2/1/2020 00:10:00", 1, "B"),
                                       ("2/1/2020 01:00:00", 1, "C"), ("2/1/2020 01:20:00", 1, "D"),
                                       ("2/1/2020", 1, "E")))
    got = sorted((r.utm_source, str(r.calendar_date)) for r in plan.session_starts(t).collect())
    assert got == [("A", "2020-01-01"), ("C", "2020-01-02")]


def test_paths_end_at_each_purchase_day(spark):
    from tidewater.plans.attribution_models import path_touches
    t = plan.touches_with_date(touches(
        spark, ("1/1/2020 10:00:00", 1, "A"), ("3/1/2020 10:00:00", 1, "B"), ("4/1/2020 10:00:00", 1, "C"),
        ("9/1/2020 10:00:00", 1, "D"), ("2/1/2020 10:00:00", 2, "A"), ("5/1/2020 10:00:00", 3, "B")))
    # User 1 buys on the 3rd and the 6th; user 3 buys before the first visit.
    p = plan.purchases_clean(purchases(spark, (1, "3/1/2020", 1, 10), (2, "6/1/2020", 1, 20), (3, "1/1/2020", 3, 5)))
    got = {(r.user_id, r.path, r.state, r.converted) for r in path_touches(p, t).collect()}
    assert got == {(1, 0, "A", True), (1, 0, "B", True), (1, 1, "C", True), (1, 2, "D", False),
                   (2, 0, "A", False), (3, 1, "B", False)}
    # Journeys start with A 2 times in 5, and half of A's go on to B, of whose half buy; all of C's buy. So the
    # chance of a purchase is 0.4: 0.1 through A and B, 0.1 through B alone and 0.2 through C.
    credit = {r.utm_source: (r.removal_effect, r.attributed_revenue) for r in markov_attribution(p, t).collect()}
    want = {"A": (0.25, 6.0), "B": (0.5, 12.0), "C": (0.5, 12.0), "D": (0.0, 0.0)}
    assert credit.keys() == want.keys() and all(credit[s] == pytest.approx(want[s]) for s in want)


def test_learned_model_predicts_held_out_buyers(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    from tidewater.plans.attribution_models import fit_purchase_model, purchase_model_data
    # Made-up visitors: those who came from "Strong" buy four times as often as the others.
    rng = random.Random(8)
    t_rows, p_rows = [], []
    for u in range(1, 1201):
        sources = rng.sample(["Strong", "Weak", "Other"], rng.randint(1, 2))
        for s in sources:
            t_rows.append((f"{rng.randint(1, 20)}/1/2020 10:00:00", u, s))
        if rng.random() < (0.8 if "Strong" in sources else 0.2):
            p_rows.append((u, "25/1/2020", u, 10))
    t = plan.touches_with_date(touches(spark, *t_rows))
    p = plan.purchases_clean(purchases(spark, *p_rows))
    states, data = purchase_model_data(p, t)
    train = data.where(F.col("user_id") % 10 < 7)
    held_out = data.where(F.col("user_id") % 10 >= 7)
    model = fit_purchase_model(train)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(held_out))
    assert auc > 0.75, auc
    assert model.coefficients[states.index("Strong")] > 0
