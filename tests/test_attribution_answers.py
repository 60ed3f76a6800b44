"""Attribution reports on a few invented visits and purchases, with answers worked out by hand."""

import datetime as dt

import pytest

from tests.rows import purchases, touches
from tidewater.plans import attribution as plan

TOUCHES = [("1/1/2020 10:00:00", 1, "A"), ("1/1/2020 11:00:00", 1, "B"), ("3/1/2020 09:00:00", 1, "A"),
           ("2/1/2020 10:00:00", 2, "B"), ("5/1/2020 10:00:00", 3, None), ("1/1/2020 10:00:00", 4, "A"),
           ("1/1/2020 10:00:00", 5, "C?cmp=spring")]
PURCHASES = [(1, "3/1/2020", 1, 100),   # A that day; A and B before
             (2, "2/1/2020", 2, 40),    # B that day, nothing before
             (3, "4/1/2020", 3, 60),    # before the buyer's first visit
             (4, "6/1/2020", 3, 10),    # a visit without a source before
             (5, "1/1/2020", 1, None),  # no amount to credit, but a purchase
             (6, "8/1/2020", 5, 30)]


@pytest.fixture(scope="module")
def visits(spark):
    return plan.touches_with_date(touches(spark, *TOUCHES)).cache()


@pytest.fixture(scope="module")
def sales(spark):
    return plan.purchases_clean(purchases(spark, *PURCHASES)).cache()


def answers(df, *columns):
    return {tuple(r) for r in df.select(*columns).collect()}


def test_each_amount_is_credited_or_unassigned(sales, visits):
    assert answers(plan.unassigned_billing(sales, visits), "purchase_id", "closing_credit", "assist_credit", "unassigned") == {
        (1, 50, 50, 0), (2, 20, 0, 20), (3, 0, 0, 60), (4, 0, 5, 5), (6, 0, 15, 15)}


def test_credit_of_sources_and_campaigns(sales, visits):
    days = plan.source_day_credits(sales, visits)
    assert answers(plan.credited_revenue_by_source(days), "utm_source", "closing_credit", "assist_credit", "total_credit",
                   "n_purchases") == {("A", 50, 25, 75, 1), ("B", 20, 25, 45, 2), (None, 0, 5, 5, 1), ("C?cmp=spring", 0, 15, 15, 1)}
    assert answers(plan.campaign_credits(days), "source", "campaign", "total_credit", "n_purchases") == {
        ("A", None, 75, 1), ("B", None, 45, 2), (None, None, 5, 1), ("C", "spring", 15, 1)}


def test_visitors_who_buy(sales, visits):
    assert answers(plan.conversion_by_source(sales, visits), "utm_source", "visitors", "buyers", "conversion_rate") == {
        ("A", 2, 1, 0.5), ("B", 2, 2, 1), (None, 1, 1, 1), ("C?cmp=spring", 1, 1, 1)}
    # User 3 first bought before any visit and is left out.
    assert answers(plan.days_to_first_purchase(sales, visits), "days", "n_users") == {(0, 2), (7, 1)}


def test_first_source_of_registered_users(spark, visits):
    users = spark.createDataFrame([(1, "1/2/2020"), (2, " 1/2/2020 10:00"), (3, "01/02/2020"), (9, "1/2/2020"), (4, "31/2/2020"),
                                   (5, "2/2/2020")], "user_id long, registration_date string")
    day = dt.date(2020, 2, 1)
    assert answers(plan.registrations_by_first_source(users, visits), "registration_date", "first_source", "touched", "n_users") == {
        (day, "A", True, 1), (day, "B", True, 1), (day, None, True, 1), (day, None, False, 1),
        (dt.date(2020, 2, 2), "C?cmp=spring", True, 1)}
