"""Trip questions on eleven invented trips, with answers worked out by hand."""

from decimal import Decimal

import pytest

from tests.rows import trips, zones
from tidewater.plans import trips as plan

# pickup zone, drop-off zone, hour, passengers, distance, payment type, total
TRIPS = [(1, 2, 8, 2, 1.0, 1, 10), (1, 2, 8, 1, 2.0, 2, 10), (1, 2, 9, 3, 3.0, 1, 10), (2, 1, 9, 1, 4.0, 1, 10),
         (2, 1, 9, None, 5.0, None, 10), (2, 3, 9, 1, 6.0, 2, 10), (3, 3, 7, 4, 7.0, 1, 10), (3, 1, 7, 1, 8.0, 1, 10),
         (3, 2, 23, 1, 9.0, 2, 10.25), (1, 3, 23, 1, 10.0, 2, 20.5), (2, 1, 6, 1, None, 1, 5)]
NAMES = ["pu_location_id", "do_location_id", "hour", "passenger_count", "trip_distance", "payment_type", "total_amount"]


@pytest.fixture(scope="module")
def rides(spark):
    return trips(spark, *[dict(zip(NAMES, t)) for t in TRIPS]).cache()


@pytest.fixture(scope="module")
def places(spark):
    return zones(spark, (1, "Manhattan", "Alpha"), (2, "Manhattan", "Beta"), (3, "Queens", "Gamma"))


def answers(df):
    return {tuple(r) for r in df.collect()}


def test_busiest_zones(rides, places):
    assert answers(plan.busiest_zone_by_borough(rides, places).select("borough", "location_id", "zone", "total_passengers")) == {
        ("Manhattan", 1, "Alpha", 10), ("Queens", 3, "Gamma", 12)}  # Beta has 10 too


def test_flows_between_zones(rides):
    assert answers(plan.od_flows(rides).select("pu_location_id", "do_location_id", "n_trips", "total_passengers", "revenue")) == {
        (1, 2, 3, 6, Decimal("30.00")), (1, 3, 1, 1, Decimal("20.50")), (2, 1, 3, 2, Decimal("25.00")),
        (2, 3, 1, 1, Decimal("10.00")), (3, 1, 1, 1, Decimal("10.00")), (3, 2, 1, 1, Decimal("10.25")),
        (3, 3, 1, 4, Decimal("10.00"))}


def test_peak_hour_of_each_zone(rides):
    assert answers(plan.peak_hour_by_zone(rides).select("pu_location_id", "hour", "count_rides")) == {
        (1, "08", 2), (2, "09", 2), (3, "07", 2)}


def test_long_trips_start_at_the_ninth_of_ten_distances(rides):
    assert answers(plan.segment_summary(rides).select(
        "segment", "n_trips", "count_rides", "sum_passengers", "revenue", "mean_distance", "min_distance", "max_distance")) == {
        ("short", 8, 7, 13, Decimal("80.00"), 4.5, 1.0, 8.0), ("long", 3, 3, 3, Decimal("35.75"), 9.5, 9.0, 10.0)}
    assert answers(plan.payment_share_by_segment(rides).select("segment", "payment_type", "n_trips", "share")) == {
        ("short", 1, 5, 5 / 7), ("short", 2, 2, 2 / 7), ("long", 1, 1, 1 / 3), ("long", 2, 2, 2 / 3)}
    assert answers(plan.segment_hourly_metrics(rides).select("segment", "hour", "revenue", "sum_passengers", "count_rides")) == {
        ("short", "07", Decimal("20.00"), 5, 2), ("short", "08", Decimal("20.00"), 3, 2), ("short", "09", Decimal("40.00"), 5, 3),
        ("long", "06", Decimal("5.00"), 1, 1), ("long", "23", Decimal("30.75"), 2, 2)}


def test_all_questions_in_one_table(rides, places):
    assert answers(plan.taxi_questions(rides, places).select("question", "segment", "location_id", "answer", "value")) == {
        ("busiest_zone", None, 3, "Gamma", 12), ("peak_hour", None, None, "09:00", 3),
        ("segment_peak_hour", "short", None, "09:00", 3), ("segment_peak_hour", "long", None, "23:00", 2),
        ("segment_payment_type", "short", None, "1", 5), ("segment_payment_type", "long", None, "2", 2)}
