"""Answers do not depend on how many shuffle partitions a session uses."""

import pytest

from tests.compare import spark_rows
from tidewater.jobs import attribution, trips, user_records

QUERIES = [trips.taxi_questions, trips.distance_percentile_curve, trips.fare_percentiles_by_hour,
           attribution.attribution_credits, attribution.credited_revenue_by_source, attribution.earlier_touch_lists,
           user_records.late_user_records]


@pytest.mark.parametrize("fn", QUERIES, ids=[f.__name__ for f in QUERIES])
def test_same_rows_for_any_partition_count(spark, mid_dir, fn):
    results = []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(spark_rows(fn(spark, mid_dir)), key=repr))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


TZ_QUERIES = [trips.hourly_metrics_by_day, trips.taxi_questions, trips.trip_validation, user_records.plan_mix_by_day,
              user_records.late_user_records, attribution.touches_with_date, attribution.sessions_by_source_day,
              ]


@pytest.mark.parametrize("fn", TZ_QUERIES, ids=[f.__name__ for f in TZ_QUERIES])
def test_same_rows_in_any_session_time_zone(spark, mid_dir, fn):
    results = []
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            results.append(sorted(spark_rows(fn(spark, mid_dir)), key=repr))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1]
