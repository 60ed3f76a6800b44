"""Every trip job equals its DuckDB statement on the same tables."""

import math
import os

import pytest

from tests.compare import assert_same, duck
from tests.conftest import scale_dirs
from tidewater.jobs import trips as jobs

CASES = [
    ("passengers_by_location", jobs.PASSENGERS_BY_LOCATION_SQL),
    ("zone_passenger_totals", jobs.ZONE_PASSENGER_TOTALS_SQL),
    ("busiest_zone", jobs.BUSIEST_ZONE_SQL),
    ("top_zones", jobs.TOP_ZONES_SQL),
    ("busiest_zone_by_borough", jobs.BUSIEST_ZONE_BY_BOROUGH_SQL),
    ("trips_with_zones", jobs.TRIPS_WITH_ZONES_SQL),
    ("trips_from_zone", jobs.TRIPS_FROM_ZONE_SQL),
    ("hourly_metrics", jobs.HOURLY_METRICS_SQL),
    ("borough_hourly_metrics", jobs.BOROUGH_HOURLY_METRICS_SQL),
    ("peak_hour", jobs.PEAK_HOUR_SQL),
    ("hourly_metrics_by_day", jobs.HOURLY_METRICS_BY_DAY_SQL),
    ("peak_hour_by_zone", jobs.PEAK_HOUR_BY_ZONE_SQL),
    ("od_flows", jobs.OD_FLOWS_SQL),
    ("revenue_components_by_hour", jobs.REVENUE_COMPONENTS_BY_HOUR_SQL),
    ("trip_speed_outliers", jobs.TRIP_SPEED_OUTLIERS_SQL),
    ("distance_percentile", jobs.DISTANCE_PERCENTILE_SQL),
    ("distance_percentile_curve", jobs.DISTANCE_PERCENTILE_CURVE_SQL),
    ("distance_summary", jobs.DISTANCE_SUMMARY_SQL),
    ("distance_segments", jobs.DISTANCE_SEGMENTS_SQL),
    ("segment_hourly_metrics", jobs.SEGMENT_HOURLY_METRICS_SQL),
    ("peak_hour_by_segment", jobs.PEAK_HOUR_BY_SEGMENT_SQL),
    ("payment_counts_by_segment", jobs.PAYMENT_COUNTS_BY_SEGMENT_SQL),
    ("top_payment_by_segment", jobs.TOP_PAYMENT_BY_SEGMENT_SQL),
    ("payment_share_by_segment", jobs.PAYMENT_SHARE_BY_SEGMENT_SQL),
    ("segment_summary", jobs.SEGMENT_SUMMARY_SQL),
    ("fare_percentiles_by_hour", jobs.FARE_PERCENTILES_BY_HOUR_SQL),
    ("taxi_questions", jobs.TAXI_QUESTIONS_SQL),
    ("trip_validation", jobs.TRIP_VALIDATION_SQL),
    ("distance_two_means", jobs.DISTANCE_TWO_MEANS_SQL),
    ("unusual_zone_hours", jobs.UNUSUAL_ZONE_HOURS_SQL),
    ("taxis_on_the_road", jobs.TAXIS_ON_THE_ROAD_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", scale_dirs("sf0.01", "odd"))
def test_trip_job_matches_sql(spark, name, sql, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    df = getattr(jobs, name)(spark, data_dir)
    assert_same(df, duck(data_dir), sql)


@pytest.mark.parametrize("scale", scale_dirs("sf0.01", "odd"))
def test_period_thresholds_are_close_to_their_ranks(spark, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    days = {}
    for day, distance in duck(data_dir).execute("SELECT CAST(pickup_ts AS DATE), trip_distance FROM taxi_trips").fetchall():
        days.setdefault(day, []).extend([] if distance is None else [distance])
    rows = jobs.distance_threshold_by_period(spark, data_dir).collect()
    assert len(rows) == 3 * len(days)
    for r in rows:
        values = sorted(v for d, some in days.items() if 0 <= (r.last_date - d).days < r.window_days for v in some)
        assert r.n_values == len(values)
        for p, found in ((0.5, r.median_distance), (0.9, r.threshold)):
            if not values:
                assert found is None
                continue
            at, slack = math.ceil(round(p * len(values), 6)) - 1, len(values) // 100
            assert values[max(0, at - slack)] <= found <= values[min(len(values) - 1, at + slack)] and found in values
