"""Trip semantics on small hand-made rows."""

import random


from tests.rows import trips, zones
from tidewater.operators.quantiles import rank_values
from tidewater.operators.two_means import two_means
from tidewater.plans import trips as plan


def test_peak_hour_keeps_both_digits(spark):
    df = trips(spark, *[{"hour": 18}] * 3, {"hour": 9})
    assert [tuple(r) for r in plan.peak_hour(df).collect()] == [("18", "18:00", 3)]
    df = trips(spark, *[{"hour": 9}] * 3, {"hour": 18})
    assert [tuple(r) for r in plan.peak_hour(df).collect()] == [("09", "09:00", 3)]


def test_peak_hour_ties_and_empty(spark):
    df = trips(spark, {"hour": 7}, {"hour": 7}, {"hour": 3}, {"hour": 3})
    assert [r.hour for r in plan.peak_hour(df).collect()] == ["03"]
    assert sorted(r.hour for r in plan.peak_hour(df, ties="all").collect()) == ["03", "07"]
    assert plan.peak_hour(df.where("false")).count() == 0
    # Hours whose rows all lack a passenger count have no ride.
    assert plan.peak_hour(trips(spark, {"hour": 5, "passenger_count": None})).count() == 0


def test_rides_skip_null_passenger_counts(spark):
    df = trips(spark, {"hour": 4}, {"hour": 4}, {"hour": 4, "passenger_count": None})
    row = plan.hourly_metrics(df).collect()[0]
    assert (row.count_rides, row.sum_passengers, float(row.revenue)) == (2, 2, 32.4)


def test_segment_peak_ignores_the_other_segment(spark):
    rows = ([{"hour": 8, "trip_distance": 10.0}] * 5 + [{"hour": 3, "trip_distance": 1.0}] * 5
            + [{"hour": 18, "trip_distance": 1.0}] * 9)
    seg = plan.label_by_threshold(trips(spark, *rows), "trip_distance", 5.0)
    got = {r.segment: (r.hour, r.count_rides) for r in plan.peak_hour_by_segment(None, segmented=seg).collect()}
    assert got == {"long": ("08", 5), "short": ("18", 9)}


def test_threshold_and_null_distance_are_long(spark):
    df = trips(spark, {"trip_distance": 2.0}, {"trip_distance": None}, {"trip_distance": 1.0})
    labels = {r.trip_distance: r.segment for r in plan.label_by_threshold(df, "trip_distance", 2.0).collect()}
    assert labels == {2.0: "long", None: "long", 1.0: "short"}


def test_null_payment_type_never_wins(spark):
    rows = [{"payment_type": None}] * 5 + [{"payment_type": 2}] * 2 + [{"payment_type": 1}] * 2
    seg = plan.label_by_threshold(trips(spark, *rows), "trip_distance", 0.5)
    got = [tuple(r) for r in plan.top_payment_by_segment(None, segmented=seg).collect()]
    assert got == [("long", 1, 2)]


def test_zone_without_dropoffs_only_wins_with_full_join(spark):
    df = trips(spark,
               {"pu_location_id": 7, "do_location_id": 1, "passenger_count": 5},
               {"pu_location_id": 7, "do_location_id": 2, "passenger_count": 5},
               {"pu_location_id": 1, "do_location_id": 2, "passenger_count": 1},
               {"pu_location_id": 2, "do_location_id": 1, "passenger_count": 2})
    z = zones(spark, (1, "B1", "One"), (2, "B1", "Two"))
    # Zones 1 and 2 tie at 8 among zones with both roles; the lower id wins.
    assert [r.location_id for r in plan.busiest_zone(df, z).collect()] == [1]
    full = plan.busiest_zone(df, z, how="full").collect()
    assert [(r.location_id, r.zone, r.total_passengers) for r in full] == [(7, None, 10)]


def test_same_zone_trip_counts_twice(spark):
    df = trips(spark, {"pu_location_id": 3, "do_location_id": 3, "passenger_count": 2})
    row = plan.zone_passenger_totals(df).collect()[0]
    assert (row.location_id, row.total_passengers, row.position) == (3, 4, 1)


def test_trip_validation_counts_and_quarantine(spark):
    rows = [{"pu_location_id": 1}, {"pu_location_id": 1}, {"pu_location_id": 1},
            {"pu_location_id": 99, "total_amount": -5}, {"passenger_count": None, "hour": 13}]
    df = trips(spark, *rows)
    z = zones(spark, (1, "B", "One"), (2, "B", "Two"))
    counts, quarantine = plan.trip_validation(df, z)
    got = {r.check: r.n_rows for r in counts.collect()}
    assert got["repeated_row"] == 2 and got["rows"] == 5
    assert got["unknown_zone"] == 1 and got["negative_total"] == 1 and got["null_passenger_count"] == 1
    assert got["pickup_outside_span"] == 0 and got["dropoff_before_pickup"] == 1
    q = quarantine.collect()
    assert sum(r.n_rows for r in q if "repeated_row" in r.failed_checks) == 2
    assert any(set(r.failed_checks) == {"unknown_zone", "negative_total"} and r.n_rows == 1 for r in q)


def test_trips_are_not_shuffled_to_find_repeated_rows(spark, tmp_path):
    df = trips(spark, {"pu_location_id": 1}, {"pu_location_id": 1}, {"pu_location_id": 2})
    plan.repeated_hashes(df).write.parquet(str(tmp_path / "repeated"))
    failing = plan.failing_trips(df, zones(spark, (1, "B", "One"), (2, "B", "Two")), spark.read.parquet(str(tmp_path / "repeated")))
    assert "hashpartitioning(_hash" not in failing._jdf.queryExecution().executedPlan().toString()
    assert [(r.pu_location_id, r.n_rows) for r in failing.collect() if "repeated_row" in r.failed_checks] == [(1, 1)]


def test_rank_values_match_sorting(spark):
    rng = random.Random(7)
    values = ([rng.choice([0.0, 1.5, 2.25, -3.0, 1e6, 1e-9]) for _ in range(300)]
              + [rng.uniform(-50, 50) for _ in range(300)] + [None] * 20)
    groups = [rng.choice(["a", "b", "c"]) for _ in values]
    df = spark.createDataFrame(list(zip(groups, values)), "g string, v double")
    ps = [0.001, 0.1, 0.5, 0.9, 0.995, 1.0]
    got = {(r.g, r.position): r.value for r in rank_values(df, "v", ps, by=["g"]).collect()}
    for g in "abc":
        vals = sorted(v for gg, v in zip(groups, values) if gg == g and v is not None)
        for i, p in enumerate(ps):
            k = max(1, -(-len(vals) * round(p * 1000) // 1000))
            assert got[(g, i)] == vals[k - 1], (g, p)


def test_two_means_matches_plain_lloyd(spark):
    rng = random.Random(3)
    values = [rng.gauss(2, 0.5) for _ in range(200)] + [rng.gauss(20, 3) for _ in range(40)] + [190000.0]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "d double")
    got = two_means(df, "d", checkpoint=False).collect()[0]
    s, l = min(values), max(values)
    prev, rounds = None, 0
    while True:
        rounds += 1
        assign = [abs(v - s) <= abs(v - l) for v in values]
        short = [v for v, a in zip(values, assign) if a]
        long_ = [v for v, a in zip(values, assign) if not a]
        ns, nl = (sum(short) / len(short) if short else s), (sum(long_) / len(long_) if long_ else l)
        if assign == prev or rounds >= 100:
            s, l = ns, nl
            break
        prev, s, l = assign, ns, nl
    assert got.rounds == rounds
    assert (got.n_short, got.n_long) == (len(short), len(long_))
    assert abs(got.short_center - s) < 1e-9 * max(1, abs(s)) and abs(got.long_center - l) < 1e-9 * max(1, abs(l))


def test_percent_labels(spark):
    got = [r.percent_label for r in plan.distance_percentile_curve(
        trips(spark, *[{"trip_distance": float(i)} for i in range(50)])).orderBy("position").collect()]
    assert got[:3] == ["82.0%", "82.7%", "83.4%"] and got[-1] == "99.5%"
    assert len(got) == 26


def test_hours_ignore_the_session_time_zone(spark):
    import datetime as dt
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        # 02:30 on the spring-forward day does not exist in New York; the trip still counts at 02.
        df = trips(spark, {"pickup_ts": dt.datetime(2018, 3, 11, 2, 30)})
        assert [r.hour for r in plan.hourly_metrics(df).collect()] == ["02"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_rank_values_inside_one_narrow_band(spark):
    import math
    rng = random.Random(13)
    values = [1.0 + i * 1e-12 for i in range(3000)]          # one coarse and one middle bucket
    x = 1.0
    for _ in range(500):                                       # neighbours one unit in the last place apart
        x = math.nextafter(x, 2.0)
        values.append(x)
    values += [rng.choice(values) for _ in range(1000)]      # repeats
    rng.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "v double")
    ps = [0.001, 0.25, 0.5, 0.75, 0.999, 1.0]
    got = {r.position: r.value for r in rank_values(df, "v", ps).collect()}
    ordered = sorted(values)
    for i, p in enumerate(ps):
        k = max(1, -(-len(ordered) * round(p * 1000) // 1000))
        assert got[i] == ordered[k - 1], p


def test_forecast_beats_last_week_and_the_zone_mean(spark, mid_dir):
    from tests.compare import duck
    from tidewater.jobs.trips import zone_demand_forecast
    got = {(r.location_id, str(r.pickup_date), r.hour): (r.actual_rides, r.forecast_rides)
           for r in zone_demand_forecast(spark, mid_dir).collect()}
    seen = {(z, str(d), h): n for z, d, h, n in duck(mid_dir).execute("""
        SELECT pu_location_id, CAST(pickup_ts AS DATE), strftime(pickup_ts, '%H'), count(passenger_count)
        FROM taxi_trips WHERE pickup_ts >= '2018-01-01' GROUP BY ALL""").fetchall()}
    means = {}
    for (z, d, _), n in seen.items():
        if d < "2018-01-25":
            means[z] = means.get(z, 0) + n / (24 * 24)
    assert len(got) == len({z for z, _, _ in got}) * 7 * 24
    errors = [0.0, 0.0, 0.0]
    for (z, d, h), (actual, forecast) in got.items():
        assert actual == seen.get((z, d, h), 0) and 0 <= forecast < float("inf")
        week_before = seen.get((z, f"2018-01-{int(d[-2:]) - 7:02d}", h), 0)
        for i, guess in enumerate([forecast, week_before, means.get(z, 0)]):
            errors[i] += (guess - actual) ** 2
    assert errors[0] < min(errors[1:]), errors
